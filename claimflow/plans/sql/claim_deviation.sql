WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
), c AS (
  SELECT TRANSACTION_ID, INSURANCE_TYPE, CLAIM_AMOUNT,
         CAST(floor(epoch(TXN_DATE_TIME)) AS BIGINT) AS t
  FROM cur
), w AS (
  SELECT TRANSACTION_ID, CLAIM_AMOUNT, t,
         avg(CLAIM_AMOUNT) OVER (PARTITION BY INSURANCE_TYPE ORDER BY t
             RANGE BETWEEN 2592000 PRECEDING AND 86400 PRECEDING) AS b_raw,
         min(t) OVER (PARTITION BY INSURANCE_TYPE) AS first_t
  FROM c WHERE t IS NOT NULL
), r AS (
  SELECT TRANSACTION_ID, CLAIM_AMOUNT,
         CAST(round(CAST(CAST(b_raw AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS BASELINE,
         CAST(floor(t / 86400) - floor(first_t / 86400) AS INTEGER) AS HISTORY_DAYS
  FROM w
), q AS (
  SELECT *, CAST(round(CAST(CAST(coalesce(BASELINE, 0) / NULLIF(CAST(CLAIM_AMOUNT AS DOUBLE), 0) AS VARCHAR)
                 AS DECIMAL(38,20)), 2) AS DOUBLE) AS RATIO
  FROM r
)
SELECT c.TRANSACTION_ID, q.BASELINE, q.HISTORY_DAYS, q.RATIO,
       CAST(CASE WHEN q.HISTORY_DAYS >= 30 AND q.RATIO < 0.5 THEN 1
                 WHEN q.HISTORY_DAYS >= 30 AND q.RATIO >= 0.5 THEN 0
                 ELSE -1 END AS INTEGER) AS CLAIM_DEVIATION
FROM c LEFT JOIN q ON c.TRANSACTION_ID = q.TRANSACTION_ID
