WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
), c AS (
  SELECT TRANSACTION_ID, AGENT_ID, INSURANCE_TYPE, CLAIM_AMOUNT, TXN_DATE_TIME,
         CAST(floor(epoch(TXN_DATE_TIME)) AS BIGINT) AS t
  FROM cur
), w AS (
  SELECT *,
         avg(CLAIM_AMOUNT) OVER (PARTITION BY INSURANCE_TYPE ORDER BY t
             RANGE BETWEEN 2592000 PRECEDING AND 86400 PRECEDING) AS b_raw,
         min(t) OVER (PARTITION BY INSURANCE_TYPE) AS first_t
  FROM c WHERE t IS NOT NULL
  UNION ALL
  SELECT *, NULL AS b_raw, NULL AS first_t FROM c WHERE t IS NULL
), r AS (
  SELECT *, CAST(round(CAST(CAST(b_raw AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS BASELINE,
         CAST(floor(t / 86400) - floor(first_t / 86400) AS INTEGER) AS HISTORY_DAYS
  FROM w
), q AS (
  SELECT *, CAST(round(CAST(CAST(coalesce(BASELINE, 0) / NULLIF(CAST(CLAIM_AMOUNT AS DOUBLE), 0) AS VARCHAR)
                 AS DECIMAL(38,20)), 2) AS DOUBLE) AS RATIO
  FROM r
), f AS (
  SELECT *, CASE WHEN HISTORY_DAYS >= 30 AND RATIO < 0.5 THEN 1
                 WHEN HISTORY_DAYS >= 30 AND RATIO >= 0.5 THEN 0 ELSE -1 END AS flag
  FROM q
)
SELECT AGENT_ID, CAST(count(*) AS BIGINT) AS CLAIMS,
       CAST(count(*) FILTER (WHERE flag >= 0) AS BIGINT) AS WITH_HISTORY,
       CAST(count(*) FILTER (WHERE flag = 1) AS BIGINT) AS FLAGGED,
       CAST(count(*) FILTER (WHERE flag = 1) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE flag >= 0), 0) AS FLAGGED_SHARE
FROM f WHERE AGENT_ID IS NOT NULL GROUP BY AGENT_ID
