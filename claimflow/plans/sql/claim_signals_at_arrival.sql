WITH versions AS (
  SELECT *, lead(LOADED_AT) OVER w AS replaced_at, row_number() OVER w AS version
  FROM (SELECT DISTINCT TRANSACTION_ID, LOADED_AT, INSURANCE_TYPE, CLAIM_AMOUNT,
               CAST(floor(epoch(TXN_DATE_TIME)) AS BIGINT) AS t
        FROM insurance_claim)
  WINDOW w AS (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT)
), known AS (
  SELECT a.TRANSACTION_ID, a.LOADED_AT AS ARRIVED_AT, a.t, a.CLAIM_AMOUNT, min(o.t) AS first_t,
         avg(o.CLAIM_AMOUNT) FILTER (o.t BETWEEN a.t - 2592000 AND a.t - 86400) AS b_raw,
         count(*) FILTER (CASE WHEN a.t IS NULL THEN o.t IS NULL ELSE o.t BETWEEN a.t - 2592000 AND a.t - 86400 END) AS COUNT_30D,
         count(*) FILTER (CASE WHEN a.t IS NULL THEN o.t IS NULL ELSE o.t BETWEEN a.t - 259200 AND a.t - 86400 END) AS COUNT_3D
  FROM versions a JOIN versions o
    ON a.INSURANCE_TYPE IS NOT DISTINCT FROM o.INSURANCE_TYPE
   AND o.LOADED_AT <= a.LOADED_AT AND (o.replaced_at IS NULL OR o.replaced_at > a.LOADED_AT)
  WHERE a.version = 1
  GROUP BY ALL
), r AS (
  SELECT *, CAST(round(CAST(CAST(b_raw AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS BASELINE,
         CAST(floor(t / 86400) - floor(first_t / 86400) AS INTEGER) AS HISTORY_DAYS
  FROM known
), q AS (
  SELECT *, CAST(round(CAST(CAST(coalesce(BASELINE, 0) / NULLIF(CAST(CLAIM_AMOUNT AS DOUBLE), 0) AS VARCHAR)
                 AS DECIMAL(38,20)), 2) AS DOUBLE) AS RATIO
  FROM r
)
SELECT TRANSACTION_ID, ARRIVED_AT, BASELINE, HISTORY_DAYS,
       CAST(CASE WHEN HISTORY_DAYS >= 30 AND RATIO < 0.5 THEN 1
                 WHEN HISTORY_DAYS >= 30 AND RATIO >= 0.5 THEN 0
                 ELSE -1 END AS INTEGER) AS CLAIM_DEVIATION,
       COUNT_30D, COUNT_3D,
       CAST(round(CAST(CAST(COUNT_30D / NULLIF(CAST(COUNT_3D AS DOUBLE), 0) AS VARCHAR)
            AS DECIMAL(38,20)), 2) AS DOUBLE) AS CLAIM_VELOCITY
FROM q
