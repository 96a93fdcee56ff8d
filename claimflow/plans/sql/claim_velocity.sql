WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
), c AS (
  SELECT TRANSACTION_ID, INSURANCE_TYPE, CAST(floor(epoch(TXN_DATE_TIME)) AS BIGINT) AS t FROM cur
), w AS (
  SELECT TRANSACTION_ID,
         count(*) OVER (PARTITION BY INSURANCE_TYPE ORDER BY t
             RANGE BETWEEN 2592000 PRECEDING AND 86400 PRECEDING) AS c30,
         count(*) OVER (PARTITION BY INSURANCE_TYPE ORDER BY t
             RANGE BETWEEN 259200 PRECEDING AND 86400 PRECEDING) AS c3
  FROM c WHERE t IS NOT NULL
), n AS (
  SELECT INSURANCE_TYPE, count(*) AS nulls FROM c WHERE t IS NULL GROUP BY INSURANCE_TYPE
), j AS (
  SELECT c.TRANSACTION_ID,
         CAST(CASE WHEN c.t IS NULL THEN n.nulls ELSE w.c30 END AS BIGINT) AS COUNT_30D,
         CAST(CASE WHEN c.t IS NULL THEN n.nulls ELSE w.c3 END AS BIGINT) AS COUNT_3D
  FROM c LEFT JOIN w ON c.TRANSACTION_ID = w.TRANSACTION_ID
         LEFT JOIN n ON c.INSURANCE_TYPE IS NOT DISTINCT FROM n.INSURANCE_TYPE
)
SELECT TRANSACTION_ID, COUNT_30D, COUNT_3D,
       CAST(round(CAST(CAST(COUNT_30D / NULLIF(CAST(COUNT_3D AS DOUBLE), 0) AS VARCHAR)
            AS DECIMAL(38,20)), 2) AS DOUBLE) AS CLAIM_VELOCITY
FROM j
