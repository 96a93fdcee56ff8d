WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
), c AS (
  SELECT TRANSACTION_ID, INSURANCE_TYPE, CAST(floor(epoch(TXN_DATE_TIME)) AS BIGINT) AS t FROM cur
), w AS (
  SELECT TRANSACTION_ID, count(*) OVER (PARTITION BY INSURANCE_TYPE ORDER BY t
         RANGE BETWEEN 86400 PRECEDING AND 86400 FOLLOWING) AS n
  FROM c WHERE t IS NOT NULL
)
SELECT c.TRANSACTION_ID, CAST(w.n AS BIGINT) AS NEIGHBOURS FROM c LEFT JOIN w ON c.TRANSACTION_ID = w.TRANSACTION_ID
