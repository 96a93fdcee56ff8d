WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
), c AS (
  SELECT TRANSACTION_ID, INSURANCE_TYPE, PREMIUM_AMOUNT, CAST(floor(epoch(TXN_DATE_TIME)) AS BIGINT) AS t FROM cur
), w AS (
  SELECT TRANSACTION_ID, avg(PREMIUM_AMOUNT) OVER (PARTITION BY INSURANCE_TYPE ORDER BY t
         RANGE BETWEEN 1728000 PRECEDING AND 86400 PRECEDING) AS a
  FROM c WHERE t IS NOT NULL
)
SELECT c.TRANSACTION_ID, w.a AS AVG_PREMIUM_20D FROM c LEFT JOIN w ON c.TRANSACTION_ID = w.TRANSACTION_ID
