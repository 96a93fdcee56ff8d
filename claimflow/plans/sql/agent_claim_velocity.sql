WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
), c AS (
  SELECT TRANSACTION_ID, AGENT_ID, CAST(floor(epoch(TXN_DATE_TIME)) AS BIGINT) AS t
  FROM cur WHERE AGENT_ID IS NOT NULL AND TXN_DATE_TIME IS NOT NULL
), w AS (
  SELECT TRANSACTION_ID, AGENT_ID,
         CAST(count(*) OVER (PARTITION BY AGENT_ID ORDER BY t RANGE BETWEEN 2592000 PRECEDING AND 86400 PRECEDING) AS BIGINT) AS COUNT_30D,
         CAST(count(*) OVER (PARTITION BY AGENT_ID ORDER BY t RANGE BETWEEN 259200 PRECEDING AND 86400 PRECEDING) AS BIGINT) AS COUNT_3D
  FROM c
)
SELECT *, CAST(round(CAST(CAST(COUNT_30D / NULLIF(CAST(COUNT_3D AS DOUBLE), 0) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE) AS VELOCITY
FROM w
