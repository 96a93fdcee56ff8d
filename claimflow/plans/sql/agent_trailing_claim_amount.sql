WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
), c AS (
  SELECT TRANSACTION_ID, AGENT_ID, CLAIM_AMOUNT, CAST(floor(epoch(TXN_DATE_TIME)) AS BIGINT) AS t
  FROM cur WHERE AGENT_ID IS NOT NULL AND TXN_DATE_TIME IS NOT NULL
)
SELECT TRANSACTION_ID, AGENT_ID,
       CAST(count(*) OVER w AS BIGINT) AS AGENT_COUNT_30D,
       avg(CLAIM_AMOUNT) OVER w AS AGENT_AVG_30D
FROM c
WINDOW w AS (PARTITION BY AGENT_ID ORDER BY t RANGE BETWEEN 2592000 PRECEDING AND 86400 PRECEDING)
