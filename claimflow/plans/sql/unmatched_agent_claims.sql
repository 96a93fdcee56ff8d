WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT TRANSACTION_ID, AGENT_ID, CASE WHEN AGENT_ID IS NULL THEN 'NULL_ID' ELSE 'UNKNOWN_ID' END AS REASON
FROM cur WHERE AGENT_ID IS NULL OR AGENT_ID NOT IN (SELECT AGENT_ID FROM agent)
