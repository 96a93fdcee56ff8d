WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
), cura AS (
  SELECT * FROM agent
  QUALIFY row_number() OVER (PARTITION BY AGENT_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT c.TRANSACTION_ID,
       CAST(CASE WHEN c.STATE = c.INCIDENT_STATE AND a.STATE = c.INCIDENT_STATE THEN 1 ELSE 0 END AS INTEGER) AS COLOCATION
FROM cur c LEFT JOIN cura a ON c.AGENT_ID = a.AGENT_ID
