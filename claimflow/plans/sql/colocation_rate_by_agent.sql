WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
), cura AS (
  SELECT * FROM agent
  QUALIFY row_number() OVER (PARTITION BY AGENT_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT c.AGENT_ID, CAST(count(*) AS BIGINT) AS CLAIMS,
       CAST(sum(CASE WHEN c.STATE = c.INCIDENT_STATE AND a.STATE = c.INCIDENT_STATE THEN 1 ELSE 0 END) AS BIGINT) AS COLOCATED,
       CAST(sum(CASE WHEN c.STATE = c.INCIDENT_STATE AND a.STATE = c.INCIDENT_STATE THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS COLOCATION_RATE
FROM cur c LEFT JOIN cura a ON c.AGENT_ID = a.AGENT_ID
WHERE c.AGENT_ID IS NOT NULL
GROUP BY c.AGENT_ID
