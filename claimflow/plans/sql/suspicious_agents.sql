WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
), cura AS (
  SELECT * FROM agent
  QUALIFY row_number() OVER (PARTITION BY AGENT_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT s.AGENT_ID, a.AGENT_NAME, s.CLAIMS, s.SUSPICIOUS_CLAIMS,
       CAST(s.SUSPICIOUS_CLAIMS AS DOUBLE) / s.CLAIMS AS SUSPICIOUS_SHARE, s.SUSPICIOUS_AMOUNT
FROM (
  SELECT AGENT_ID, CAST(count(*) AS BIGINT) AS CLAIMS, CAST(sum(CASE WHEN CLAIM_STATUS = 'A' AND RISK_SEGMENTATION = 'H' AND INCIDENT_SEVERITY = 'Major Loss' AND CLAIM_AMOUNT > 15000 THEN 1 ELSE 0 END) AS BIGINT) AS SUSPICIOUS_CLAIMS,
         CAST(sum(CASE WHEN CASE WHEN CLAIM_STATUS = 'A' AND RISK_SEGMENTATION = 'H' AND INCIDENT_SEVERITY = 'Major Loss' AND CLAIM_AMOUNT > 15000 THEN 1 ELSE 0 END = 1 THEN CLAIM_AMOUNT END) AS BIGINT) AS SUSPICIOUS_AMOUNT
  FROM cur WHERE AGENT_ID IS NOT NULL GROUP BY AGENT_ID
) s LEFT JOIN cura a ON s.AGENT_ID = a.AGENT_ID
WHERE s.SUSPICIOUS_CLAIMS >= 1
