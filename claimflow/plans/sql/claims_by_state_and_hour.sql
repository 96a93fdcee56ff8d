WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT INCIDENT_STATE, INCIDENT_HOUR_OF_THE_DAY, CAST(count(*) AS BIGINT) AS CLAIMS,
       CAST(sum(CASE WHEN CLAIM_STATUS = 'A' AND RISK_SEGMENTATION = 'H' AND INCIDENT_SEVERITY = 'Major Loss' AND CLAIM_AMOUNT > 15000 THEN 1 ELSE 0 END) AS BIGINT) AS SUSPICIOUS_CLAIMS
FROM cur GROUP BY 1, 2
