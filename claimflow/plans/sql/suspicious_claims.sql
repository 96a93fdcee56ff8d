WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT TRANSACTION_ID, CAST(CASE WHEN CLAIM_STATUS = 'A' AND RISK_SEGMENTATION = 'H' AND INCIDENT_SEVERITY = 'Major Loss' AND CLAIM_AMOUNT > 15000 THEN 1 ELSE 0 END AS INTEGER) AS SUSPICIOUS FROM cur
