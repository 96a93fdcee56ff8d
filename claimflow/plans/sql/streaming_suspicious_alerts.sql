SELECT DISTINCT TRANSACTION_ID, LOADED_AT, AGENT_ID, CLAIM_AMOUNT FROM insurance_claim
WHERE CLAIM_STATUS = 'A' AND RISK_SEGMENTATION = 'H' AND INCIDENT_SEVERITY = 'Major Loss' AND CLAIM_AMOUNT > 15000
