-- Approved versions of a claim that were loaded while a case on it was open.
SELECT DISTINCT i.CASE_ID, c.TRANSACTION_ID, c.LOADED_AT, i.OPENED_AT, c.CLAIM_AMOUNT, c.AGENT_ID
FROM insurance_claim c
JOIN claim_investigation i ON i.TRANSACTION_ID = c.TRANSACTION_ID
WHERE c.CLAIM_STATUS = 'A'
  AND c.LOADED_AT >= i.OPENED_AT
  AND (i.CLOSED_AT IS NULL OR c.LOADED_AT < i.CLOSED_AT)
