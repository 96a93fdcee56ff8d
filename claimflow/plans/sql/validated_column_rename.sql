SELECT TRANSACTION_ID, TXN_DATE_TIME AS CLAIM_TIME, LOADED_AT, CLAIM_AMOUNT AS PREMIUM_AMOUNT,
       PREMIUM_AMOUNT AS CLAIM_AMOUNT, INSURANCE_TYPE
FROM insurance_claim
