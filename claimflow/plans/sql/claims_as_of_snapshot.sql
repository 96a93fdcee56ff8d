SELECT TRANSACTION_ID, LOADED_AT, TXN_DATE_TIME, CLAIM_STATUS, CLAIM_AMOUNT
FROM insurance_claim WHERE LOADED_AT <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
