SELECT * FROM insurance_claim
QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT ASC) = 1
