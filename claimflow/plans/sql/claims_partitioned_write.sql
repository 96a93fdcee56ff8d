WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT TRANSACTION_ID, INSURANCE_TYPE, CAST(date_trunc('month', TXN_DATE_TIME AT TIME ZONE 'UTC') AS DATE) AS CLAIM_MONTH,
       TXN_DATE_TIME, CLAIM_AMOUNT, PREMIUM_AMOUNT
FROM cur
