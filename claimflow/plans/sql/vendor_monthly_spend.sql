WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT VENDOR_ID, CAST(date_trunc('month', TXN_DATE_TIME AT TIME ZONE 'UTC') AS DATE) AS CLAIM_MONTH, CAST(count(*) AS BIGINT) AS CLAIMS, CAST(sum(CLAIM_AMOUNT) AS BIGINT) AS APPROVED_AMOUNT
FROM cur WHERE CLAIM_STATUS = 'A' AND VENDOR_ID IS NOT NULL AND TXN_DATE_TIME IS NOT NULL GROUP BY 1, 2
