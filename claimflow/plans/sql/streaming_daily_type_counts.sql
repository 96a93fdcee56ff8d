WITH first AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT ASC) = 1
)
SELECT CAST(TXN_DATE_TIME AT TIME ZONE 'UTC' AS DATE) AS CLAIM_DATE, INSURANCE_TYPE, CAST(count(*) AS BIGINT) AS CLAIMS
FROM first WHERE TXN_DATE_TIME IS NOT NULL GROUP BY 1, 2
