WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT *, CAST(TOTAL_CLAIM_AMOUNT AS DOUBLE) / NULLIF(TOTAL_PREMIUM, 0) AS LOSS_RATIO FROM (
  SELECT CAST(date_trunc('month', TXN_DATE_TIME AT TIME ZONE 'UTC') AS DATE) AS CLAIM_MONTH, INSURANCE_TYPE,
         CAST(sum(CLAIM_AMOUNT) AS BIGINT) AS TOTAL_CLAIM_AMOUNT, sum(PREMIUM_AMOUNT) AS TOTAL_PREMIUM
  FROM cur WHERE TXN_DATE_TIME IS NOT NULL GROUP BY 1, 2)
