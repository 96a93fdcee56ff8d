WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT CUSTOMER_ID, CAST(count(*) AS BIGINT) AS CLAIMS, CAST(sum(CLAIM_AMOUNT) AS BIGINT) AS TOTAL_CLAIM_AMOUNT,
       min(TXN_DATE_TIME) AS FIRST_CLAIM_AT, max(TXN_DATE_TIME) AS LAST_CLAIM_AT,
       CAST(count(DISTINCT INSURANCE_TYPE) AS BIGINT) AS DISTINCT_TYPES,
       CAST(count(*) FILTER (WHERE CLAIM_STATUS = 'A') AS BIGINT) AS APPROVED_CLAIMS
FROM cur GROUP BY CUSTOMER_ID
