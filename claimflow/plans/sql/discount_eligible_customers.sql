WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT * FROM (
  SELECT CUSTOMER_ID, CAST(sum(CASE WHEN TENURE > 60 AND EMPLOYMENT_STATUS = 'N' AND NO_OF_FAMILY_MEMBERS >= 4 THEN 1 ELSE 0 END) AS BIGINT) AS ELIGIBLE_CLAIMS, sum(CASE WHEN INSURANCE_TYPE IN ('Mobile','Travel') THEN CAST(round(CAST(CAST(PREMIUM_AMOUNT * CAST(0.9 AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)
            WHEN INSURANCE_TYPE IN ('Health','Property') THEN CAST(round(CAST(CAST(PREMIUM_AMOUNT * CAST(1.07 AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)
            WHEN INSURANCE_TYPE IN ('Life','Motor') THEN CAST(round(CAST(CAST(PREMIUM_AMOUNT * CAST(1.02 AS DOUBLE) AS VARCHAR) AS DECIMAL(38,20)), 2) AS DOUBLE)
            ELSE PREMIUM_AMOUNT END) AS NEW_PREMIUM_TOTAL
  FROM cur GROUP BY CUSTOMER_ID) WHERE ELIGIBLE_CLAIMS >= 1
