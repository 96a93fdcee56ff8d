WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT TRANSACTION_ID, CAST(CASE WHEN TENURE > 60 AND EMPLOYMENT_STATUS = 'N' AND NO_OF_FAMILY_MEMBERS >= 4 THEN 1 ELSE 0 END AS INTEGER) AS ELIGIBLE_FOR_DISCOUNT FROM cur
