WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT TRANSACTION_ID, VENDOR_ID FROM cur
WHERE VENDOR_ID IS NOT NULL AND VENDOR_ID NOT IN (SELECT VENDOR_ID FROM repair_vendor)
