WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
), curv AS (
  SELECT * FROM repair_vendor QUALIFY row_number() OVER (PARTITION BY VENDOR_ID ORDER BY LOADED_AT DESC) = 1
), lab AS (
  SELECT TRANSACTION_ID, bool_or(OUTCOME = 'FRAUD') AS fraud FROM claim_investigation
  WHERE OUTCOME IS NOT NULL GROUP BY TRANSACTION_ID
), v AS (
  SELECT VENDOR_ID, CAST(count(*) AS BIGINT) AS LABELED_CLAIMS, CAST(count(*) FILTER (WHERE fraud) AS BIGINT) AS FRAUD_CLAIMS
  FROM cur JOIN lab ON cur.TRANSACTION_ID = lab.TRANSACTION_ID
  WHERE VENDOR_ID IS NOT NULL GROUP BY VENDOR_ID
)
SELECT v.VENDOR_ID, curv.VENDOR_NAME, v.LABELED_CLAIMS, v.FRAUD_CLAIMS,
       CAST(v.FRAUD_CLAIMS AS DOUBLE) / v.LABELED_CLAIMS AS FRAUD_RATE
FROM v LEFT JOIN curv ON v.VENDOR_ID = curv.VENDOR_ID
