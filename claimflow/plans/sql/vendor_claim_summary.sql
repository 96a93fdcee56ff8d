WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
), curv AS (
  SELECT * FROM repair_vendor
  QUALIFY row_number() OVER (PARTITION BY VENDOR_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT c.VENDOR_ID, v.VENDOR_NAME, c.CLAIMS, c.TOTAL_CLAIM_AMOUNT, c.DISTINCT_AGENTS FROM (
  SELECT VENDOR_ID, CAST(count(*) AS BIGINT) AS CLAIMS, CAST(sum(CLAIM_AMOUNT) AS BIGINT) AS TOTAL_CLAIM_AMOUNT,
         CAST(count(DISTINCT AGENT_ID) AS BIGINT) AS DISTINCT_AGENTS
  FROM cur WHERE VENDOR_ID IS NOT NULL GROUP BY VENDOR_ID
) c LEFT JOIN curv v ON c.VENDOR_ID = v.VENDOR_ID
