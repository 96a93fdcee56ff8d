WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
), p AS (
  SELECT AGENT_ID, VENDOR_ID, CAST(count(*) AS BIGINT) AS PAIR_CLAIMS FROM cur
  WHERE AGENT_ID IS NOT NULL AND VENDOR_ID IS NOT NULL GROUP BY 1, 2
), t AS (
  SELECT *, CAST(sum(PAIR_CLAIMS) OVER (PARTITION BY AGENT_ID) AS BIGINT) AS AGENT_CLAIMS FROM p
)
SELECT AGENT_ID, VENDOR_ID, PAIR_CLAIMS, AGENT_CLAIMS, CAST(PAIR_CLAIMS AS DOUBLE) / AGENT_CLAIMS AS SHARE
FROM t WHERE PAIR_CLAIMS >= 5 AND CAST(PAIR_CLAIMS AS DOUBLE) / AGENT_CLAIMS >= 0.5
