WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
), lab AS (
  SELECT TRANSACTION_ID, bool_or(OUTCOME = 'FRAUD') AS fraud FROM claim_investigation
  WHERE OUTCOME IS NOT NULL GROUP BY TRANSACTION_ID
)
SELECT AGENT_ID, CAST(count(*) AS BIGINT) AS LABELED_CLAIMS, CAST(count(*) FILTER (WHERE fraud) AS BIGINT) AS FRAUD_CLAIMS,
       CAST(count(*) FILTER (WHERE fraud) AS DOUBLE) / count(*) AS FRAUD_RATE
FROM cur JOIN lab ON cur.TRANSACTION_ID = lab.TRANSACTION_ID
WHERE AGENT_ID IS NOT NULL GROUP BY AGENT_ID
