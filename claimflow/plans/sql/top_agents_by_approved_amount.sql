WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT * FROM (
  SELECT AGENT_ID, APPROVED_AMOUNT, APPROVED_CLAIMS,
         CAST(rank() OVER (ORDER BY APPROVED_AMOUNT DESC) AS INTEGER) AS RANK
  FROM (SELECT AGENT_ID, CAST(sum(CLAIM_AMOUNT) AS BIGINT) AS APPROVED_AMOUNT, CAST(count(*) AS BIGINT) AS APPROVED_CLAIMS
        FROM cur WHERE CLAIM_STATUS = 'A' AND AGENT_ID IS NOT NULL AND CLAIM_AMOUNT IS NOT NULL GROUP BY AGENT_ID)
) WHERE RANK <= 10
