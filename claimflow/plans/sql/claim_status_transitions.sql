WITH v AS (
  SELECT TRANSACTION_ID, LOADED_AT, CLAIM_STATUS, CLAIM_AMOUNT FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID, LOADED_AT ORDER BY LOADED_AT) = 1
), p AS (
  SELECT CLAIM_STATUS AS FROM_STATUS,
         lead(CLAIM_STATUS) OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT) AS TO_STATUS,
         lead(CLAIM_AMOUNT) OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT) - CLAIM_AMOUNT AS delta,
         lead(LOADED_AT) OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT) AS nxt
  FROM v
)
SELECT FROM_STATUS, TO_STATUS, CAST(count(*) AS BIGINT) AS TRANSITIONS,
       CAST(coalesce(sum(delta), 0) AS BIGINT) AS AMOUNT_CHANGE_TOTAL
FROM p WHERE nxt IS NOT NULL GROUP BY FROM_STATUS, TO_STATUS
