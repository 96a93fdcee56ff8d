SELECT TRANSACTION_ID, CAST(count(*) AS BIGINT) AS DELIVERIES,
       CAST(count(DISTINCT LOADED_AT) AS BIGINT) AS VERSIONS,
       CAST(count(*) - count(DISTINCT LOADED_AT) AS BIGINT) AS EXACT_REPEATS,
       min(LOADED_AT) AS FIRST_LOADED_AT, max(LOADED_AT) AS LAST_LOADED_AT,
       count(DISTINCT CLAIM_STATUS) > 1 AS STATUS_CHANGED
FROM insurance_claim GROUP BY TRANSACTION_ID HAVING count(*) >= 2
