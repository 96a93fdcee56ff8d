SELECT CAST(date_trunc('month', OPENED_AT AT TIME ZONE 'UTC') AS DATE) AS OPENED_MONTH,
       CAST(count(*) AS BIGINT) AS CASES,
       CAST(count(*) FILTER (WHERE CLOSED_AT IS NULL) AS BIGINT) AS OPEN_CASES,
       CAST(count(*) FILTER (WHERE OUTCOME = 'FRAUD') AS BIGINT) AS FRAUD_CASES,
       avg((epoch_us(CLOSED_AT) - epoch_us(OPENED_AT)) / 86400000000.0) FILTER (WHERE CLOSED_AT IS NOT NULL) AS AVG_DAYS_TO_CLOSE
FROM claim_investigation GROUP BY 1
