SELECT CAST(date_trunc('month', TXN_DATE_TIME AT TIME ZONE 'UTC') AS DATE) AS CLAIM_MONTH, CAST(count(*) AS BIGINT) AS ROWS,
       CAST(count(*) FILTER (WHERE epoch_us(LOADED_AT) - epoch_us(TXN_DATE_TIME) > 2592000000000) AS BIGINT) AS LATE_ROWS,
       CAST(max(floor((epoch_us(LOADED_AT) - epoch_us(TXN_DATE_TIME)) / 86400000000)) AS BIGINT) AS MAX_DELAY_DAYS
FROM insurance_claim WHERE TXN_DATE_TIME IS NOT NULL GROUP BY 1
