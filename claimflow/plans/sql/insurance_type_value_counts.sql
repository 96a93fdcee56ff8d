SELECT INSURANCE_TYPE, CAST(count(*) AS BIGINT) AS CLAIM_COUNT
FROM insurance_claim GROUP BY INSURANCE_TYPE
ORDER BY CLAIM_COUNT DESC, INSURANCE_TYPE DESC NULLS LAST
