SELECT AUTHORITY_CONTACTED, CAST(count(*) AS BIGINT) AS CLAIM_COUNT
FROM insurance_claim GROUP BY AUTHORITY_CONTACTED
ORDER BY CLAIM_COUNT DESC, AUTHORITY_CONTACTED DESC NULLS LAST
