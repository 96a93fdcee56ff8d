WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT TRANSACTION_ID,
       CASE WHEN AUTHORITY_CONTACTED IS NOT NULL AND AUTHORITY_CONTACTED <> 'Police' AND POLICE_REPORT_AVAILABLE = 1
            THEN 'Police' ELSE AUTHORITY_CONTACTED END AS AUTHORITY_CONTACTED,
       CAST(CASE WHEN AUTHORITY_CONTACTED IS NOT NULL AND AUTHORITY_CONTACTED <> 'Police' AND POLICE_REPORT_AVAILABLE = 1
            THEN 1 ELSE 0 END AS INTEGER) AS WAS_REPAIRED
FROM cur
