WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
), t AS (
  SELECT INSURANCE_TYPE, regexp_replace(INSURANCE_TYPE, '^\s+|\s+$', '', 'g') AS trimmed FROM cur
)
SELECT CASE WHEN trimmed <> '' THEN upper(substr(trimmed, 1, 1)) || lower(substr(trimmed, 2)) END AS CLEAN_TYPE,
       CAST(count(*) AS BIGINT) AS CLAIMS, CAST(count(DISTINCT INSURANCE_TYPE) AS BIGINT) AS VARIANTS
FROM t GROUP BY 1
