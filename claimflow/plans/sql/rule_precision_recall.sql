WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
), lab AS (
  SELECT TRANSACTION_ID, bool_or(OUTCOME = 'FRAUD') AS fraud FROM claim_investigation
  WHERE OUTCOME IS NOT NULL GROUP BY TRANSACTION_ID
), x AS (
  SELECT l.fraud, CASE WHEN CLAIM_STATUS = 'A' AND RISK_SEGMENTATION = 'H' AND INCIDENT_SEVERITY = 'Major Loss' AND CLAIM_AMOUNT > 15000 THEN 1 ELSE 0 END AS s FROM cur JOIN lab l ON cur.TRANSACTION_ID = l.TRANSACTION_ID
), m AS (
  SELECT CAST(count(*) FILTER (WHERE fraud AND s = 1) AS BIGINT) AS TP,
         CAST(count(*) FILTER (WHERE NOT fraud AND s = 1) AS BIGINT) AS FP,
         CAST(count(*) FILTER (WHERE fraud AND s = 0) AS BIGINT) AS FN,
         CAST(count(*) FILTER (WHERE NOT fraud AND s = 0) AS BIGINT) AS TN
  FROM x
)
SELECT *, CAST(TP AS DOUBLE) / NULLIF(TP + FP, 0) AS PRECISION, CAST(TP AS DOUBLE) / NULLIF(TP + FN, 0) AS RECALL FROM m
