WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
), curv AS (
  SELECT * FROM repair_vendor
  QUALIFY row_number() OVER (PARTITION BY VENDOR_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT * FROM (
  SELECT v.STATE AS VENDOR_STATE, c.VENDOR_ID, c.CLAIMS,
         CAST(rank() OVER (PARTITION BY v.STATE ORDER BY c.CLAIMS DESC) AS INTEGER) AS RANK
  FROM (SELECT VENDOR_ID, CAST(count(*) AS BIGINT) AS CLAIMS FROM cur WHERE VENDOR_ID IS NOT NULL GROUP BY VENDOR_ID) c
  JOIN curv v ON c.VENDOR_ID = v.VENDOR_ID WHERE v.STATE IS NOT NULL
) WHERE RANK <= 3
