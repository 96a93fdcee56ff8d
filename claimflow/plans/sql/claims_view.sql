WITH cur AS (
  SELECT * FROM insurance_claim
  QUALIFY row_number() OVER (PARTITION BY TRANSACTION_ID ORDER BY LOADED_AT DESC) = 1
), cura AS (
  SELECT * FROM agent QUALIFY row_number() OVER (PARTITION BY AGENT_ID ORDER BY LOADED_AT DESC) = 1
), curv AS (
  SELECT * FROM repair_vendor QUALIFY row_number() OVER (PARTITION BY VENDOR_ID ORDER BY LOADED_AT DESC) = 1
)
SELECT c.TRANSACTION_ID, c.AGENT_ID, c.VENDOR_ID, c.INSURANCE_TYPE, c.STATE AS CUSTOMER_STATE,
       c.POSTAL_CODE AS CUSTOMER_POSTAL_CODE, c.INCIDENT_STATE, a.AGENT_NAME, a.STATE AS AGENT_STATE,
       a.CITY AS AGENT_CITY, v.VENDOR_NAME, v.STATE AS VENDOR_STATE, v.POSTAL_CODE AS VENDOR_POSTAL_CODE
FROM cur c LEFT JOIN cura a ON c.AGENT_ID = a.AGENT_ID LEFT JOIN curv v ON c.VENDOR_ID = v.VENDOR_ID
