SELECT VENDOR_ID, VENDOR_NAME, ADDRESS_LINE1, ADDRESS_LINE2, CITY, STATE, POSTAL_CODE, LOADED_AT
FROM repair_vendor QUALIFY row_number() OVER (PARTITION BY VENDOR_ID ORDER BY LOADED_AT DESC) = 1
