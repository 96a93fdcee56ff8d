WITH v AS (
  SELECT * FROM agent QUALIFY row_number() OVER (PARTITION BY AGENT_ID, LOADED_AT ORDER BY LOADED_AT) = 1
)
SELECT AGENT_ID, LOADED_AT AS VALID_FROM,
       lead(LOADED_AT) OVER (PARTITION BY AGENT_ID ORDER BY LOADED_AT) AS VALID_TO,
       lead(LOADED_AT) OVER (PARTITION BY AGENT_ID ORDER BY LOADED_AT) IS NULL AS IS_CURRENT,
       ADDRESS_LINE1, ADDRESS_LINE2, CITY, STATE, POSTAL_CODE
FROM v
