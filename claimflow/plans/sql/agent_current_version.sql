SELECT AGENT_ID, AGENT_NAME, DATE_OF_JOINING, ADDRESS_LINE1, ADDRESS_LINE2, CITY, STATE, POSTAL_CODE,
       EMP_ROUTING_NUMBER, EMP_ACCT_NUMBER, LOADED_AT
FROM agent QUALIFY row_number() OVER (PARTITION BY AGENT_ID ORDER BY LOADED_AT DESC) = 1
