-- Each case with what was loaded, opened and closed by its OPENED_AT.
WITH shown AS (
  SELECT i.*, c.CLAIM_AMOUNT, c.CLAIM_STATUS, c.CUSTOMER_ID, c.AGENT_ID, a.AGENT_NAME
  FROM claim_investigation i
  LEFT JOIN (
    SELECT i.CASE_ID, unnest(max_by(struct_pack(CLAIM_AMOUNT, CLAIM_STATUS, CUSTOMER_ID, AGENT_ID), c.LOADED_AT))
    FROM claim_investigation i JOIN insurance_claim c ON c.TRANSACTION_ID = i.TRANSACTION_ID AND c.LOADED_AT <= i.OPENED_AT
    GROUP BY i.CASE_ID
  ) c ON c.CASE_ID = i.CASE_ID
  ASOF LEFT JOIN agent a ON a.AGENT_ID = c.AGENT_ID AND i.OPENED_AT >= a.LOADED_AT
)
SELECT s.CASE_ID, s.TRANSACTION_ID, s.OPENED_AT, s.CLAIM_AMOUNT, s.CLAIM_STATUS, s.CUSTOMER_ID, s.AGENT_ID, s.AGENT_NAME,
  (SELECT count(DISTINCT c.TRANSACTION_ID) FROM insurance_claim c
   WHERE c.CUSTOMER_ID = s.CUSTOMER_ID AND c.LOADED_AT <= s.OPENED_AT AND c.TRANSACTION_ID <> s.TRANSACTION_ID) AS OTHER_CUSTOMER_CLAIMS,
  (SELECT count(*) FROM shown o
   WHERE o.AGENT_ID = s.AGENT_ID AND o.CASE_ID <> s.CASE_ID AND o.OUTCOME IS NOT NULL
     AND o.OPENED_AT <= s.OPENED_AT AND o.CLOSED_AT <= s.OPENED_AT) AS AGENT_CLOSED_CASES,
  (SELECT count(*) FROM shown o
   WHERE o.AGENT_ID = s.AGENT_ID AND o.CASE_ID <> s.CASE_ID AND o.OUTCOME = 'FRAUD'
     AND o.OPENED_AT <= s.OPENED_AT AND o.CLOSED_AT <= s.OPENED_AT) AS AGENT_FRAUD_CASES
FROM shown s
