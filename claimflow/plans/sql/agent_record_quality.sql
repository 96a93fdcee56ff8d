SELECT * FROM (
  SELECT AGENT_ID, CAST(count(DISTINCT LOADED_AT) AS BIGINT) AS VERSIONS,
         coalesce(bool_or(regexp_matches(AGENT_NAME, '^\s|\s$')), false) AS NAME_BLANKS,
         coalesce(bool_or(STATE <> upper(STATE)), false) AS STATE_NOT_UPPER,
         count(DISTINCT upper(STATE)) > 1 AS STATE_CHANGED
  FROM agent GROUP BY AGENT_ID
) WHERE VERSIONS > 1 OR NAME_BLANKS OR STATE_NOT_UPPER OR STATE_CHANGED
