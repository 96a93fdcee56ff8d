-- Claimed amounts by type, quarter of the claim and age in quarters; later cells from the growth of earlier quarters.
WITH RECURSIVE rows_ AS (
  SELECT DISTINCT TRANSACTION_ID, LOADED_AT, INSURANCE_TYPE, CLAIM_AMOUNT,
    year(TXN_DATE_TIME) * 4 + quarter(TXN_DATE_TIME) - 1 AS origin,
    year(LOADED_AT) * 4 + quarter(LOADED_AT) - 1 AS loaded
  FROM insurance_claim
), bounds AS (SELECT max(loaded) AS last_q FROM rows_
), origins AS (
  SELECT DISTINCT INSURANCE_TYPE, origin FROM rows_, bounds WHERE origin <= last_q
), grid AS (
  SELECT o.INSURANCE_TYPE, o.origin, unnest(range(0, last_q - min(o.origin) OVER (PARTITION BY o.INSURANCE_TYPE) + 1))::INT AS age, last_q
  FROM origins o, bounds
), ends AS (SELECT unnest(range((SELECT min(loaded) FROM rows_), (SELECT last_q FROM bounds) + 1)) AS q
), known AS (
  SELECT q, TRANSACTION_ID, unnest(max_by(struct_pack(INSURANCE_TYPE, origin, CLAIM_AMOUNT), LOADED_AT))
  FROM ends JOIN rows_ ON loaded <= q GROUP BY q, TRANSACTION_ID
), sums AS (
  SELECT INSURANCE_TYPE, origin, q, sum(CLAIM_AMOUNT) AS amount FROM known WHERE origin IS NOT NULL GROUP BY ALL
), observed AS (
  SELECT g.INSURANCE_TYPE, g.origin, g.age, coalesce(s.amount, 0)::DOUBLE AS amount
  FROM grid g LEFT JOIN sums s ON s.INSURANCE_TYPE IS NOT DISTINCT FROM g.INSURANCE_TYPE AND s.origin = g.origin AND s.q = g.origin + g.age
  WHERE g.origin + g.age <= g.last_q
), growth AS (
  SELECT b.INSURANCE_TYPE, b.age, CASE WHEN sum(a.amount) <> 0 THEN sum(b.amount) / sum(a.amount) END AS factor
  FROM observed a JOIN observed b ON a.INSURANCE_TYPE IS NOT DISTINCT FROM b.INSURANCE_TYPE AND a.origin = b.origin AND b.age = a.age + 1
  GROUP BY ALL
), cells AS (
  SELECT INSURANCE_TYPE, origin, age, amount, 0 AS projected FROM observed, bounds WHERE origin + age = last_q
  UNION ALL
  SELECT c.INSURANCE_TYPE, c.origin, c.age + 1, c.amount * f.factor, 1
  FROM cells c
  JOIN grid g ON g.INSURANCE_TYPE IS NOT DISTINCT FROM c.INSURANCE_TYPE AND g.origin = c.origin AND g.age = c.age + 1
  LEFT JOIN growth f ON f.INSURANCE_TYPE IS NOT DISTINCT FROM c.INSURANCE_TYPE AND f.age = c.age + 1
)
SELECT INSURANCE_TYPE, make_date(origin // 4, origin % 4 * 3 + 1, 1) AS ORIGIN_QUARTER, age AS AGE, amount AS REPORTED_AMOUNT, projected AS PROJECTED
FROM (SELECT * FROM cells WHERE projected = 1 UNION ALL SELECT *, 0 FROM observed)
