-- Market comparison with the long-term side from the current adverts.
WITH {payloads}, {short_term_rows},
last_ AS (SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY "offset" DESC) AS rn
          FROM decoded WHERE key IS NOT NULL AND (value IS NULL OR is_valid)),
cur AS (SELECT * FROM last_ WHERE rn = 1 AND value IS NOT NULL),
long_avg AS (SELECT postalCode, avg(
    coalesce(TRY_CAST(nullif(regexp_extract(rent, '([0-9]+)', 1), '') AS DOUBLE), 0)
  + coalesce(TRY_CAST(nullif(regexp_extract(additionalCostsRaw, '([0-9]+)', 1), '') AS DOUBLE), 0)
  + coalesce(TRY_CAST(nullif(regexp_extract(registrationCost, '([0-9]+)', 1), '') AS DOUBLE), 0)) AS a
  FROM cur GROUP BY postalCode),
short_avg AS (SELECT zipcode, avg(income) AS a FROM short_income GROUP BY zipcode)
SELECT l.postalCode, l.a AS avg_long_term_income, s.a AS avg_short_term_income
FROM long_avg l JOIN short_avg s ON l.postalCode = s.zipcode
