-- Market comparison with exact copies counted once.
WITH stay_once AS (SELECT DISTINCT ON (id) * FROM stay_listings),
{short_term_rows},
adverts_once AS (SELECT DISTINCT * FROM room_adverts),
long_once AS (
  SELECT postalCode,
    coalesce(TRY_CAST(nullif(regexp_extract(rent, '([0-9]+)', 1), '') AS DOUBLE), 0)
    + coalesce(TRY_CAST(nullif(regexp_extract(additionalCostsRaw, '([0-9]+)', 1), '') AS DOUBLE), 0)
    + coalesce(TRY_CAST(nullif(regexp_extract(registrationCost, '([0-9]+)', 1), '') AS DOUBLE), 0) AS income
  FROM adverts_once),
long_avg AS (SELECT postalCode, avg(income) AS a FROM long_once GROUP BY postalCode),
short_avg AS (SELECT zipcode, avg(income) AS a FROM short_income GROUP BY zipcode)
SELECT l.postalCode, l.a AS avg_long_term_income, s.a AS avg_short_term_income
FROM long_avg l JOIN short_avg s ON l.postalCode = s.zipcode
