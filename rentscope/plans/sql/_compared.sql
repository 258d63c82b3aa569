-- Shared steps: the market comparison rows.
long_avg AS (SELECT postalCode, avg(income) AS avg_long_term_income FROM long_income GROUP BY postalCode),
short_avg AS (SELECT zipcode, avg(income) AS avg_short_term_income FROM short_income GROUP BY zipcode),
compared AS (
  SELECT l.postalCode, l.avg_long_term_income, s.avg_short_term_income
  FROM long_avg l JOIN short_avg s ON l.postalCode = s.zipcode
)
