-- Both top-twenty rankings in long form.
WITH {long_term_rows}, {short_term_rows}, {compared},
tl AS (SELECT 'long_term' AS panel, * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_long_term_income DESC NULLS LAST, postalCode) AS INTEGER) AS rank, *
  FROM compared) WHERE rank <= 20),
ts AS (SELECT 'short_term' AS panel, * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_short_term_income DESC NULLS LAST, postalCode) AS INTEGER) AS rank, *
  FROM compared) WHERE rank <= 20),
panels AS (SELECT * FROM tl UNION ALL SELECT * FROM ts)
SELECT panel, rank, postalCode, 'long_term' AS market, avg_long_term_income AS income FROM panels
UNION ALL
SELECT panel, rank, postalCode, 'short_term' AS market, avg_short_term_income AS income FROM panels
