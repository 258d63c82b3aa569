-- Spread of incomes per market and postcode.
WITH {long_term_rows}, {short_term_rows},
incomes AS (
  SELECT 'long_term' AS market, postalCode AS postcode, income FROM long_income
  UNION ALL SELECT 'short_term', zipcode, income FROM short_income)
SELECT market, postcode, count(*) AS n_rows, count(income) AS n_income, min(income) AS min_income,
  max(income) AS max_income, avg(income) AS avg_income, stddev_samp(income) AS stddev_income
FROM incomes GROUP BY market, postcode
