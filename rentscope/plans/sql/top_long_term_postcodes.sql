-- Twenty shared postcodes with the highest long-term average.
WITH {long_term_rows}, {short_term_rows}, {compared}
SELECT CAST(row_number() OVER (ORDER BY avg_long_term_income DESC NULLS LAST, postalCode) AS INTEGER) AS rank,
  postalCode, avg_long_term_income, avg_short_term_income
FROM compared ORDER BY rank LIMIT 20
