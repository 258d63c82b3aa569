-- Short-term over long-term average income per shared postcode.
WITH {long_term_rows}, {short_term_rows}, {compared}
SELECT postalCode, avg_long_term_income, avg_short_term_income,
  CASE WHEN avg_long_term_income <> 0 THEN avg_short_term_income / avg_long_term_income END AS ratio
FROM compared
