-- Mean short-term income and listing count per repaired postcode.
WITH {short_term_rows}
SELECT zipcode, avg(income) AS avg_short_term_income, count(*) AS n_listings
FROM short_income GROUP BY zipcode
