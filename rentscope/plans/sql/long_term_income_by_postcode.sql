-- Mean long-term income and advert count per postcode as written.
WITH {long_term_rows}
SELECT postalCode, avg(income) AS avg_long_term_income, count(*) AS n_adverts
FROM long_income GROUP BY postalCode
