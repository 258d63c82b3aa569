-- Market comparison with only rent filled on the long-term side.
WITH {long_term_rows}, {short_term_rows},
long_avg AS (SELECT postalCode, avg(rent + additionalCostsRaw + registrationCost) AS avg_long_term_income
             FROM long_clean_rent_only GROUP BY postalCode),
short_avg AS (SELECT zipcode, avg(income) AS avg_short_term_income FROM short_income GROUP BY zipcode)
SELECT l.postalCode, l.avg_long_term_income, s.avg_short_term_income
FROM long_avg l JOIN short_avg s ON l.postalCode = s.zipcode
