-- Market comparison on upper-cased alphanumeric postcodes.
WITH {long_term_rows}, {short_term_rows},
long_avg AS (SELECT upper(regexp_replace(postalCode, '[^0-9a-zA-Z]+', '', 'g')) AS k, avg(income) AS a
             FROM long_income GROUP BY 1),
short_avg AS (SELECT upper(regexp_replace(zipcode, '[^0-9a-zA-Z]+', '', 'g')) AS k, avg(income) AS a
              FROM short_income GROUP BY 1)
SELECT l.k AS postalCode, l.a AS avg_long_term_income, s.a AS avg_short_term_income
FROM long_avg l JOIN short_avg s ON l.k = s.k
