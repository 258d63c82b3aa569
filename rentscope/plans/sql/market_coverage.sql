-- Every postcode of either market with both averages.
WITH {long_term_rows}, {short_term_rows},
long_avg AS (SELECT postalCode AS k, avg(income) AS a FROM long_income WHERE postalCode IS NOT NULL GROUP BY 1),
short_avg AS (SELECT zipcode AS k, avg(income) AS a FROM short_income WHERE zipcode IS NOT NULL GROUP BY 1)
SELECT coalesce(l.k, s.k) AS postalCode, l.a AS avg_long_term_income, s.a AS avg_short_term_income,
  CASE WHEN l.k IS NOT NULL AND s.k IS NOT NULL THEN 'both'
       WHEN l.k IS NOT NULL THEN 'long_term_only' ELSE 'short_term_only' END AS coverage
FROM long_avg l FULL OUTER JOIN short_avg s ON l.k = s.k
