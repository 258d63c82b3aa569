-- Both markets per gazetteer district.
WITH {long_term_rows}, {short_term_rows},
l AS (SELECT c.district, avg(income) AS a, count(*) AS n FROM long_income i
      JOIN postcode_centres c ON i.postalCode = c.postcode GROUP BY 1),
s AS (SELECT c.district, avg(income) AS a, count(*) AS n FROM short_income i
      JOIN postcode_centres c ON i.zipcode = c.postcode GROUP BY 1)
SELECT l.district, l.a AS avg_long_term_income, s.a AS avg_short_term_income, l.n AS n_long_term, s.n AS n_short_term
FROM l JOIN s ON l.district = s.district
