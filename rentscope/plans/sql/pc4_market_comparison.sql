-- Both markets per four-digit postcode area.
WITH {long_term_rows}, {short_term_rows},
l AS (SELECT substr(postalCode, 1, 4) AS pc4, avg(income) AS a, count(*) AS n FROM long_income
      WHERE regexp_full_match(substr(postalCode, 1, 4), '[0-9]{4}') GROUP BY 1),
s AS (SELECT substr(zipcode, 1, 4) AS pc4, avg(income) AS a, count(*) AS n FROM short_income
      WHERE regexp_full_match(substr(zipcode, 1, 4), '[0-9]{4}') GROUP BY 1)
SELECT l.pc4, l.a AS avg_long_term_income, s.a AS avg_short_term_income, l.n AS n_long_term, s.n AS n_short_term
FROM l JOIN s ON l.pc4 = s.pc4
