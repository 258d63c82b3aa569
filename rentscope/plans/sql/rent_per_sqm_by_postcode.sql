-- Average rent per square metre per advert postcode.
WITH {long_term_rows}
SELECT postalCode, count(*) AS n_adverts, avg(rent / areaSqm) AS avg_rent_per_sqm
FROM advert_amounts WHERE rent IS NOT NULL AND areaSqm > 0 GROUP BY postalCode
