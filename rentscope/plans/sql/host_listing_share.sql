-- Distinct listings, share, postcodes and mean income per host.
WITH stay_once AS (SELECT DISTINCT ON (id) * FROM stay_listings),
{short_term_rows},
supply AS (SELECT host_id, count(*) AS n_listings, count(DISTINCT zipcode_fixed) AS n_zipcodes
           FROM repaired GROUP BY host_id),
income AS (SELECT r.host_id, avg(s.income) AS avg_short_term_income
           FROM short_income s JOIN repaired r ON s.id = r.id GROUP BY r.host_id)
SELECT s.host_id, s.n_listings, s.n_listings / (SELECT sum(n_listings) FROM supply) AS listing_share,
  s.n_zipcodes, i.avg_short_term_income
FROM supply s LEFT JOIN income i ON s.host_id IS NOT DISTINCT FROM i.host_id
