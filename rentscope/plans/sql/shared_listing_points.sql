-- Coordinate pairs used by two or more listing ids.
WITH ids AS (SELECT DISTINCT ON (latitude, longitude, id) latitude, longitude, id, host_id FROM stay_listings
             WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT latitude, longitude, count(*) AS n_ids, count(DISTINCT host_id) AS n_hosts, min(id) AS first_id, max(id) AS last_id
FROM ids GROUP BY latitude, longitude HAVING count(*) > 1
