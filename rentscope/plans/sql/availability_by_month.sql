-- Adverts becoming available per month and four-digit area.
WITH p AS (
  SELECT postalCode,
    CASE WHEN regexp_matches(availability, '^(.*?) - (.*)$') THEN regexp_extract(availability, '^(.*?) - (.*)$', 1) END AS a,
    CASE WHEN regexp_matches(availability, '^(.*?) - (.*)$') THEN regexp_extract(availability, '^(.*?) - (.*)$', 2) END AS b
  FROM room_adverts),
d AS (
  SELECT CASE WHEN regexp_full_match(substr(postalCode, 1, 4), '[0-9]{4}') THEN substr(postalCode, 1, 4) END AS pc4,
    CASE WHEN regexp_full_match(a, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(a AS DATE) END AS start, b
  FROM p)
SELECT pc4, CAST(date_trunc('month', start) AS DATE) AS month, count(*) AS n_adverts,
  count(*) FILTER (WHERE b = 'Indefinite period') AS n_open_ended
FROM d WHERE start IS NOT NULL GROUP BY 1, 2
