-- Every listing against every advert, by great-circle distance.
WITH
places AS (
  SELECT a.latitude AS la, a.longitude AS lo, coalesce(TRY_CAST(nullif(regexp_extract(rent, '([0-9]+)', 1), '') AS DOUBLE), 0)
    + coalesce(TRY_CAST(nullif(regexp_extract(additionalCostsRaw, '([0-9]+)', 1), '') AS DOUBLE), 0)
    + coalesce(TRY_CAST(nullif(regexp_extract(registrationCost, '([0-9]+)', 1), '') AS DOUBLE), 0) AS income
  FROM room_adverts a WHERE abs(a.latitude) <= 90 AND abs(a.longitude) <= 180
),
homes AS (
  SELECT DISTINCT id, room_type,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS la,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lo,
    CASE WHEN regexp_full_match(trim(price), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trim(price) AS DOUBLE) END AS price,
    CASE WHEN regexp_full_match(trim(bedrooms), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(trim(bedrooms) AS DOUBLE) END AS rooms
  FROM stay_listings
)
SELECT id, any_value(CASE WHEN room_type = 'Entire home/apt' AND coalesce(rooms, 0) = 0 THEN price ELSE price * rooms END)
    AS short_term_income,
  count(income) AS n_adverts, avg(income) AS avg_long_term_income
FROM homes h LEFT JOIN places p ON abs(h.la) <= 90 AND abs(h.lo) <= 180 AND 2 * 6371000 * asin(sqrt(least(1,
    sin(radians(p.la - h.la) / 2) ** 2 + cos(radians(p.la)) * cos(radians(h.la)) * sin(radians(p.lo - h.lo) / 2) ** 2))) <= 500
GROUP BY id
