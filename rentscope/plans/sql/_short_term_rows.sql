-- Shared steps: short-stay listings classified, looked up by brute force
-- against every postcode centre, repaired, cleaned, with their income.
listing_points AS (
  SELECT *,
    CASE WHEN regexp_full_match(latitude, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
         THEN TRY_CAST(trim(latitude, E' \t\n\r\f') AS DOUBLE) END AS plat,
    CASE WHEN regexp_full_match(longitude, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
         THEN TRY_CAST(trim(longitude, E' \t\n\r\f') AS DOUBLE) END AS plon,
    regexp_extract(zipcode, '(?:^|[^A-Za-z0-9_])([0-9]{4}\s*[A-Z]{2})(?:[^A-Za-z0-9_]|$)', 1) AS emb
  FROM {listing_source}
),
listing_classes AS (
  SELECT *,
    CASE WHEN zipcode IS NULL OR zipcode = '' THEN 'missing'
         WHEN zipcode IN ('b', '0', '342HUIS') THEN 'junk'
         WHEN emb <> '' AND emb <> zipcode THEN 'embedded'
         WHEN regexp_full_match(zipcode, '[0-9]{4}') THEN 'partial'
         ELSE 'keep' END AS zipcode_class
  FROM listing_points
),
point_distances AS (
  SELECT p.latitude, p.longitude, c.postcode,
    2 * 6371000 * asin(sqrt(least(1.0,
      pow(sin(radians(c.latitude - p.plat) / 2), 2)
      + cos(radians(p.plat)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - p.plon) / 2), 2)))) AS d
  FROM (SELECT DISTINCT latitude, longitude, plat, plon FROM listing_points
        WHERE plat IS NOT NULL AND plon IS NOT NULL) p
  CROSS JOIN postcode_centres c
),
nearest AS (
  SELECT latitude, longitude, postcode, d AS distance_m FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY d, postcode) AS rn
    FROM point_distances WHERE d <= 250) WHERE rn = 1
),
repaired AS (
  SELECT l.*, l.zipcode AS zipcode_raw,
    regexp_replace(CASE WHEN l.zipcode_class IN ('missing', 'junk', 'partial') THEN n.postcode
                        WHEN l.zipcode_class = 'embedded' THEN l.emb
                        ELSE l.zipcode END, '[^0-9a-zA-Z]+', '', 'g') AS zipcode_fixed
  FROM listing_classes l
  LEFT JOIN nearest n ON l.latitude = n.latitude AND l.longitude = n.longitude
),
short_clean AS (
  SELECT id, zipcode_fixed AS zipcode, room_type, accommodates,
    CASE WHEN regexp_full_match(bedrooms, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
         THEN TRY_CAST(trim(bedrooms, E' \t\n\r\f') AS DOUBLE) END AS bedrooms,
    CASE WHEN regexp_full_match(price, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
         THEN TRY_CAST(trim(price, E' \t\n\r\f') AS DOUBLE) END AS price,
    review_scores_value
  FROM repaired
),
short_kept AS (
  SELECT * FROM short_clean
  WHERE NOT coalesce(room_type = 'Private room' AND (bedrooms IS NULL OR bedrooms <> 1), false)
),
short_income AS (
  SELECT *, CASE WHEN coalesce(room_type = 'Entire home/apt' AND (bedrooms IS NULL OR bedrooms = 0), false)
                 THEN price ELSE price * bedrooms END AS income
  FROM short_kept
)
