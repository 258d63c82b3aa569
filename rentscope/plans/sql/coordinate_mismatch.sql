-- Listings more than 1 km from their postcode's centre.
WITH {short_term_rows},
d AS (
  SELECT r.id, r.zipcode_fixed AS zipcode, r.latitude, r.longitude,
    2 * 6371000 * asin(sqrt(least(1.0,
      pow(sin(radians(c.latitude - r.plat) / 2), 2)
      + cos(radians(r.plat)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - r.plon) / 2), 2)))) AS distance_m
  FROM repaired r JOIN postcode_centres c ON r.zipcode_fixed = c.postcode
  WHERE r.zipcode_class IN ('keep', 'embedded') AND r.plat IS NOT NULL AND r.plon IS NOT NULL)
SELECT * FROM d WHERE distance_m > 1000
