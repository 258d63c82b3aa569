-- Nearest centre within 250 m of each distinct parsed point, by brute force.
WITH {short_term_rows}
SELECT p.latitude, p.longitude, n.postcode, n.distance_m
FROM (SELECT DISTINCT latitude, longitude FROM listing_points
      WHERE plat IS NOT NULL AND plon IS NOT NULL) p
LEFT JOIN nearest n ON p.latitude = n.latitude AND p.longitude = n.longitude
