-- Rows and distinct parsed points per postcode class.
WITH {short_term_rows}
SELECT zipcode_class, count(*) AS n_rows,
  count(DISTINCT CASE WHEN plat IS NOT NULL AND plon IS NOT NULL THEN (latitude, longitude) END) AS n_points
FROM listing_classes GROUP BY zipcode_class
