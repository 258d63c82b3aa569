-- Listings whose postcode stays NULL after repair.
WITH {short_term_rows}
SELECT id, zipcode_raw AS zipcode, zipcode_class, latitude, longitude,
  CASE WHEN plat IS NULL OR plon IS NULL THEN 'coordinates_unparsed' ELSE 'no_centre_in_range' END AS reason
FROM repaired WHERE zipcode_fixed IS NULL
