-- Repaired postcode of every listing row.
WITH {short_term_rows}
SELECT id, zipcode_raw, zipcode_class, zipcode_fixed AS zipcode FROM repaired
