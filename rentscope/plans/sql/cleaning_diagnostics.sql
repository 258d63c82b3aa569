-- The counts the cleaning reports.
WITH {short_term_rows},
b AS (SELECT *, CASE WHEN regexp_full_match(bedrooms, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
                     THEN TRY_CAST(trim(bedrooms, E' \t\n\r\f') AS DOUBLE) END AS beds FROM repaired)
SELECT
  (SELECT count(*) FROM room_adverts WHERE postalCode IS NULL) AS long_term_null_postcode,
  (SELECT count(*) FROM stay_listings WHERE zipcode IS NULL) AS short_term_null_zipcode,
  count(*) FILTER (WHERE room_type = 'Private room' AND beds IS NOT NULL AND beds <> 1) AS private_not_one_bedroom,
  count(*) FILTER (WHERE room_type = 'Private room' AND beds IS NULL) AS private_null_bedrooms,
  count(*) FILTER (WHERE room_type = 'Shared room' AND beds IS NOT NULL AND beds <> 1) AS shared_not_one_bedroom,
  count(*) FILTER (WHERE zipcode_fixed IS NULL) AS unresolved_after_repair,
  (SELECT count(*) FROM short_kept) AS kept_after_room_filter
FROM b
