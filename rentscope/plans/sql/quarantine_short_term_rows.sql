-- Cleaned listings breaking a rule, one row per broken rule.
WITH {short_term_rows}
SELECT id, zipcode, room_type, bedrooms, price, 'zipcode_missing' AS rule FROM short_kept WHERE zipcode IS NULL OR zipcode = ''
UNION ALL SELECT id, zipcode, room_type, bedrooms, price, 'zipcode_too_long' FROM short_kept WHERE length(zipcode) > 6
UNION ALL SELECT id, zipcode, room_type, bedrooms, price, 'shared_not_one_bedroom' FROM short_kept
  WHERE room_type = 'Shared room' AND bedrooms IS NOT NULL AND bedrooms <> 1
UNION ALL SELECT id, zipcode, room_type, bedrooms, price, 'price_missing' FROM short_kept WHERE price IS NULL
