-- Cleaned short-stay listings (room filter applied).
WITH {short_term_rows}
SELECT zipcode, room_type, accommodates, bedrooms, price, review_scores_value FROM short_kept
