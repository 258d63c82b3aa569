-- Short-term income per repaired postcode and room type.
WITH {short_term_rows}
SELECT zipcode, room_type, count(*) AS n_listings, avg(income) AS avg_short_term_income
FROM short_income GROUP BY zipcode, room_type
