-- Distinct room types with their listing counts.
SELECT room_type, count(*) AS n_listings FROM stay_listings GROUP BY room_type
