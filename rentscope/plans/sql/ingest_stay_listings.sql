-- The listings export unchanged.
SELECT * FROM stay_listings
