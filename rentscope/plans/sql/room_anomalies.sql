-- Private and shared rooms whose bedroom count is not one.
WITH b AS (
  SELECT id, room_type, bedrooms,
    CASE WHEN regexp_full_match(bedrooms, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*')
         THEN TRY_CAST(trim(bedrooms, E' \t\n\r\f') AS DOUBLE) END AS bedrooms_value
  FROM stay_listings)
SELECT * FROM b WHERE room_type IN ('Private room', 'Shared room') AND bedrooms_value IS NOT NULL AND bedrooms_value <> 1
