-- Start, end and open end of each advert's availability.
WITH p AS (
  SELECT _id[1] AS _id, availability,
    CASE WHEN regexp_matches(availability, '^(.*?) - (.*)$') THEN regexp_extract(availability, '^(.*?) - (.*)$', 1) END AS a,
    CASE WHEN regexp_matches(availability, '^(.*?) - (.*)$') THEN regexp_extract(availability, '^(.*?) - (.*)$', 2) END AS b
  FROM room_adverts)
SELECT _id, availability,
  CASE WHEN regexp_full_match(a, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(a AS DATE) END AS available_from,
  CASE WHEN regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(b AS DATE) END AS available_until,
  CASE WHEN b = 'Indefinite period' THEN true
       WHEN regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(b AS DATE) IS NOT NULL THEN false END AS open_ended
FROM p
