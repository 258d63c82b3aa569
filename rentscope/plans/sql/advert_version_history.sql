-- Versions of each advert with the span each was current.
WITH {payloads},
recs AS (SELECT key_id AS advert_id, value, "timestamp", "offset", postalCode, rent
         FROM decoded WHERE key IS NOT NULL AND (value IS NULL OR is_valid)),
marked AS (SELECT *, lag("offset") OVER w IS NULL AS first_,
                  value IS NOT DISTINCT FROM lag(value) OVER w AS repeat_
           FROM recs WINDOW w AS (PARTITION BY advert_id ORDER BY "timestamp", "offset")),
kept AS (SELECT *, lead("timestamp") OVER (PARTITION BY advert_id ORDER BY "timestamp", "offset") AS valid_to
         FROM marked WHERE first_ OR NOT repeat_)
SELECT advert_id,
  CAST(row_number() OVER (PARTITION BY advert_id ORDER BY "timestamp", "offset") AS INTEGER) AS version,
  "timestamp" AS valid_from, valid_to, postalCode, rent, valid_to IS NULL AS is_current
FROM kept WHERE value IS NOT NULL
