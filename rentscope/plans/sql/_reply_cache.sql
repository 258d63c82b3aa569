-- Shared steps: parsed geocoder replies and one cache entry per point.
parsed_replies AS (
  SELECT *, CASE WHEN pc IS NOT NULL THEN 'found'
       WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) THEN 'not_found'
       ELSE 'failed' END AS outcome
  FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.address.postcode') END AS pc
        FROM geocoder_replies)
),
reply_cache AS (
  SELECT latitude, longitude,
    CASE WHEN outcome = 'found' THEN regexp_replace(pc, '[^0-9a-zA-Z]+', '', 'g') END AS postcode,
    outcome, attempts, requested_at AS chosen_at
  FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude
          ORDER BY (outcome <> 'failed') DESC, requested_at DESC, request_id DESC) AS rn,
        count(*) OVER (PARTITION BY latitude, longitude) AS attempts
        FROM parsed_replies)
  WHERE rn = 1
)
