-- The reply cache with the service's answer for every point that needed one.
WITH {short_term_rows}, {reply_cache},
asked AS (
  SELECT DISTINCT l.latitude, l.longitude FROM listing_classes l
  LEFT JOIN reply_cache c ON l.latitude = c.latitude AND l.longitude = c.longitude
  WHERE zipcode_class IN ('missing', 'junk', 'partial') AND plat IS NOT NULL AND plon IS NOT NULL
    AND coalesce(c.outcome, 'failed') = 'failed'
),
answers AS (
  SELECT a.latitude, a.longitude, s.http_status, CASE WHEN json_valid(s.body) THEN s.body END AS body
  FROM asked a LEFT JOIN (SELECT * FROM geocoder_service
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY answer_id) = 1) s
    ON s.latitude = a.latitude AND s.longitude = a.longitude
),
judged AS (
  SELECT latitude, longitude, regexp_replace(json_extract_string(body, '$.address.postcode'), '[^0-9a-zA-Z]+', '', 'g') AS postcode,
    CASE WHEN json_extract_string(body, '$.address.postcode') IS NOT NULL THEN 'found'
      WHEN http_status = 200 AND body IS NOT NULL THEN 'not_found' ELSE 'failed' END AS outcome
  FROM answers
)
SELECT coalesce(j.latitude, c.latitude) AS latitude, coalesce(j.longitude, c.longitude) AS longitude,
  CASE WHEN j.latitude IS NULL THEN c.postcode ELSE j.postcode END AS postcode, coalesce(j.outcome, c.outcome) AS outcome,
  coalesce(c.attempts, 0) + (j.latitude IS NOT NULL)::INT AS attempts, j.latitude IS NOT NULL AS asked
FROM reply_cache c FULL JOIN judged j ON c.latitude = j.latitude AND c.longitude = j.longitude
