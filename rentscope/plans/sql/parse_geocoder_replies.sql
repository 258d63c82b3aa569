-- Postcode and outcome of each geocoder reply.
SELECT request_id, latitude, longitude, pc AS postcode,
  CASE WHEN pc IS NOT NULL THEN 'found'
       WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) THEN 'not_found'
       ELSE 'failed' END AS outcome
FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract_string(body, '$.address.postcode') END AS pc
      FROM geocoder_replies)
