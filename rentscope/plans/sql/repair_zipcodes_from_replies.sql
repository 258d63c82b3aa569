-- Listing postcodes repaired from the cached service replies.
WITH {short_term_rows}, {reply_cache}
SELECT l.id, l.zipcode AS zipcode_raw, l.zipcode_class,
  regexp_replace(CASE WHEN l.zipcode_class IN ('missing', 'junk', 'partial') THEN
                        CASE WHEN c.outcome = 'found' THEN c.postcode END
                      WHEN l.zipcode_class = 'embedded' THEN l.emb
                      ELSE l.zipcode END, '[^0-9a-zA-Z]+', '', 'g') AS zipcode
FROM listing_classes l LEFT JOIN reply_cache c ON l.latitude = c.latitude AND l.longitude = c.longitude
