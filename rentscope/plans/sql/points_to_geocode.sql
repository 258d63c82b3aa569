-- Points of rows needing a lookup without a usable cached reply.
WITH {short_term_rows}, {reply_cache},
pts AS (SELECT latitude, longitude, count(*) AS n_rows FROM listing_classes
        WHERE zipcode_class IN ('missing', 'junk', 'partial') AND plat IS NOT NULL AND plon IS NOT NULL
        GROUP BY 1, 2)
SELECT p.latitude, p.longitude, p.n_rows, coalesce(c.outcome = 'failed', false) AS cached_failure
FROM pts p LEFT JOIN reply_cache c ON p.latitude = c.latitude AND p.longitude = c.longitude
WHERE c.outcome IS NULL OR c.outcome = 'failed'
