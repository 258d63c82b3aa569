-- Agreement of the gazetteer lookup and the service on shared points.
WITH {short_term_rows}, {reply_cache},
gaz AS (SELECT p.latitude, p.longitude, n.postcode AS g
        FROM (SELECT DISTINCT latitude, longitude FROM listing_points WHERE plat IS NOT NULL AND plon IS NOT NULL) p
        LEFT JOIN nearest n ON p.latitude = n.latitude AND p.longitude = n.longitude),
both_ AS (SELECT g, c.postcode AS s FROM gaz JOIN reply_cache c ON gaz.latitude = c.latitude AND gaz.longitude = c.longitude)
SELECT CASE WHEN g IS NOT NULL AND s IS NOT NULL AND g = s THEN 'same'
            WHEN g IS NOT NULL AND s IS NOT NULL AND length(s) = 4 AND substr(g, 1, 4) = s THEN 'same_area'
            WHEN g IS NOT NULL AND s IS NOT NULL THEN 'differ'
            WHEN g IS NOT NULL THEN 'gazetteer_only'
            WHEN s IS NOT NULL THEN 'service_only' ELSE 'neither' END AS agreement,
  count(*) AS n_points
FROM both_ GROUP BY 1
