-- Share of each postcode's listings held by its largest host.
WITH stay_once AS (SELECT DISTINCT ON (id) * FROM stay_listings),
{short_term_rows},
per_host AS (SELECT zipcode_fixed AS zipcode, host_id, count(*) AS n FROM repaired
             WHERE zipcode_fixed IS NOT NULL AND host_id IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY zipcode ORDER BY n DESC, host_id) AS rn,
                  sum(n) OVER (PARTITION BY zipcode) AS n_listings, count(*) OVER (PARTITION BY zipcode) AS n_hosts
           FROM per_host)
SELECT zipcode, n_listings, n_hosts, host_id AS top_host_id, n AS top_host_listings, n / n_listings AS top_host_share
FROM ranked WHERE rn = 1
