-- Median rent per area and month, against the same month a year earlier.
WITH rents AS (
  SELECT postalCode[1:4] AS pc4, CAST(date_trunc('month', crawledAt AT TIME ZONE 'UTC') AS DATE) AS month,
    TRY_CAST(nullif(replace(regexp_extract(rent, '[0-9]+(\.[0-9]{3}\b)*'), '.', ''), '') AS DOUBLE) AS rent
  FROM (SELECT * REPLACE (CAST(crawledAt AS TIMESTAMPTZ) AS crawledAt) FROM room_adverts)
  WHERE regexp_full_match(postalCode[1:4], '[0-9]{4}') AND crawledAt IS NOT NULL
),
medians AS (
  SELECT pc4, month, count(*) AS n_rents, median(rent) AS median_rent FROM rents WHERE rent IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.median_rent / nullif(y.median_rent, 0) - 1 AS yearly_change
FROM medians m LEFT JOIN medians y ON y.pc4 = m.pc4 AND y.month = m.month - INTERVAL 1 YEAR
