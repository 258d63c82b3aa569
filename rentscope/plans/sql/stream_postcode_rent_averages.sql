-- Record count and average rent per postcode, copies counted once.
WITH {payloads},
once AS (SELECT DISTINCT ON (key, value) * FROM decoded WHERE is_valid)
SELECT postalCode, count(*) AS n_records,
  avg(TRY_CAST(nullif(regexp_extract(rent, '([0-9]+)', 1), '') AS DOUBLE)) AS avg_rent
FROM once GROUP BY postalCode
