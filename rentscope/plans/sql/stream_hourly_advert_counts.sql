-- Records per UTC hour of their create time.
WITH {payloads}
SELECT date_trunc('hour', "timestamp") AS window_start, date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
  count(*) AS n_records, count(*) FILTER (WHERE is_valid) AS n_valid, count(*) FILTER (WHERE value IS NULL) AS n_deletes,
  count(DISTINCT key) AS n_keys
FROM payloads GROUP BY 1, 2
