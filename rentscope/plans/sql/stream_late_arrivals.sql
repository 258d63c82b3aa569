-- Records more than an hour behind an earlier record of their partition.
WITH m AS (
  SELECT "partition", "offset", try(decode(key)) AS key_id, "timestamp",
    max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier
  FROM advert_topic)
SELECT "partition", "offset", key_id, "timestamp", max_earlier,
  epoch_us(max_earlier - "timestamp") / 1e6 AS lateness_seconds
FROM m WHERE max_earlier - "timestamp" > INTERVAL 1 HOUR
