-- One record per distinct (key, value): the lowest (partition, offset).
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM (
  SELECT *, row_number() OVER (PARTITION BY key, value ORDER BY "partition", "offset") AS rn FROM advert_topic)
WHERE rn = 1
