-- The latest crawl of each advert against its last record on the topic.
WITH {payloads},
topic_side AS (
  SELECT key_id AS id, value IS NULL AS gone, postalCode, rent, additionalCostsRaw, registrationCost, deposit, areaSqm,
    matchCapacity, availability
  FROM decoded WHERE key IS NOT NULL AND (value IS NULL OR is_valid)
  QUALIFY row_number() OVER (PARTITION BY key_id ORDER BY "offset" DESC) = 1
),
batch_side AS (
  SELECT _id[1] AS id, * EXCLUDE (_id) FROM room_adverts WHERE _id[1] IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY _id[1] ORDER BY crawledAt DESC NULLS LAST,
    postalCode DESC NULLS LAST, rent DESC NULLS LAST, additionalCostsRaw DESC NULLS LAST, registrationCost DESC NULLS LAST,
    deposit DESC NULLS LAST, areaSqm DESC NULLS LAST, matchCapacity DESC NULLS LAST, availability DESC NULLS LAST) = 1
)
SELECT coalesce(b.id, s.id) AS advert_id,
  CASE WHEN b.id IS NULL THEN 'stream_only' WHEN s.gone THEN 'withdrawn' WHEN s.id IS NULL THEN 'batch_only'
    WHEN len(fields) = 0 THEN 'same' ELSE 'changed' END AS status,
  CASE WHEN b.id IS NOT NULL AND NOT s.gone THEN fields END AS changed_fields
FROM batch_side b FULL JOIN topic_side s ON b.id = s.id,
LATERAL (SELECT list_filter([
    CASE WHEN b.postalCode IS DISTINCT FROM s.postalCode THEN 'postalCode' END,
    CASE WHEN b.rent IS DISTINCT FROM s.rent THEN 'rent' END,
    CASE WHEN b.additionalCostsRaw IS DISTINCT FROM s.additionalCostsRaw THEN 'additionalCostsRaw' END,
    CASE WHEN b.registrationCost IS DISTINCT FROM s.registrationCost THEN 'registrationCost' END,
    CASE WHEN b.deposit IS DISTINCT FROM s.deposit THEN 'deposit' END,
    CASE WHEN b.areaSqm IS DISTINCT FROM s.areaSqm THEN 'areaSqm' END,
    CASE WHEN b.matchCapacity IS DISTINCT FROM s.matchCapacity THEN 'matchCapacity' END,
    CASE WHEN b.availability IS DISTINCT FROM s.availability THEN 'availability' END], lambda x: x IS NOT NULL) AS fields)
WHERE b.id IS NOT NULL OR NOT s.gone
