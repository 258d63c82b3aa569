-- Shared steps: topic records with their payload text, validity and fields.
payload_text AS (
  SELECT *, try(decode(value)) AS txt, try(decode(key)) AS key_id FROM advert_topic
),
payloads AS (
  SELECT *,
    coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_valid
  FROM payload_text
),
decoded AS (
  SELECT *,
    CASE WHEN is_valid THEN json_extract_string(txt, '$.postalCode') END AS postalCode,
    CASE WHEN is_valid THEN json_extract_string(txt, '$.rent') END AS rent,
    CASE WHEN is_valid THEN json_extract_string(txt, '$.additionalCostsRaw') END AS additionalCostsRaw,
    CASE WHEN is_valid THEN json_extract_string(txt, '$.registrationCost') END AS registrationCost,
    CASE WHEN is_valid THEN json_extract_string(txt, '$.deposit') END AS deposit,
    CASE WHEN is_valid THEN json_extract_string(txt, '$.areaSqm') END AS areaSqm,
    CASE WHEN is_valid THEN json_extract_string(txt, '$.matchCapacity') END AS matchCapacity,
    CASE WHEN is_valid THEN json_extract_string(txt, '$.availability') END AS availability,
    CASE WHEN is_valid THEN TRY_CAST(json_extract_string(txt, '$.crawledAt') AS TIMESTAMPTZ) END AS crawledAt
  FROM payloads
)
