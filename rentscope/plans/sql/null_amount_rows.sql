-- Income amounts still missing after the rent-only cleaning.
WITH cells AS (
  SELECT _id[1] AS _id, postalCode, u.column_name, u.raw_value FROM room_adverts,
  LATERAL (VALUES ('registrationCost', registrationCost), ('additionalCostsRaw', additionalCostsRaw),
                  ('rent', rent)) u(column_name, raw_value))
SELECT column_name, _id, postalCode, raw_value FROM cells
WHERE column_name <> 'rent' AND nullif(regexp_extract(raw_value, '([0-9]+)', 1), '') IS NULL
