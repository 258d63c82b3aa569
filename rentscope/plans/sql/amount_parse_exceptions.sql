-- Amount texts holding several digit runs.
WITH cells AS (
  SELECT _id[1] AS _id, u.column_name, u.raw_value FROM room_adverts,
  LATERAL (VALUES ('rent', rent), ('additionalCostsRaw', additionalCostsRaw), ('registrationCost', registrationCost),
                  ('deposit', deposit), ('areaSqm', areaSqm), ('matchCapacity', matchCapacity)) u(column_name, raw_value))
SELECT _id, column_name, raw_value,
  TRY_CAST(nullif(regexp_extract(raw_value, '([0-9]+)', 1), '') AS DOUBLE) AS parsed_value
FROM cells WHERE regexp_matches(raw_value, '[0-9][^0-9]+[0-9]')
