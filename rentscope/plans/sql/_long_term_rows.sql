-- Shared steps: adverts with amounts read as their first digit run.
advert_amounts AS (
  SELECT _id[1] AS first_id, postalCode, availability, propertyType, crawledAt,
    TRY_CAST(nullif(regexp_extract(rent, '([0-9]+)', 1), '') AS DOUBLE) AS rent,
    TRY_CAST(nullif(regexp_extract(additionalCostsRaw, '([0-9]+)', 1), '') AS DOUBLE) AS additionalCostsRaw,
    TRY_CAST(nullif(regexp_extract(registrationCost, '([0-9]+)', 1), '') AS DOUBLE) AS registrationCost,
    TRY_CAST(nullif(regexp_extract(deposit, '([0-9]+)', 1), '') AS DOUBLE) AS deposit,
    TRY_CAST(nullif(regexp_extract(areaSqm, '([0-9]+)', 1), '') AS DOUBLE) AS areaSqm,
    TRY_CAST(nullif(regexp_extract(matchCapacity, '([0-9]+)', 1), '') AS DOUBLE) AS matchCapacity
  FROM room_adverts
),
long_clean AS (
  SELECT postalCode, areaSqm, matchCapacity, availability, coalesce(rent, 0) AS rent,
    coalesce(additionalCostsRaw, 0) AS additionalCostsRaw, coalesce(registrationCost, 0) AS registrationCost
  FROM advert_amounts
),
long_clean_rent_only AS (
  SELECT postalCode, areaSqm, matchCapacity, availability, coalesce(rent, 0) AS rent,
    additionalCostsRaw, registrationCost
  FROM advert_amounts
),
long_income AS (
  SELECT *, rent + additionalCostsRaw + registrationCost AS income FROM long_clean
)
