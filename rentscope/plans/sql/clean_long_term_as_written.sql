-- Cleaned adverts with only rent filled.
WITH {long_term_rows}
SELECT postalCode, areaSqm, matchCapacity, availability, rent, additionalCostsRaw, registrationCost
FROM long_clean_rent_only
