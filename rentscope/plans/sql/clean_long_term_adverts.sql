-- Cleaned adverts with all three income amounts filled.
WITH {long_term_rows}
SELECT postalCode, areaSqm, matchCapacity, availability, rent, additionalCostsRaw, registrationCost
FROM long_clean
