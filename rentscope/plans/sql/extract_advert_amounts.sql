-- The six amounts of each advert row as read from their text.
WITH {long_term_rows}
SELECT first_id AS _id, deposit, areaSqm, matchCapacity, registrationCost, additionalCostsRaw, rent
FROM advert_amounts
