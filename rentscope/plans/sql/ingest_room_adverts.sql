-- Adverts with the id array flattened to its first element.
SELECT _id[1] AS _id, postalCode, city, latitude, longitude, propertyType, title, rent, additionalCostsRaw,
  registrationCost, deposit, areaSqm, matchCapacity, availability, descriptionNonTranslated, crawledAt
FROM room_adverts
