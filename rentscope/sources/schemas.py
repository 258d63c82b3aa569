"""Declared schemas of the input tables, so that no read needs an inference
pass over the data."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, I, L = T.StringType(), T.DoubleType(), T.TimestampType(), T.IntegerType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ROOM_ADVERTS = _struct(
    ("_id", T.ArrayType(S)),
    ("postalCode", S),
    ("city", S),
    ("latitude", D),
    ("longitude", D),
    ("propertyType", S),
    ("title", S),
    ("rent", S),
    ("additionalCostsRaw", S),
    ("registrationCost", S),
    ("deposit", S),
    ("areaSqm", S),
    ("matchCapacity", S),
    ("availability", S),
    ("descriptionNonTranslated", S),
    ("crawledAt", TS),
)

STAY_LISTING_COLUMNS = (
    "id", "name", "host_id", "zipcode", "latitude", "longitude", "room_type",
    "accommodates", "bedrooms", "price", "minimum_nights", "review_scores_value",
    "last_scraped",
)
STAY_LISTINGS = _struct(*[(c, S) for c in STAY_LISTING_COLUMNS])

# Spark's Kafka source envelope.
TOPIC_ENVELOPE = _struct(
    ("key", T.BinaryType()),
    ("value", T.BinaryType()),
    ("topic", S),
    ("partition", I),
    ("offset", L),
    ("timestamp", TS),
    ("timestampType", I),
)

# Advert fields carried in the topic payload.
ADVERT_PAYLOAD = _struct(
    ("_id", T.ArrayType(S)),
    ("postalCode", S),
    ("rent", S),
    ("additionalCostsRaw", S),
    ("registrationCost", S),
    ("deposit", S),
    ("areaSqm", S),
    ("matchCapacity", S),
    ("availability", S),
    ("crawledAt", TS),
)

GEOCODER_REPLIES = _struct(
    ("request_id", L),
    ("latitude", S),
    ("longitude", S),
    ("requested_at", TS),
    ("http_status", I),
    ("body", S),
)

GEOCODER_SERVICE = _struct(
    ("answer_id", L),
    ("latitude", S),
    ("longitude", S),
    ("http_status", I),
    ("body", S),
)

POSTCODE_CENTRES = _struct(
    ("postcode", S),
    ("pc4", S),
    ("letters", S),
    ("latitude", D),
    ("longitude", D),
    ("district", S),
)

GEO_DOCUMENTS = _struct(("doc_id", S), ("layer", S), ("body", S))

TABLE_SCHEMAS = {
    "room_adverts": ROOM_ADVERTS,
    "stay_listings": STAY_LISTINGS,
    "advert_topic": TOPIC_ENVELOPE,
    "geocoder_replies": GEOCODER_REPLIES,
    "geocoder_service": GEOCODER_SERVICE,
    "postcode_centres": POSTCODE_CENTRES,
    "geo_documents": GEO_DOCUMENTS,
}
