"""The jobs. Each job takes a SparkSession and the folder holding the input
tables (``room_adverts``, ``stay_listings``, ``postcode_centres``,
``geocoder_replies``, ``geo_documents``, ``advert_topic``) and returns its
result as a DataFrame. Jobs that store tables write them under the session's
shared checkpoint folder (see ``rentscope.sources.workspace``)."""
