"""rentscope: compare long-term and short-term rental income by postcode on Spark.

The package is organised by role:

* ``rentscope.functions`` - column expressions (amount parsing, postcode rules,
  distances, availability text, geocoder replies).
* ``rentscope.sources`` - readers and writers for the input tables, stage
  tables, keyed tables, GeoJSON documents, the advert topic and the
  document collection.
* ``rentscope.operators`` - DataFrame-to-DataFrame building blocks (cleaning,
  geocoding, income, market comparison, data checks, sketches, models).
* ``rentscope.plans`` - the jobs: each takes a session and the folder holding
  the input tables and returns the job's result as a DataFrame.
* ``rentscope.streaming`` - Structured Streaming jobs over the advert topic.
"""

__version__ = "0.1.0"
