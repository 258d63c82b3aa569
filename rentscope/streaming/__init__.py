"""Structured Streaming jobs over the advert topic.

A job reads the topic table of its source folder, or the stream of topic
``records`` that it is given, such as a broker subscription. Every job keeps its progress in a checkpoint
under the session's shared checkpoint folder and writes through a sink that
makes a replayed micro-batch harmless: the Parquet file sink (its commit log
makes appends exactly-once), Spark's state stores, or ``foreachBatch`` writes of
which each batch fills, or refills, a partition of its own. A job can
be stopped at any point and restarted from its checkpoint without losing or
repeating a record.
"""
