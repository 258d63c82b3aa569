"""Readers and writers: input tables, stage tables, keyed tables,
GeoJSON documents, the advert topic and the document collection."""
