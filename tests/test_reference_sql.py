"""Every job that has reference SQL returns the same rows as that SQL run on
DuckDB over the same tables (order-insensitive), on the small tables and on
the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import importlib

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows, same_rows
from rentscope.plans.reference import available, reference_sql

MODULES = [
    "rentscope.plans.markets", "rentscope.plans.long_term", "rentscope.plans.short_term",
    "rentscope.plans.geocoding", "rentscope.plans.checks", "rentscope.plans.topic", "rentscope.plans.adverts",
    "rentscope.streaming.landing", "rentscope.streaming.current", "rentscope.streaming.windows",
]


def job(name: str):
    for mod in MODULES:
        module = importlib.import_module(mod)
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference(spark, request, name, which):
    source = request.getfixturevalue(which)
    df = job(name)(spark, source)
    cols, rows = duckdb_rows(reference_sql(name), source)
    assert [c for c in df.columns] == cols, "column names and order"
    ok, message = same_rows(df, cols, rows)
    assert ok, message


def test_comparison_order(spark, medium):
    from rentscope.plans.markets import compare_markets

    rows = compare_markets(spark, medium).collect()
    keys = [(-(r.avg_short_term_income if r.avg_short_term_income is not None else float("-inf")), r.postalCode)
            for r in rows]
    assert keys == sorted(keys)
    assert len({r.postalCode for r in rows}) == len(rows)


def test_rankings_are_consecutive(spark, medium):
    from rentscope.plans.markets import top_long_term_postcodes

    ranks = [r["rank"] for r in top_long_term_postcodes(spark, medium).orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= 20


def test_repair_keeps_row_count(spark, odd):
    from rentscope.plans.inputs import listings, repaired_listings

    assert repaired_listings(spark, odd).count() == listings(spark, odd).count()


def test_results_do_not_depend_on_partitioning(spark, small):
    from rentscope.operators.geocode import reverse_geocode
    from rentscope.plans.inputs import centres, listings

    a = reverse_geocode(listings(spark, small), centres(spark, small))
    b = reverse_geocode(listings(spark, small).repartition(7), centres(spark, small).repartition(3))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.where(F.col("postcode").isNotNull()).count() > 0
