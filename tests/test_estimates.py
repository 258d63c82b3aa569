"""Approximate statistics stay within their stated error, and the models
beat their simple baselines."""

from __future__ import annotations

import collections
import os
import statistics

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rentscope.plans import models, sketches
from rentscope.plans.inputs import market_incomes


def test_distinct_counts_within_five_percent(spark, medium):
    got = {(r.table_name, r.column_name): r.approx_distinct for r in sketches.approx_distinct_counts(spark, medium).collect()}
    adverts = spark.read.parquet(os.path.join(medium, "room_adverts.parquet"))
    listings = spark.read.parquet(os.path.join(medium, "stay_listings.parquet"))
    exact = {
        ("room_adverts", "_id"): adverts.select(F.get("_id", 0).alias("x")).where("x IS NOT NULL").distinct().count(),
        ("room_adverts", "postalCode"): adverts.select("postalCode").where("postalCode IS NOT NULL").distinct().count(),
        ("stay_listings", "id"): listings.select("id").distinct().count(),
        ("stay_listings", "zipcode"): listings.select("zipcode").where("zipcode IS NOT NULL").distinct().count(),
        ("stay_listings", "latitude,longitude"): listings.select("latitude", "longitude")
        .where("latitude IS NOT NULL AND longitude IS NOT NULL").distinct().count(),
    }
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_quantiles_are_group_values_near_their_rank(spark, odd):
    groups = collections.defaultdict(list)
    for r in market_incomes(spark, odd).where("income IS NOT NULL").collect():
        groups[(r.market, r.postcode)].append(r.income)
    rows = sketches.approx_income_quantiles(spark, odd).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[(r.market, r.postcode)])
        n = len(values)
        assert r.n_income == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (r, q)


def test_heavy_postcodes(spark, medium):
    postcodes = pq.read_table(os.path.join(medium, "room_adverts.parquet"), columns=["postalCode"]).column(0).to_pylist()
    counts = collections.Counter(p for p in postcodes if p is not None)
    n = sum(counts.values())
    got = {r.postalCode: r.est_count for r in sketches.approx_heavy_postcodes(spark, medium).collect()}
    for pc, c in counts.items():
        if c >= 0.01 * n:
            assert pc in got
        if c < 0.009 * n:
            assert pc not in got
    for pc, est in got.items():
        assert abs(est - counts[pc]) <= 0.001 * n


def test_bedrooms_model_beats_room_type_mode(spark, odd):
    from rentscope.functions.amounts import plain_number

    listings = spark.read.parquet(os.path.join(odd, "stay_listings.parquet")).dropDuplicates(["id"])
    labels = {r.id: (r.room_type, r.label) for r in listings.select(
        "id", "room_type", F.round(plain_number("bedrooms")).cast("int").alias("label")).collect()}
    pred = {r.id: r for r in models.bedrooms_imputation_model(spark, odd).collect()}
    assert set(pred) == set(labels)
    labelled = {i: v for i, v in labels.items() if v[1] is not None}
    by_type = collections.defaultdict(collections.Counter)
    for rt, label in labelled.values():
        by_type[rt][label] += 1
    baseline = sum(c.most_common(1)[0][1] for c in by_type.values())
    hits = sum(pred[i].predicted_bedrooms == label for i, (_, label) in labelled.items())
    assert hits >= baseline
    assert all(0 <= p.predicted_bedrooms <= 10 and p.labelled == (labels[i][1] is not None) for i, p in pred.items())


def test_rent_model_beats_prefix_median(spark, odd):
    from rentscope.functions.amounts import first_number
    from rentscope.plans.adverts import current_adverts

    latest = current_adverts(spark.read.parquet(os.path.join(odd, "room_adverts.parquet"))).select(
        "_id", F.substring("postalCode", 1, 4).alias("prefix"), first_number("rent").alias("r"))
    rows = {r._id: (r.prefix, r.r if r.r is not None and r.r >= 50 else None) for r in latest.collect()}
    pred = {r._id: r for r in models.long_term_rent_model(spark, odd).collect()}
    assert set(pred) == set(rows)
    labelled = {i: v for i, v in rows.items() if v[1] is not None}
    by_prefix = collections.defaultdict(list)
    for prefix, label in labelled.values():
        by_prefix[prefix].append(label)
    medians = {p: statistics.median(v) for p, v in by_prefix.items()}
    baseline = sum(abs(label - medians[p]) for p, label in labelled.values())
    ours = sum(abs(label - pred[i].predicted_rent) for i, (_, label) in labelled.items())
    assert ours <= baseline
    assert all(p.predicted_rent > 0 for p in pred.values())
