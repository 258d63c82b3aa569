"""Plan shape of the main jobs: columns pruned at the scan, predicates pushed
down, no Python evaluation and no Cartesian product on the main path, and
partial aggregation before every shuffle of an average."""

from __future__ import annotations

import re

from rentscope.operators.markets import join_markets
from rentscope.plans import markets
from tests.plans import plan_text


def comparison_plan(spark, source):
    return plan_text(join_markets(markets.long_term_averages(spark, source), markets.short_term_averages(spark, source)))


def test_comparison_has_no_python_or_cartesian(spark, small):
    plan = comparison_plan(spark, small)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scans_read_only_needed_columns(spark, small):
    plan = comparison_plan(spark, small)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    adverts = next(s for s in schemas if "postalCode" in s)
    listings = next(s for s in schemas if "zipcode" in s)
    assert "descriptionNonTranslated" not in adverts and "title" not in adverts
    assert set(c.split(":")[0] for c in adverts.split(",")) == {
        "postalCode", "rent", "additionalCostsRaw", "registrationCost"}
    assert "name" not in listings.split(":")[0] and "host_id" not in listings


def test_join_key_filter_reaches_the_scan(spark, small):
    plan = comparison_plan(spark, small)
    assert "PushedFilters: [IsNotNull(postalCode)]" in plan


def test_averages_aggregate_before_shuffle(spark, small):
    plan = comparison_plan(spark, small)
    assert plan.count("HashAggregate") >= 4
    assert "partial_avg" in plan
