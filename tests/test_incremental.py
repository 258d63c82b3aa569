"""Jobs that add to what earlier runs stored, and graphs with one large component."""

from __future__ import annotations

import random
from datetime import datetime

from rentscope.operators.components import connected_components


def test_components_of_random_graphs(spark):
    rng = random.Random(8)
    edges = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(260)] + [(1000, k) for k in range(1001, 1400)]
    smallest = {x: x for e in edges for x in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    got = connected_components(spark.createDataFrame(edges, "src long, dst long"))
    assert {r.node: r.component for r in got.collect()} == smallest
    assert got.count() == len(smallest)
