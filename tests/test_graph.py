"""Connected components against a plain union of sets."""

import random

import pytest

from callscope.operators import graph
from callscope.operators.graph import connected_components


def expected_components(links):
    root = {}

    def find(n):
        while root.setdefault(n, n) != n:
            n = root[n]
        return n

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {n: find(n) for n in root}


@pytest.mark.parametrize("heavy_share", [graph.HEAVY_SHARE, 0.05])
def test_components_of_stars_chains_and_random_links(spark, monkeypatch, heavy_share):
    monkeypatch.setattr(graph, "HEAVY_SHARE", heavy_share)
    rng = random.Random(2)
    links = [(1, n) for n in range(2, 300)] + [(999, n) for n in range(500, 700)]
    links += [(n, n + 1) for n in range(1000, 1100)] + [(1050, 650)]
    links += [(rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(90)]
    links += [(5, 1), (5, 1), (7000, 7000), (None, 3), (7001, None)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == expected_components(links)


def test_components_without_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
