"""Connected components of paths, stars and random graphs."""

import random

from freshlane.llm.links import components


def smallest_reachable(edges):
    root = {x: x for e in edges for x in e}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def test_components(spark):
    chance = random.Random(6)
    edges = [(i, i + 1) for i in range(1000, 1400)]  # a path
    edges += [(5000, i) for i in range(5001, 6000)]  # a star
    edges += [(chance.randrange(7000, 8000), chance.randrange(7000, 8000)) for _ in range(500)] + [(3, 3), (4, 9), (9, 4), (4, 9)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == smallest_reachable([(a, b) for a, b in edges if a != b])


def test_no_edges(spark):
    assert components(spark.createDataFrame([(1, 1)], "a long, b long")).count() == 0
