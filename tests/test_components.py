"""Components of link tables against a plain search."""

import random

import numpy as np

from quarry.operators.components import components, forest


def reachable(links):
    neighbours = {}
    for a, b in links:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(neighbours):
        wait = [start]
        while wait:
            x = wait.pop()
            if x not in found:
                found[x] = start
                wait += neighbours[x]
    return found


def shapes():
    rng = random.Random(5)
    chain = rng.sample(range(1000, 2000), 300)
    hub = [(5000, x) for x in range(5001, 5400)]
    loose = [(rng.randrange(10_000, 10_600), rng.randrange(10_000, 10_600)) for _ in range(350)]
    return [(a, b) for a, b in list(zip(chain, chain[1:])) + hub + loose + hub[:9] if a != b]


def test_forest_hangs_every_id_on_its_smallest():
    links = shapes()
    ids, least = forest(*np.array(links).T)
    assert dict(zip(ids.tolist(), least.tolist())) == {x: y for x, y in reachable(links).items() if x != y}


def test_links_spread_over_tasks(spark):
    links = shapes()
    found = components(spark.createDataFrame(links + [(7, 7)], "a long, b long").repartition(16)).collect()
    assert sorted(tuple(r) for r in found) == sorted(reachable(links).items())


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()
