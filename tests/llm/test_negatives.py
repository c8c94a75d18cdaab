"""Hard negatives against an all-pairs search, with odd rows, ties and repeats."""

from __future__ import annotations

import math
import random

import numpy as np

from quarry.llm.negatives import Heap, hard_negatives, strassen


def test_strassen_is_exact():
    rng = np.random.default_rng(1)
    for m, k, n in [(1, 1, 1), (70, 65, 131), (128, 64, 200), (33, 40, 0), (50, 0, 40)]:
        a, b = rng.integers(-(1 << 25), 1 << 25, (m, k)), rng.integers(-(1 << 25), 1 << 25, (n, k))
        assert (strassen(a, b) == a @ b.T).all()


def test_heap_of_tiles_equals_heap_of_all():
    rng = np.random.default_rng(2)
    scores, ids = rng.integers(0, 9, (6, 300)), rng.permutation(300)
    fits = rng.random((6, 300)) < 0.3
    heap = Heap(6, 4)
    for start in range(0, 300, 70):
        part = slice(start, start + 70)
        heap.push(scores[:, part], fits[:, part], ids[part])
    found = list(zip(heap.anchor.tolist(), heap.score.tolist(), heap.id.tolist()))
    wanted = []
    for a in range(6):
        best = sorted((-scores[a, k], ids[k]) for k in range(300) if fits[a, k])[:4]
        wanted += [(a, int(-s), int(i)) for s, i in best]
    assert found == wanted


def all_pairs(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    used = {}
    for i, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            used[i] = (label, [math.floor(256 * x) for x in vector])
    found = set()
    for a in anchors & set(used):
        def best(pairs):
            return sorted(pairs, key=lambda p: (-p[1], p[0]))[:5]
        score = {i: sum(x * y for x, y in zip(used[a][1], v)) for i, (_, v) in used.items()}
        same, other = ([(i, s) for i, s in score.items() if (used[i][0] == used[a][0]) == k and i != a] for k in (True, False))
        for p, s in best(same):
            near = best([(i, t) for i, t in other if 80 * s <= 100 * t <= 100 * s])
            found |= {(a, p, rank, i, s, t) for rank, (i, t) in enumerate(near, 1)}
    return found


def test_equals_an_all_pairs_search(spark):
    draw = random.Random(3)
    rows = [(i, [draw.randint(-4, 8) / 8 for _ in range(5)], draw.randint(0, 3)) for i in range(400)]
    rows += [(400, None, 1), (401, [0.5, None, 0.5, 0.5, 0.5], 1), (402, [float("nan")] * 5, 1), (403, [float("inf")] * 5, 1)]
    rows += [(404, [0.5] * 5, None), (405, [], 1), (406, [0.5, 0.5], 2)]
    schema = "vec_id long, embedding array<float>, label int"
    docs = spark.createDataFrame(rows + rows[7:9], schema)
    anchors = {i for i, _, _ in rows if i % 20 == 0}
    found = [tuple(r) for r in hard_negatives(docs, docs.where("vec_id % 20 = 0")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == all_pairs(rows, anchors)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int, score int")
    assert hard_negatives(empty, empty).count() == 0
    alone = spark.createDataFrame([(1, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(alone, alone).count() == 0
