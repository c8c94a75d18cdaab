"""Source mixes against plain Python: apportionment, targets, whole coverage and odd rows."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import pytest

from quarry.llm.mixing import alternating_weights, mix, quotas, shard_texts, targets


def by_highest_quotients(wanted: dict[str, int], seats: int) -> Counter:
    won = Counter()
    for _ in range(seats):
        won[min(wanted, key=lambda s: (-Fraction(wanted[s], 2 * won[s] + 1), s))] += 1
    return won


@pytest.mark.parametrize("wanted", [{"a": 53, "b": 24, "c": 23}, {"a": 1, "b": 1, "c": 1, "d": 97}, {"a": 7}, {"a": 0, "b": 5, "c": 5}])
def test_quotas_are_sainte_lague(spark, wanted):
    sources = spark.createDataFrame([(s, float(w), 1000) for s, w in wanted.items()], "source string, wanted double, most long")
    found = {r.source: r.quotas for r in quotas(sources, 4).collect()}
    total = sum(wanted.values())
    for shard in range(4):
        seats = int(total * (shard + 1) / 4 + 0.5)
        assert {s: q[shard] for s, q in found.items() if q[shard]} == dict(by_highest_quotients(wanted, seats))


def test_excess_over_the_limit_goes_to_the_others(spark):
    sources = spark.createDataFrame([("a", 10, 3), ("b", 100, 1), ("c", 190, 1)], "source string, size long, weight int")
    assert {r.source: r.target for r in targets(sources, 3).collect()} == {"a": 30, "b": 135, "c": 135}


def test_mix_is_near_its_targets_and_repeatable(spark):
    rows = [(i, "ab"[i % 7 > 4], i * 37 % 400) for i in range(600)] + [(None, None, 90), (7, None, None), (8, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = alternating_weights(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"": 1, "a": 2, "b": 3, None: 1}
    found = mix(docs, weights, shards=5).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in found) == Counter(rows)
    taken, target = Counter(), {}
    for r in found:
        pieces = sorted(r.pieces)
        assert all(0 <= p.first and p.first + p.words <= r.size for p in pieces)
        assert sum(p.words for p in pieces) <= 3 * (r.size or 0)
        taken[r.source] += sum(p.words for p in pieces)
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 96 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r[2] or 0 for r in rows))
    assert sorted(map(str, mix(docs, weights, shards=5).collect())) == sorted(map(str, found))
    # Every shard holds the sources in the same proportion.
    for shard in range(5):
        held = Counter()
        for r in found:
            held[r.source] += sum(p.words for p in r.pieces if p.shard == shard)
        assert all(abs(held[s] - target[s] / 5) <= 160 for s in target)


def test_texts_of_pieces(spark):
    words = [f"w{i}" for i in range(300)]
    docs = spark.createDataFrame([(1, "a", 300, "  ".join(words)), (2, "b", 2, "x\ty"), (3, "b", 0, None)],
                                 "doc_id long, source string, size long, text string")
    weights = spark.createDataFrame([("a", 1), ("b", 1)], "source string, weight int")
    texts = shard_texts(mix(docs, weights, shards=3)).collect()
    assert Counter(w for r in texts if r.doc_id == 1 for w in r.text.split()) == Counter(words)
    assert [r.text for r in texts if r.doc_id == 2] == ["x\ty"] * 3


def test_empty_tables_and_clashing_names(spark):
    schema = "doc_id long, source string, size long, slice string, `by` string, place int, pieces int"
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mix(spark.createDataFrame([], schema), weights).count() == 0
    (row,) = mix(spark.createDataFrame([(1, "a", 5, "s", "b", 9, 9)], schema), weights).collect()
    assert (row["slice"], row["by"], row["place"]) == ("s", "b", 9)
    assert sum(p.words for p in row.pieces) == 5
    (row,) = mix(spark.createDataFrame([(1, "unknown", 5, "s", "b", 9, 9)], schema), weights).collect()
    assert row.pieces == [] and row.target == 0
