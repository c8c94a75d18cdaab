"""Collocations against plain counting of all phrases, and the sort on its own."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm.phrases import DEPTH, collocations, edge_counts, merged, quicksort

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def by_counting(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    found = []
    for lang, n_of in counts.items():
        often = {p: n for p, n in n_of.items() if n >= least}
        inside = {p[i:j] for p, n in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if p[i:j] != p and often[p[i:j]] == n}
        scored = []
        for p, a in often.items():
            if len(p) > 1 and p not in inside:
                score, k = min((1000 * a * total[lang] // (often[p[:k]] * often[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), often[p[:k]], often[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("least, top", [(5, 40), (30, 2000)])
def test_equals_plain_counting(spark, least, top):
    draw = random.Random(5)
    words = ["a", "A", "bé", "ÉÉ", "の", "new", "York", "x\x0by", "|"]
    rows = [(draw.choice(["en", "de", None]), "".join(draw.choice(words) + draw.choice([" ", "  ", "\t", " ", " ", ", ", ".\n"]) for _ in range(60))) for _ in range(80)]
    rows += [("en", None), (None, ""), ("en", "..  ,"), ("de", "new york " * 400)] + [("en", "over and over and over again")] * 9
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int")
    assert sorted(tuple(r) for r in collocations(docs, least, top).collect()) == by_counting(rows, least, top)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_ranges_together_hold_every_count():
    rng = np.random.default_rng(6)
    rows = rng.integers(1, 4, (DEPTH, 5000)).astype(np.uint64)
    for depth in range(2, DEPTH):  # some pieces end early
        rows[depth:, rng.random(5000) < 0.1] = 0
    counts = Counter()
    for suffix in rows.T.tolist():
        counts.update(tuple(suffix[:d]) for d in range(2, DEPTH + 1) if suffix[d - 1])
    starts = np.unique(rows[:, rng.integers(0, 5000, 12)], axis=1)
    found = Counter()
    for batch in (rows[:, :2000], rows[:, 2000:]):
        assert sum(int(part[DEPTH].sum()) for _, part in merged(batch, starts)) == batch.shape[1]
    for owner, part in merged(rows, starts):
        suffixes, weights = part[:DEPTH], part[DEPTH].astype(np.int64)
        own = dict(quicksort(suffixes, weights, 100))
        for edge in starts.T[max(owner - 1, 0) : owner + 1]:
            own.update(edge_counts(suffixes, weights, edge))
        found.update(own)
    assert {p: n for p, n in found.items() if n >= 100} == {p: n for p, n in counts.items() if n >= 100}
