"""Collocations: phrases whose words stand together far more often than chance.

Every word with its successors is a suffix. Suffixes are routed by their leading
words, first by two, to drop those that begin or go on with a rare pair, then whole, to
ranges of about equal size. In each range, a multikey three-way quicksort splits
them word by word. The suffixes that agree in their first words form one partition,
whose size is the phrase's count, and partitions that are too small are abandoned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import documents, keep
from quarry.llm.words import BYTE, mix, power_tables, texts
from quarry.operators.ranking import first_k

IS_BREAK = np.zeros(256, bool)  # bytes that end a piece of text
IS_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
IS_WORD = ~IS_BREAK
IS_WORD[[0x20, 0x09]] = False

STRETCH = 1 << 18  # bytes looked at together; a longer piece is taken whole
DEPTH = 5  # words of the longest phrase
RANGE = 1 << 19  # words of text for each range, whose suffixes one task sorts
MOST_RANGES = 1 << 16  # bounds the broadcast list of ranges to 2.6 MB; with more text, ranges grow
HELD = 1 << 18  # suffixes in which repeats are counted before they are routed
SPELT = 1 << 16  # distinct words counted before they are sent on
SAMPLE = 20_000  # texts, at most, whose suffixes place the ranges
FILTER_BITS = 26  # frequent words are marked in a bitmap of so many bits, 8 MB


def language_key(lang: str | None) -> int:
    return int.from_bytes(hashlib.blake2b(named(lang).encode(), digest_size=8).digest(), "little")


def named(lang: str | None) -> str:
    return "und" if lang is None else lang


class Words:
    """The words of a stretch of texts: where they are, their hashes and where pieces end."""

    def __init__(self, raw: np.ndarray, opens: np.ndarray, keys: np.ndarray):
        """``opens`` holds the first byte of each text, ``keys`` the key of its language."""
        inside, first = IS_WORD[raw], np.zeros(len(raw) + 1, bool)
        first[opens], first[-1] = True, True
        before, after = np.concatenate([[False], inside[:-1]]), np.concatenate([inside[1:], [False]])
        self.raw, self.keys = raw, keys
        self.starts = np.flatnonzero(inside & (~before | first[:-1]))
        self.ends = np.flatnonzero(inside & (~after | first[1:])) + 1
        self.text = np.searchsorted(opens, self.starts, "right") - 1
        powers, inverses = power_tables(len(raw))
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(BYTE[raw] * powers[: len(raw)], out=sums[1:])
        hashes = (sums[self.ends] - sums[self.starts]) * inverses[self.starts] + (self.ends - self.starts).astype(np.uint64)
        # The language is part of the hash, and 0 stays free to mark the end of a piece.
        self.hashes = mix(mix(hashes) ^ keys[self.text]) | np.uint64(1)
        breaks = np.concatenate([[0], np.cumsum(IS_BREAK[raw])])
        piece = breaks[self.starts]
        self.goes_on = np.zeros(len(piece), bool)  # the next word belongs to the same piece
        self.goes_on[:-1] = (piece[1:] == piece[:-1]) & (self.text[1:] == self.text[:-1])

    def frequent(self, words: np.ndarray) -> np.ndarray:
        """Whether each word and the next one of its piece are both marked in ``words``."""
        known = marked(words, self.hashes)
        return self.goes_on & known & np.append(known[1:], False)

    def pairs(self) -> np.ndarray:
        return mix(self.hashes * np.uint64(3) + np.append(self.hashes[1:], np.uint64(0)))

    def suffixes(self, words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Columns of DEPTH hashes, one row per beginning of a frequent pair; 0 from the first rare pair on."""
        goes_on = self.frequent(words) & marked(pairs, self.pairs())
        at = np.flatnonzero(goes_on)
        rows = np.zeros((DEPTH, len(at)), np.uint64)
        rows[0] = self.hashes[at]
        alive = np.ones(len(at), bool)
        for k in range(1, DEPTH):
            alive[alive] = goes_on[at[alive] + k - 1]
            rows[k, alive] = self.hashes[at[alive] + k]
        return rows


def marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    mark = keys >> np.uint64(64 - FILTER_BITS)
    return (bitmap[mark >> np.uint64(3)] >> (mark & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def stretches(batch: pa.RecordBatch) -> Iterator[Words]:
    """The words of a batch of (lang, text), in stretches that end between texts or pieces."""
    langs = batch["lang"].to_pylist()
    keys = {lang: language_key(lang) for lang in set(langs)}
    held, opens, owners, size = [], [], [], 0
    for lang, raw in zip(langs, texts(batch["text"])):
        start = 0
        while start < len(raw):
            end = start + STRETCH
            while end < len(raw) and not IS_BREAK[raw[end - 1]]:
                end += 1
            piece = raw[start:end]
            held.append(piece)
            opens.append(size)
            owners.append(keys[lang])
            size, start = size + len(piece), end
            if size >= STRETCH:
                yield Words(np.concatenate(held), np.array(opens), np.array(owners, np.uint64))
                held, opens, owners, size = [], [], [], 0
    if held:
        yield Words(np.concatenate(held), np.array(opens), np.array(owners, np.uint64))


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences of each word per language: (lang, key, word, n), lower-cased."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, spelt = [], {}
        for batch in batches:
            langs = {language_key(lang): named(lang) for lang in set(batch["lang"].to_pylist())}
            for words in stretches(batch):
                keys, at, n = np.unique(words.hashes, return_index=True, return_counts=True)
                found.append((keys, n))
                raw, owners = words.raw.tobytes(), words.keys[words.text[at]].tolist()
                for key, start, end, owner in zip(keys.tolist(), words.starts[at].tolist(), words.ends[at].tolist(), owners):
                    if key not in spelt:
                        spelt[key] = (langs[owner], raw[start:end].lower().decode())
                if len(spelt) >= SPELT:
                    yield summed(found, spelt)
                    found, spelt = [], {}
        if found:
            yield summed(found, spelt)

    def summed(found: list[tuple], spelt: dict[int, tuple]) -> pa.RecordBatch:
        keys, place = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
        n = np.bincount(place, np.concatenate([n for _, n in found]), len(keys)).astype(np.int64)
        names = [spelt[key] for key in keys.tolist()]
        columns = [pa.array([lang for lang, _ in names], pa.string()), pa.array(keys.view(np.int64)),
                   pa.array([word for _, word in names], pa.string()), pa.array(n)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "key", "word", "n"])

    counts = docs.mapInArrow(counted, "lang string, key long, word string, n long")
    return counts.groupBy("lang", "key", "word").agg(F.sum("n").alias("n"))


def marks(keys: DataFrame) -> np.ndarray:
    """A bitmap that marks every ``key`` of a table by its first FILTER_BITS bits.

    It never misses one of them. Others may share a mark, which costs time but changes no count.
    """
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    pages = keys.groupBy((bit / 32768).cast("int").alias("page")).agg(F.bitmap_construct_agg(bit % 32768).alias("bits"))
    bitmap = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in pages.toLocalIterator():
        bitmap[row.page * 4096 : (row.page + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def frequent_pairs(docs: DataFrame, words: np.ndarray, n_words: int, least: int) -> DataFrame:
    """Keys of all pairs of frequent words that occur ``least`` times or more, and of few others.

    Pairs are told apart by 32 bits of their hashes, so that rare ones are abandoned
    at small cost before any suffix is sent.
    """
    parts = n_words // (1 << 22) + 1
    limits = (np.arange(1, parts, dtype=np.uint64) << np.uint64(32)) // np.uint64(parts)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for found in stretches(batch):
                held.append((found.pairs()[found.frequent(words)] >> np.uint64(32)).astype(np.uint32))
                size += len(held[-1])
                if size >= 4 * HELD:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.stack(np.unique(np.concatenate(held), return_counts=True)).astype(np.uint32)
        cut = np.split(rows, np.searchsorted(rows[0], limits), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array([np.ascontiguousarray(c).tobytes() for c in cut])], ["part", "rows"])

    def summed(part: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(r.as_buffer(), np.uint32).reshape(2, -1) for r in part["rows"]], axis=1)
        pairs, place = np.unique(rows[0], return_inverse=True)
        often = pairs[np.bincount(place, rows[1], len(pairs)) >= least]
        return pa.table({"key": pa.array((often.astype(np.uint64) << np.uint64(32)).view(np.int64))})

    return docs.mapInArrow(routed, "part int, rows binary").groupBy("part").applyInArrow(summed, "key long")


def in_order(rows: np.ndarray) -> np.ndarray:
    return np.lexsort(rows[::-1])


def range_starts(docs: DataFrame, words: np.ndarray, pairs: np.ndarray, n_words: int) -> np.ndarray:
    """The first suffix of every range but the first, from a sample; it decides on balance, not on results."""
    ranges = min(n_words // RANGE + 1, MOST_RANGES)
    share = min(1.0, SAMPLE / max(docs.count(), 1))
    step = max(1, int(share * n_words / (4 * MOST_RANGES)))

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [found.suffixes(words, pairs) for found in stretches(batch)]
            if rows:
                picked = np.ascontiguousarray(np.concatenate(rows, axis=1)[:, step // 2 :: step])
                yield pa.RecordBatch.from_arrays([pa.array([picked.tobytes()])], ["rows"])

    parts = [np.frombuffer(r.rows, np.uint64).reshape(DEPTH, -1) for r in docs.sample(share, 0).mapInArrow(sampled, "rows binary").collect()]
    rows = np.concatenate([np.empty((DEPTH, 0), np.uint64), *parts], axis=1)
    rows = rows[:, in_order(rows)]
    return np.unique(rows[:, np.arange(1, ranges) * rows.shape[1] // ranges], axis=1) if rows.shape[1] else rows


def merged(rows: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Equal suffixes as one with their number in a last row, by the ranges that ``starts`` open."""
    both = np.concatenate([starts, rows], axis=1)
    order = in_order(both)  # stable, so a range's start comes before the suffixes equal to it
    both = both[:, order]
    is_start = order < starts.shape[1]
    owner = np.cumsum(is_start)[~is_start]
    rows = both[:, ~is_start]
    new = np.ones(rows.shape[1], bool)
    new[1:] = (rows[:, 1:] != rows[:, :-1]).any(0)
    at = np.flatnonzero(new)
    rows = np.concatenate([rows[:, at], np.diff(at, append=len(new)).astype(np.uint64)[None]])
    owner = owner[at]
    edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
    for begin, end in zip(edges[:-1], edges[1:]):
        yield int(owner[begin]), rows[:, begin:end]


def quicksort(rows: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Phrases of two words or more with a count of ``least`` or more, by multikey three-way quicksort.

    A partition is split around one word into suffixes with a smaller, the same and a greater
    word at its depth; those with the same word go one word deeper.
    """
    partitions = [(np.arange(rows.shape[1]), 0)]
    while partitions:
        at, depth = partitions.pop()
        words = rows[depth, at]
        some = np.sort(words[:: len(words) // 9 + 1])
        pivot = some[len(some) // 2]
        for side in (at[words < pivot], at[words > pivot]):
            if weights[side].sum() >= least:
                partitions.append((side, depth))
        same = at[words == pivot]
        count = int(weights[same].sum())
        if pivot and count >= least:
            if depth:
                yield tuple(rows[: depth + 1, same[0]].tolist()), count
            if depth + 1 < DEPTH:
                partitions.append((same, depth + 1))


def edge_counts(rows: np.ndarray, weights: np.ndarray, edge: np.ndarray) -> Iterator[tuple[tuple[int, ...], int]]:
    """This range's part of the phrases that a range's first suffix begins with: others may hold the rest."""
    at = np.arange(rows.shape[1])
    for depth in range(DEPTH):
        at = at[rows[depth, at] == edge[depth]]
        if not edge[depth] or not len(at):
            return
        if depth:
            yield tuple(edge[: depth + 1].tolist()), int(weights[at].sum())


def count_phrases(docs: DataFrame, words: np.ndarray, n_words: int, least: int) -> DataFrame:
    """(phrase, n) of all phrases of 2 to DEPTH words that occur ``least`` times or more; words are given by key.

    ``words`` marks the frequent words.
    """
    pairs = marks(frequent_pairs(docs, words, n_words, least))
    starts = range_starts(docs, words, pairs, n_words)

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for found in stretches(batch):
                held.append(found.suffixes(words, pairs))
                size += held[-1].shape[1]
                if size >= HELD:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        parts = list(merged(np.concatenate(held, axis=1), starts))
        columns = [pa.array([owner for owner, _ in parts], pa.int32()), pa.array([np.ascontiguousarray(rows).tobytes() for _, rows in parts])]
        return pa.RecordBatch.from_arrays(columns, ["range", "rows"])

    def counted(part: pa.Table) -> pa.Table:
        number = part["range"][0].as_py()
        rows = np.concatenate([np.frombuffer(r.as_buffer(), np.uint64).reshape(DEPTH + 1, -1) for r in part["rows"]], axis=1)
        rows, weights = rows[:DEPTH], rows[DEPTH].astype(np.int64)
        found = dict(quicksort(rows, weights, least))
        for edge in starts.T[max(number - 1, 0) : number + 1]:
            found.update(edge_counts(rows, weights, edge))
        phrases = [np.array(phrase, np.uint64).view(np.int64) for phrase in found]
        return pa.table({"phrase": pa.array(phrases, pa.list_(pa.int64())), "n": pa.array(list(found.values()), pa.int64())})

    ranges = docs.mapInArrow(routed, "range int, rows binary").groupBy("range").applyInArrow(counted, "phrase array<long>, n long")
    return ranges.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def parts_of(phrase: Column) -> Column:
    """All runs of two words or more inside a phrase, without itself."""
    size = F.size(phrase)
    lengths = F.filter(F.sequence(F.lit(1), size - 1), lambda n: n > 1)
    return F.flatten(F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda k: F.slice(phrase, k, n))))


def collocations(docs: DataFrame, least: int = 100, top: int = 2000, absorbed: int = 100) -> DataFrame:
    """The phrases of each language whose words stand together most above chance.

    ``docs`` has lang (null counts as ``und``) and text. A phrase has 2 to 5 words within a
    piece of text that no ``.,;:!?`` or line break interrupts, and occurs ``least`` times or more
    (a). Of all cuts into a first part (l times) and a rest (r times), the one with the lowest
    score floor(1000 * a * n / (l * r)) counts, n being the language's words. Phrases of which
    ``absorbed`` percent or more stand inside one longer phrase are left out. The first
    ``top`` per language are ranked by score, a and text. Texts that are null, empty or
    without words add nothing.
    """
    docs = docs.select("lang", "text")
    words = keep(count_words(docs), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    words = words.where(F.col("n") >= least)
    phrases = keep(count_phrases(docs, marks(words), n_words, least), "phrases")
    counts = phrases.union(words.select(F.array("key"), "n"))

    longer = phrases.select(F.explode(parts_of(F.col("phrase"))).alias("phrase"), "n").groupBy("phrase").agg(F.max("n").alias("longer"))
    own = phrases.withColumnRenamed("n", "a").join(longer, "phrase", "left")
    own = own.where(F.coalesce(F.col("longer") * 100 < F.col("a") * absorbed, F.lit(True)))

    first = words.select(F.col("key").alias("first_key"), "lang").join(totals, "lang")
    cuts = own.select("phrase", "a", F.get("phrase", F.lit(0)).alias("first_key"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.join(first, "first_key").withColumn("left", F.slice("phrase", F.lit(1), F.col("k"))).withColumn(
        "right", F.slice("phrase", F.col("k") + 1, F.size("phrase"))
    )
    cuts = cuts.join(counts.select(F.col("phrase").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("phrase").alias("right"), F.col("n").alias("r")), "right")
    # Decimals hold the products, which can pass 64 bits, and div gives the exact whole quotient.
    wide = {c: f"cast({c} as decimal(18, 0))" for c in ("a", "total", "l", "r")}
    score = F.expr(f"(1000 * {wide['a']} * {wide['total']}) div ({wide['l']} * {wide['r']})")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("phrase", "lang", "total", "a").agg(lowest)

    spelt = scored.select("phrase", F.posexplode("phrase").alias("place", "key")).join(words.select("key", "word"), "key")
    spelt = spelt.groupBy("phrase").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    text = F.array_join(F.transform("words", lambda w: w["word"]), " ")
    named_phrases = scored.join(spelt.select("phrase", text.alias("text")), "phrase").select(
        "lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"
    )
    ranked = first_k(named_phrases, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], top)
    return ranked.select("lang", F.col("_rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language over all documents."""
    return collocations(documents(spark, tables_dir))
