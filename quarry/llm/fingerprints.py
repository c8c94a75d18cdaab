"""Similarity digests of improbable features.

Byte windows at word starts, and at content-defined places in long words, are ranked by how rare their entropy is in the whole
corpus; the rarest among neighbours are the text's features. They go into a
chain of Bloom filters, and texts are compared by the filters' common bits.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import documents
from quarry.llm.words import mix, texts, word_spans

WIDTH = 24  # bytes of a window
NEIGHBOURS = 4  # windows of which the rarest is taken
BINS = 64
BITS, PER_FILTER, HASHES = 2048, 160, 5
STRETCH = 1 << 20
CLASS = (np.arange(256) * 7 % 16).astype(np.uint8)  # bytes in 16 classes, letters in turn
# n log2 n of a count in a window, for its entropy
PART = np.array([0.0] + [n * np.log2(n) for n in range(1, WIDTH + 1)], np.float32)
POWERS = mix(np.arange(1, WIDTH + 1, dtype=np.uint64)) | np.uint64(1)


def inner_starts(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places in words that are longer than a window, at most half a window apart.

    They are where a hash of four bytes is the least of some 12 in a row, so they
    depend on nearby text alone.
    """
    long = ends - starts > WIDTH
    if not long.any():
        return starts[:0]
    found = []
    for k in range(0, len(raw), STRETCH):
        piece = np.append(raw[k : k + STRETCH + 3], np.zeros(3, np.uint8)).astype(np.uint32)
        code = (piece[:-3] | piece[1:-2] << 8 | piece[2:-1] << 16 | piece[3:] << 24) * np.uint32(0x9E3779B1)
        code = code[:STRETCH] ^ code[:STRETCH] >> 15
        least = np.pad(code, 11, constant_values=np.iinfo(np.uint32).max)
        for pick in (np.minimum, np.maximum):
            for step in (1, 2, 4, 4):
                least = pick(least[:-step], least[step:])
        found.append(np.flatnonzero(code == least) + k)
    places = np.concatenate(found)
    word = np.searchsorted(starts, places, "right") - 1
    return places[(word >= 0) & long[word] & (places > starts[word]) & (places < ends[word])]


def windows(raw: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Entropy bin and hash of the windows, for a stretch of text at a time."""
    starts, ends = word_spans(raw)
    if len(inner := inner_starts(raw, starts, ends)):
        starts = np.union1d(starts, inner)
    starts = starts[starts + WIDTH <= len(raw)]
    for k in range(0, len(starts), STRETCH // WIDTH):
        inside = raw[starts[k : k + STRETCH // WIDTH, None] + np.arange(WIDTH)]
        place = np.arange(len(inside))[:, None] * 16 + CLASS[inside]
        counts = np.bincount(place.ravel(), minlength=16 * len(inside)).reshape(-1, 16)
        entropy = np.log2(WIDTH) - PART[counts].sum(1) / WIDTH  # at most 4 bits
        hashes = mix((inside.astype(np.uint64) + np.uint64(1)) @ POWERS)
        yield np.minimum(entropy * (BINS / 4), BINS - 1).astype(np.int64), hashes


def features(raw: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Hashes of the selected windows, in order; a text too short for one counts as a whole."""
    found = list(windows(raw))
    if not found:
        return np.frombuffer(sha256(raw.tobytes()).digest()[:8], np.uint64) if len(raw) else np.empty(0, np.uint64)
    bins, hashes = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    if len(bins) > NEIGHBOURS:
        rank = (rarity[bins].astype(np.uint64) << np.uint64(32)) | (hashes >> np.uint64(32))
        near = np.lib.stride_tricks.sliding_window_view(rank, NEIGHBOURS).argmin(1) + np.arange(len(rank) - NEIGHBOURS + 1)
        hashes = hashes[near[np.diff(near, prepend=-1) != 0]]
    return hashes


def digest(raw: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """The chained filters, one row of bytes each."""
    hashes = features(raw, rarity)
    chain = np.zeros((-(-len(hashes) // PER_FILTER), BITS), bool)
    for k in range(HASHES):
        chain[np.arange(len(hashes)) // PER_FILTER, (hashes >> np.uint64(12 * k)) % np.uint64(BITS)] = True
    return np.packbits(chain, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """0 to 1: common bits beyond chance, for each filter of the shorter chain with its best partner."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    ones_a, ones_b = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (a, b))
    best = []
    for row, ones in zip(a, ones_a):
        common = np.bitwise_count(row & b).sum(1, dtype=np.int64)
        chance = ones * ones_b / BITS
        chance = chance + 3 * np.sqrt(chance) + 1  # what unrelated filters hardly ever exceed
        best.append(np.clip((common - chance) / np.maximum(np.minimum(ones, ones_b) - chance, 0.5), 0, 1).max())
    return float(np.average(best, weights=ones_a))


def entropy_ranks(docs: DataFrame) -> np.ndarray:
    """Rank of each entropy bin, 0 for the rarest, over the windows of all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BINS, np.int64)
        for batch in batches:
            for raw in texts(batch["text"]):
                for bins, _ in windows(raw):
                    counts += np.bincount(bins, minlength=BINS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BINS)), pa.array(counts)], ["bin", "n"])

    counts = np.zeros(BINS, np.int64)
    for row in docs.select("text").mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).collect():
        counts[row.bin] = row.n
    return np.argsort(np.argsort(counts, kind="stable"))


def _prefix(raw: np.ndarray, n: int) -> np.ndarray:
    """The first ``n`` code points."""
    leads = np.flatnonzero((raw[: 4 * n + 4] & 0xC0) != 0x80)
    return raw[: leads[n]] if n < len(leads) else raw


def edited_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, an edited version of it and compare both with their neighbour.

    The neighbour is the next row by descending doc_id (the first, after the
    last; rows without doc_id come last); the edit replaces the second half of
    the code points by the beginning of the neighbour's text. Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. Null texts are empty; an empty fingerprint is like another empty
    one alone.

    Rows are dealt out by ranges of doc_id. A row that opens a range is also sent
    to the end of the range before, so that each range is one pass in order.
    """
    rarity = entropy_ranks(docs)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)] + [1.0]
    found = rows.agg(F.percentile_approx("id", shares, 10 * ranges)).first()[0]
    # Percentiles are rounded to doubles; a range opens with its largest id, which a row must have.
    limits = F.array(*[F.lit(x) for x in sorted(set(found or [0]))])
    largest = rows.groupBy(F.size(F.filter(limits, lambda x: x >= F.col("id")))).agg(F.max("id").alias("id")).collect()
    opening = sorted((r.id for r in largest), reverse=True)
    opens = F.array(*[F.lit(x) for x in opening]) if opening else F.array(F.lit(0))
    part = F.size(F.filter(opens, lambda x: x >= F.col("id"))) - 1
    ghost = F.when(F.array_contains(opens, F.col("id")), F.pmod(part - 1, F.lit(max(len(opening), 1))))
    targets = F.array_compact(F.array(F.struct(part.alias("part"), F.lit(0).alias("ghost")), F.when(ghost.isNotNull(), F.struct(ghost.alias("part"), F.lit(1).alias("ghost")))))
    dealt = rows.select("id", "doc_id", "text", F.inline(targets)).repartition("part")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # part, doc_id, text and digest of the row that waits for its neighbour
        for batch in batches:
            found = []
            for part, ghost, doc_id, raw in zip(batch["part"].to_pylist(), batch["ghost"].to_pylist(), batch["doc_id"].to_pylist(), texts(batch["text"])):
                own = digest(raw, rarity)
                if before and before[0] == part:
                    _, last_id, last, last_own = before
                    n = int(((last & 0xC0) != 0x80).sum())
                    edited = np.concatenate([_prefix(last, n - n // 2), _prefix(raw, n // 2)])
                    changed = digest(edited, rarity)
                    found.append((last_id, n, sha256(edited.tobytes()).hexdigest(), b64encode(last_own.tobytes()).decode(), b64encode(changed.tobytes()).decode(), likeness(last_own, changed), likeness(last_own, own)))
                before = None if ghost else (part, doc_id, raw.copy(), own)
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate(COLUMNS.values())], list(COLUMNS))

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return dealt.sortWithinPartitions("part", "ghost", F.desc("id"), "text").mapInArrow(compare, schema)


COLUMNS = {
    "doc_id": pa.int64(),
    "n_chars": pa.int64(),
    "edited_sha256": pa.string(),
    "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(),
    "near_edited": pa.float64(),
    "near_next": pa.float64(),
}


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return edited_neighbours(documents(spark, tables_dir))
