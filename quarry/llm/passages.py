"""Passages that repeat across documents, by content-defined chunks.

A gear hash of the last 16 bytes is taken at the end of every word, and a chunk
ends where it is the least of some window of eight words. Cuts depend on nearby
text alone, so text inserted before a passage doesn't shift its chunks, and no
chunk has more than eight words. Single chunks are too common to tell a passage,
so runs of neighbouring chunks are matched by digest; those that overlap or meet
form a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import documents
from quarry.llm.words import BASE, BYTE, mix, power_tables, texts, word_hashes, word_spans

WINDOW = 8
GEAR = (BYTE >> np.uint64(40)).astype(np.uint16)


def gear(raw: np.ndarray) -> np.ndarray:
    """The rolling hash h = 2 h + gear(byte) in 16 bits, so of the last 16 bytes, at every byte."""
    found = GEAR[raw]
    for width in (1, 2, 4, 8):
        found[width:] = found[width:] + (found[:-width] << np.uint16(width))
    return found


def chunks(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and digest of each chunk of a text."""
    starts, ends = word_spans(raw)
    n = len(starts)
    if not n:
        return starts, starts, starts.astype(np.uint64)
    cuts = np.empty(0, np.int64)
    if n >= WINDOW:
        least = np.lib.stride_tricks.sliding_window_view(gear(raw)[ends - 1], WINDOW).argmin(1) + np.arange(n - WINDOW + 1)
        cuts = least[np.diff(least, prepend=-1) != 0] + 1
    first = np.concatenate([[0], cuts[cuts < n]])
    size = np.diff(first, append=n)
    words, digest = word_hashes(raw), np.zeros(len(first), np.uint64)
    for k in range(int(size.max())):
        more = np.flatnonzero(size > k)
        digest[more] = mix(digest[more] * np.uint64(BASE) + words[first[more] + k])
    return first, size, digest


def chunk_runs(raw: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and digest of the shortest runs of chunks with ``least`` words.

    There is one from every chunk on and one up to every chunk, so the runs inside
    a stretch of chunks cover it to both ends.
    """
    first, _, digest = chunks(raw)
    n = len(first)
    if not n:
        return first, first, digest
    bounds = np.append(first, len(word_spans(raw)[0]))
    end = np.searchsorted(bounds, bounds[:-1] + least)
    start = np.searchsorted(bounds, bounds[1:] - least, "right") - 1
    up_to = np.flatnonzero((start >= 0) & (end[start] != np.arange(1, n + 1)))
    begin = np.flatnonzero(end <= n)
    start, end = np.concatenate([begin, start[up_to]]), np.concatenate([end[begin], up_to + 1])
    powers, inverses = power_tables(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(digest * powers[:n], out=sums[1:])
    return bounds[start], bounds[end] - bounds[start], mix((sums[end] - sums[start]) * inverses[start])


def _owned(doc: np.ndarray, first: np.ndarray, end: np.ndarray, low: np.ndarray, least: int) -> list[np.ndarray]:
    """The passages of whole documents from their repeated runs: doc_id, first word, words, first_doc_id."""
    # All bounds of runs, by document and word; between two of them the covering runs are the same.
    ids, number = np.unique(doc, return_inverse=True)
    points = np.unique(np.concatenate([number << 32 | first, number << 32 | end]))
    at, to = (np.searchsorted(points, number << 32 | word) for word in (first, end))
    owner, covered = np.full(len(points), np.iinfo(np.int64).min), np.zeros(len(points), bool)
    while len(at):
        np.maximum.at(owner, at, low)
        covered[at] = True
        at = at + 1
        at, to, low = (x[at < to] for x in (at, to, low))
    joined = np.concatenate([[False], covered[:-1]])
    stretch = np.cumsum(covered & ~joined)
    size = np.where(covered, np.append(points[1:], 0) - points, 0)
    long = np.bincount(stretch, size)[stretch] >= least
    opens = np.flatnonzero(covered & long & ~(joined & (owner == np.roll(owner, 1))))
    part = np.cumsum(np.isin(np.arange(len(points)), opens))
    words = np.bincount(part, np.where(long, size, 0), len(opens) + 1)[1:].astype(np.int64)
    return [ids[points[opens] >> 32], points[opens] & 0xFFFFFFFF, words, owner[opens]]


def repeated_passages(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Passages that a document shares with other documents.

    Returns doc_id, first_word (from 0), n_words and first_doc_id, a document that
    keeps the passage if it is dropped from all documents but its first_doc_id:
    the smallest doc_id that holds it together with the words around it. Where
    this document changes within a shared stretch, a new passage begins, which can
    be short.

    Every shared stretch of more than ``least_words`` words is found. As up to ten
    words at either end may lie in chunks that reach beyond it, 20 words less can
    be reported of it, and shared stretches from that size on are reported too.
    Repeats within one document alone don't count. Null texts and rows without
    doc_id give nothing.
    """
    inner = max(least_words + 1 - 2 * (WINDOW + 2), 1)  # words of whole chunks that a stretch surely has
    least = max(inner - WINDOW + 1, 1)  # so that a run of whole chunks fits in

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch["doc_id"].to_numpy(), [chunk_runs(raw, least) for raw in texts(batch["text"])]
            first, size, digest = (np.concatenate([f[k] for f in found] or [[]]) for k in range(3))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(ids, [len(f[0]) for f in found]), pa.int64()),
                    pa.array(first.astype(np.int32)),
                    pa.array(size.astype(np.int32)),
                    pa.array(digest.astype(np.uint64).view(np.int64)),
                ],
                ["doc_id", "first", "words", "digest"],
            )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rest = ["doc_id", "first_word", "n_words", "first_doc_id"], [np.empty(0, np.int64)] * 4
        for batch in batches:
            rest = [np.concatenate([r, batch[k].to_numpy()]) for k, r in enumerate(rest)]
            if len(rest[0]):
                whole = np.searchsorted(rest[0], rest[0][-1])  # the last document may go on
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in _owned(*(r[:whole] for r in rest), inner)], names)
                rest = [r[whole:] for r in rest]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in _owned(*rest, inner)], names)

    whole = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = whole.mapInArrow(cut, "doc_id long, first int, words int, digest long")
    shared = runs.groupBy("digest").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    found = runs.join(shared.select("digest", "low"), "digest")
    found = found.select("doc_id", F.col("first").cast("long").alias("first"), (F.col("first") + F.col("words")).cast("long").alias("end"), "low")
    ordered = found.repartition("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(merge, "doc_id long, first_word long, n_words long, first_doc_id long")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that repeat across all documents."""
    return repeated_passages(documents(spark, tables_dir))
