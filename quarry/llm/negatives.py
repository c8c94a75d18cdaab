"""Hard negatives for contrastive training: rows of other labels that score almost as high as a positive.

Anchors and rows meet in tiles. A tile's scores are exact integer inner products by
Strassen's recursive multiplication; bounded heaps keep each anchor's best rows of a
tile and merge into those of all tiles.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.frames import keep
from quarry.operators.ranking import first_k

CELL_VALUES = 1 << 21  # vector components of the rows, or anchors, that one task holds
TILE = (512, 4096)  # anchors and rows multiplied at once
LEAF = 32  # matrices are split until a side is this small
LOWEST = np.iinfo(np.int64).min


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of ``a`` with all rows of ``b``, by 7 products of halves instead of 8.

    Odd sides are padded with zeros. Sums wrap modulo 2**64, so a result that fits 64 bits is exact.
    """
    (m, k), n = a.shape, len(b)
    if min(m, k, n) <= LEAF:
        return a @ b.T
    if m % 2 or k % 2 or n % 2:
        return strassen(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, n % 2), (0, k % 2))))[:m, :n]
    m, k, n = m // 2, k // 2, n // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b21, b12, b22 = b[:n, :k], b[:n, k:], b[n:, :k], b[n:, k:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])


class Heap:
    """The best ``size`` rows per anchor: highest scores first, ties by smaller id."""

    def __init__(self, anchors: int, size: int):
        self.size, self.least = size, np.full(anchors, LOWEST)
        self.anchor, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))

    def push(self, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """Merge a tile's scores in; ``fits`` says which pairs count."""
        scores = np.where(fits, scores, LOWEST)
        least = self.least
        if scores.shape[1] > self.size:
            least = np.maximum(least, np.partition(scores, -self.size, axis=1)[:, -self.size])
        row, column = np.nonzero(fits & (scores >= least[:, None]))
        anchor = np.concatenate([self.anchor, row])
        score, id_ = np.concatenate([self.score, scores[row, column]]), np.concatenate([self.id, ids[column]])
        order = np.lexsort([id_, -score, anchor])
        anchor, score, id_ = anchor[order], score[order], id_[order]
        place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        best = place < self.size
        self.anchor, self.score, self.id = anchor[best], score[best], id_[best]
        last = place == self.size - 1
        self.least[anchor[last]] = score[last]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, padded with zeros to one width."""
    flat = vectors.combine_chunks()
    sizes = flat.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = flat.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _heaps(size: int, windows: int, bounds: tuple[int, int]) -> Callable[[pa.Table], pa.Table]:
    """A task's work: the best rows of the anchor's label or, with ``windows``, of others near each positive."""

    def best(cell: pa.Table) -> pa.Table:
        is_anchor = cell["is_anchor"].to_numpy()
        width = int(max(cell["width"].to_numpy(), default=0))
        anchors, rows = cell.filter(pa.array(is_anchor)), cell.filter(pa.array(~is_anchor))
        ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], width)
        if len(np.unique(ids)) < len(ids):  # an exact repeat counts once
            once = np.unique(np.column_stack([ids, labels, vectors]), axis=0)
            ids, labels, vectors = once[:, 0], once[:, 1], once[:, 2:]
        found = []
        for a in range(0, len(anchors), TILE[0]):
            part = anchors.slice(a, TILE[0])
            anchor_ids, anchor_labels = part["id"].to_numpy(), part["label"].to_numpy()[:, None]
            anchor_vectors, positives = _matrix(part["vector"], width), _matrix(part["positives"], windows)
            known = np.arange(windows) < part["positives"].combine_chunks().value_lengths().to_numpy()[:, None]
            heaps = [Heap(len(part), size) for _ in range(windows or 1)]
            for r in range(0, len(ids), TILE[1]):
                tile = slice(r, r + TILE[1])
                scores, same = strassen(anchor_vectors, vectors[tile]), anchor_labels == labels[tile]
                if not windows:
                    heaps[0].push(scores, same & (anchor_ids[:, None] != ids[tile]), ids[tile])
                for k in range(windows):
                    lowest = -(-bounds[0] * positives[:, k] // 100)[:, None]
                    highest = (bounds[1] * positives[:, k] // 100)[:, None]
                    near = (scores >= lowest) & (scores <= highest) & known[:, k, None]
                    heaps[k].push(scores, near & ~same, ids[tile])
            for k, heap in enumerate(heaps):
                found.append([anchor_ids[heap.anchor], np.full(len(heap.anchor), k), heap.score, heap.id])
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 4
        return pa.table(dict(zip(["anchor_id", "window", "score", "id"], columns)))

    return best


def _in_cells(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, width: int, job) -> DataFrame:
    """Let every anchor meet every row in one cell of a grid; a cell's two sides fit into one task."""
    side = max(CELL_VALUES // max(width, 1), 1)
    across, down = -(-n_anchors // side) or 1, -(-n_rows // side) or 1
    all_columns, all_rows = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (across, down))
    place = F.xxhash64("id")
    columns = ["id", "label", "vector", "positives", F.lit(width).alias("width")]
    met = anchors.select(*columns, F.lit(True).alias("is_anchor"), F.pmod(place, F.lit(across)).cast("int").alias("x"), all_rows.alias("y"))
    others = rows.select(*columns, F.lit(False).alias("is_anchor"), all_columns.alias("x"), F.pmod(place, F.lit(down)).cast("int").alias("y"))
    met = met.unionByName(others)
    return met.groupBy("x", "y").applyInArrow(job, "anchor_id long, window long, score long, id long")


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, bounds: tuple[int, int] = (80, 100), scale: int = 256
) -> DataFrame:
    """For each anchor's best positives, the best rows of other labels that score within ``bounds`` percent of them.

    ``rows`` has vec_id, embedding and label; ``anchors`` has the vec_ids to search for.
    A component x becomes floor(scale * x); a score is the integer inner product with the
    anchor. Rows without id, label or vector, with a null or non-finite component, or with
    one so large that scores could pass 64 bits, take no part. Shorter vectors are padded
    with zeros. An exact repeat of a row counts once; of several rows with an anchor's id, one
    is the anchor and none is its partner. Anchors without positives, and positives without
    negatives, give no row. Ranks count from 1.
    """
    # The largest component with which 100 * scores stay within 64 bits, for up to 2**14 components.
    largest = float(1 << 21)
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) * scale < largest, F.lit(False)))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = rows.where(usable & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), vector.alias("vector"),
        F.array().cast("array<long>").alias("positives"),
    )
    rows = keep(rows, "vectors")
    asked = anchors.select(F.col("vec_id").cast("long").alias("id"))
    anchors = rows.join(asked, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector", "positives")).alias("row")).select("id", "row.*")
    anchors = keep(anchors, "anchors")
    n_rows, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    sizes = (anchors.count(), n_rows, width)

    best = _in_cells(anchors, rows, *sizes, _heaps(positives, 0, bounds))
    order = [F.desc("score"), "id"]
    best = keep(first_k(best, ["anchor_id"], order, positives), "positives")
    scores = best.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(F.struct("_rank", "score"))).alias("s"))
    anchors = anchors.drop("positives").join(scores.select("id", F.transform("s", lambda s: s["score"]).alias("positives")), "id")

    near = _in_cells(anchors, rows, *sizes, _heaps(negatives, positives, bounds))
    near = first_k(near, ["anchor_id", "window"], order, negatives)
    near = near.select("anchor_id", "window", F.col("_rank").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    best = best.select("anchor_id", (F.col("_rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return near.join(best, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score"
    )
