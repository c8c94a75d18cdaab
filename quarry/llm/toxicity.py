"""Severity of toxic texts by cumulative-link ordinal regression.

One weight per word feature is shared by all ordered thresholds: the chance that
a text is worse than grade k is sigmoid(score - threshold k). The expected
severity is the sum of these chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.frames import documents, keep
from quarry.llm.words import texts, word_hashes

FEATURE_BITS = 20
STEMS = (4, 5, 7)  # bytes of a word's beginnings, for inflected and compound insults


@dataclass
class SeverityModel:
    weights: np.ndarray  # per hashed word; most are 0
    thresholds: np.ndarray  # ascending, one between each two grades

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """Per score, the chance of being above each threshold."""
        return 1 / (1 + np.exp(self.thresholds - scores[:, None]))

    def score(self, raw: np.ndarray) -> float:
        found = features(raw)
        return float(self.weights[found].sum())


def features(raw: np.ndarray) -> np.ndarray:
    """The distinct hashed words and word beginnings of a whole text."""
    return np.unique((word_hashes(raw, STEMS) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([features(raw) for raw in texts(batch["text"])], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["grade"], found], ["doc_id", "grade", "found"])


def _trainer(least_chi2: float, steps: int):
    def trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grades, found = [], []
        for batch in batches:
            grades.append(batch["grade"].to_numpy())
            found += [x.values.to_numpy() for x in batch["found"]]
        if found:
            model = train(np.concatenate(grades), found, least_chi2, steps)
            used = np.flatnonzero(model.weights)
            columns = [pa.array([used]), pa.array([model.weights[used]]), pa.array([model.thresholds])]
            yield pa.RecordBatch.from_arrays(columns, ["used", "weights", "thresholds"])

    return trained


def labelled_features(docs: DataFrame, grades: DataFrame, sample: int) -> DataFrame:
    """(doc_id, grade, found) of at most ``sample`` labelled documents, those with the smallest id hashes.

    The sample is drawn from ids alone. Only its texts are read whole, where they
    lie, and leave their task as feature numbers.
    """
    ids, grades = docs.select(F.col("doc_id").cast("long")), grades.select(F.col("doc_id").cast("long"), F.col("grade").cast("int"))
    known = grades.where("grade is not null").join(ids, "doc_id", "left_semi")
    drawn = keep(known.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample), "labelled-sample")
    # At most ``sample`` rows of two numbers are broadcast.
    chosen = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(drawn), "doc_id")
    found = chosen.select("doc_id", "grade", "text").mapInArrow(_features, "doc_id long, grade int, found array<int>")
    once = found.groupBy("doc_id").agg(F.min(F.struct("grade", "found")).alias("row"))
    return once.select("doc_id", "row.*")


def fit(docs: DataFrame, grades: DataFrame, sample: int = 20_000, least_chi2: float = 20.0, steps: int = 400) -> SeverityModel:
    """Fit grades 0, 1, 2, ... of (doc_id, grade) to the texts of ``docs``.

    At most ``sample`` labelled documents take part. Only words whose presence depends on
    toxicity (chi-squared of ``least_chi2`` or more) get a weight. Without rows of two
    grades, nothing is ever judged toxic. One task trains the model on the sample's
    feature numbers, so that Spark's driver holds only the weights.
    """
    fitted = labelled_features(docs, grades, sample).repartition(1).mapInArrow(
        _trainer(least_chi2, steps), "used array<long>, weights array<float>, thresholds array<double>"
    )
    weights, thresholds = np.zeros(1 << FEATURE_BITS, np.float32), np.array([np.inf])
    for row in fitted.collect():
        weights[row.used], thresholds = row.weights, np.array(row.thresholds)
    return SeverityModel(weights, thresholds)


def train(grades: np.ndarray, found: list[np.ndarray], least_chi2: float, steps: int) -> SeverityModel:
    """The model of texts with known grades, given each text's distinct features."""
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    top = int(grades.max()) if len(grades) else 0
    if not top or not (grades == 0).any():
        return SeverityModel(weights, np.full(max(top, 1), np.inf))
    bad = grades > 0
    n, n_bad = len(grades), bad.sum()
    seen, seen_bad = np.zeros(len(weights)), np.zeros(len(weights))
    for x, is_bad in zip(found, bad):  # a text's features are distinct
        seen[x] += 1
        if is_bad:
            seen_bad[x] += 1
    spread = np.maximum(seen * (n - seen) * n_bad * (n - n_bad), 1)
    used = np.flatnonzero(n * (n * seen_bad - seen * n_bad) ** 2 / spread >= least_chi2)
    column = np.full(len(weights), -1)
    column[used] = np.arange(len(used))
    kept = [column[x][column[x] >= 0] for x in found]
    owner, word = np.repeat(np.arange(n), [len(x) for x in kept]), np.concatenate(kept)

    # Gradient steps with momentum per parameter scale; thresholds stay ordered by sorting.
    w, cut = np.zeros(len(used)), np.linspace(1, 2, top)
    above = grades[:, None] > np.arange(top)
    size_w, size_c = np.full(len(used), 1e-8), np.full(top, 1e-8)
    for _ in range(steps):
        scores = np.bincount(owner, w[word], minlength=n)
        miss = 1 / (1 + np.exp(cut - scores[:, None])) - above
        step_w = np.bincount(word, miss.sum(1)[owner], minlength=len(used)) / n + 1e-5 * w
        step_c = -miss.sum(0) / n
        size_w, size_c = size_w + step_w**2, size_c + step_c**2
        w -= 0.3 * step_w / np.sqrt(size_w)
        cut = np.sort(cut - 0.3 * step_c / np.sqrt(size_c))
    weights[used] = w
    return SeverityModel(weights, cut)


def severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Score whole texts: (doc_id, expected_severity, toxic) for every row of ``docs``.

    ``toxic`` holds where a grade above 0 is likelier than not. A null or empty
    text has no features and is judged by the thresholds alone.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = model.chances(np.array([model.score(raw) for raw in texts(batch["text"])]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(chances.sum(1), pa.float64()), pa.array(chances[:, 0] >= 0.5, pa.bool_())],
                ["doc_id", "expected_severity", "toxic"],
            )

    columns = docs.select(F.col("doc_id").cast("long"), "text")
    return columns.mapInArrow(judge, "doc_id long, expected_severity double, toxic boolean")


def graded(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 clean, 1 toxic in sound text, 2 toxic in text of poor quality."""
    grade = F.when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1)).when(F.col("toxic") == 0, 0)
    return labels.select("doc_id", grade.cast("int").alias("grade"))


def _fitted(spark: SparkSession, docs: DataFrame, tables_dir: str) -> SeverityModel:
    return fit(docs, graded(spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")))


def document_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, by a model of the labelled ones."""
    docs = documents(spark, tables_dir)
    return severity(docs, _fitted(spark, docs, tables_dir))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that aren't judged toxic, with all their columns.

    A null or empty text has no toxic words and stays.
    """
    model = _fitted(spark, docs, tables_dir)
    schema, text = docs.schema, docs.schema.names.index("text")

    def pass_clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(raw) for raw in texts(batch.column(text))])
            yield batch.filter(pa.array(model.chances(scores)[:, 0] < 0.5, pa.bool_()))

    return docs.mapInArrow(pass_clean, schema)
