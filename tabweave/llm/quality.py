"""Grade documents by ordinal regression on rated examples.

Ratings are ordered grades 0, 1, 2, ...  One weight vector over hashed text features
is shared by all grades; ordered thresholds cut its score into grades:
P(grade <= k) = sigmoid(threshold_k - weights . features).  The features are the
distinct words of a text, their first five bytes and last three bytes, and how often
a word repeats the one before it, so a few abusive words or a page of filler weigh the
same in a short text and in a long one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabweave.llm.words import slices, word_views
from tabweave.session import table

BUCKETS = 1 << 18
RATED_PER_GRADE = 4000
# a document stays when its chance of the best grade reaches this: losing good text weighs more than keeping some poor
KEPT_CHANCE = 0.2
_EPOCHS = 300
_PARTS = 64
_LEAST_DEVIATIONS = 4.5


@dataclass
class Grader:
    """Shared weights by feature bucket, and one threshold below each grade but the lowest."""

    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2), ... for each score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -30, 30)))


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every distinct feature, and the word count of every text."""
    views, starts = word_views(texts)
    counts = np.diff(starts)
    row = np.repeat(np.arange(len(counts)), counts)
    repeats = np.zeros(len(row), bool)
    repeats[1:] = (views[0][1:] == views[0][:-1]) & (row[1:] == row[:-1])
    share = np.bincount(row[repeats], minlength=len(counts)) / np.maximum(counts, 1)
    step = np.digitize(share, [0.03, 0.1, 0.3])
    keys = [np.unique((row << 18) | (view >> np.uint64(46)).astype(np.int64)) for view in views]
    keys.append((np.arange(len(counts)) << 18) | (step * 7919 + 1))
    merged = np.concatenate(keys)
    return merged >> 18, merged & (BUCKETS - 1), counts


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        row, bucket, counts = _features(batch.column("text"))
        order = np.argsort(row, kind="stable")
        cuts = np.searchsorted(row[order], np.arange(len(counts) + 1))
        packed = bucket[order].astype(np.int32)
        yield pa.record_batch([batch.column("grade"), pa.array(
            [packed[a:z].tobytes() for a, z in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())],
            names=["grade", "features"])


def fit_grader(documents: DataFrame, ratings: DataFrame, per_grade: int = RATED_PER_GRADE) -> Grader:
    """Fit on at most ``per_grade`` rated documents of each grade (doc_id, grade from 0).

    Ratings with a null, and those without a document, are left out.  The examples are
    chosen by a hash of the document id, so reruns agree.
    """
    rated = ratings.where("doc_id IS NOT NULL AND grade IS NOT NULL").select("doc_id", F.col("grade").cast("int"))
    # first within parts of a grade, so that one with most of the ratings isn't one task's
    chosen = rated.withColumn("part", F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(_PARTS)))
    for group in (["grade", "part"], ["grade"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_grade).drop("n")
    chosen = chosen.drop("part")
    texts = documents.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = texts.select("grade", "text").mapInArrow(_feature_rows, "grade int, features binary").toArrow()
    if not rows.num_rows:
        return Grader(np.zeros(BUCKETS, np.float32), np.zeros(1, np.float32))
    grade = rows.column("grade").to_numpy()
    lists = [np.frombuffer(x, np.int32) for x in rows.column("features").to_pylist()]
    return _fit(grade, lists)


def _telling(feature: np.ndarray, row: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Features whose share differs between the documents above and below some grade beyond chance."""
    held, found = np.bincount(feature, minlength=BUCKETS), np.zeros(BUCKETS, bool)
    spread = held * (len(above) - held) / len(above) ** 2
    for upper in above.T:
        high, low = max(upper.sum(), 1), max((~upper).sum(), 1)
        with_it = np.bincount(feature[upper[row]], minlength=BUCKETS)
        apart = with_it / high - (held - with_it) / low
        found |= apart ** 2 > _LEAST_DEVIATIONS ** 2 * spread * (1 / high + 1 / low)
    return found


def _fit(grade: np.ndarray, lists: list[np.ndarray]) -> Grader:
    """Maximum likelihood with a small squared penalty, by full gradients with per-weight steps (Adam).

    Only features that tell grades apart beyond chance get a weight, so the many neutral
    words of a long text add up to nothing.
    """
    lengths = np.array([len(x) for x in lists])
    feature = np.concatenate(lists)
    row = np.repeat(np.arange(len(lists)), lengths)
    steps = max(int(grade.max()), 1)
    above = grade[:, None] > np.arange(steps)[None, :]
    used = _telling(feature, row, above)[feature]
    feature, row = feature[used], row[used]
    share = np.clip(above.mean(0), 0.01, 0.99)
    weights, cuts = np.zeros(BUCKETS), np.log((1 - share) / share)
    size = np.concatenate([weights, cuts])
    first, second = np.zeros_like(size), np.zeros_like(size)
    for epoch in range(1, _EPOCHS + 1):
        score = np.bincount(row, weights[feature], minlength=len(lists))
        below = 1 / (1 + np.exp(np.clip(score[:, None] - cuts[None, :], -30, 30)))
        # likelihood of grade g: P(<= g) - P(<= g-1)
        upper = np.concatenate([below, np.ones((len(grade), 1))], 1)[np.arange(len(grade)), grade]
        lower = np.concatenate([np.zeros((len(grade), 1)), below], 1)[np.arange(len(grade)), grade]
        slope_up, slope_low = upper * (1 - upper), lower * (1 - lower)
        chance = np.maximum(upper - lower, 1e-9)
        by_score = (slope_up - slope_low) / chance
        by_cut = np.array([((grade == k + 1) * slope_low / chance - (grade == k) * slope_up / chance).mean()
                           for k in range(steps)])
        slope = np.concatenate([np.bincount(feature, by_score[row], minlength=BUCKETS) / len(grade)
                                + 1e-4 * weights, by_cut])
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        move = 0.05 * (first / (1 - 0.9 ** epoch)) / (np.sqrt(second / (1 - 0.99 ** epoch)) + 1e-5)
        weights, cuts = weights - move[:BUCKETS], np.sort(cuts - move[BUCKETS:])
    return Grader(weights.astype(np.float32), cuts.astype(np.float32))


def grade_documents(documents: DataFrame, grader: Grader) -> DataFrame:
    """(doc_id, expected_grade, at_least) for every row of ``documents``.

    ``at_least`` holds P(grade >= 1), P(grade >= 2) and so on; ``expected_grade`` is their
    sum.  A text that is null or has no words gets grade 0 with certainty.
    """
    kind = documents.schema["doc_id"].dataType

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, bucket, counts = _features(batch.column("text"))
            chance = grader.at_least(np.bincount(row, grader.weights[bucket], minlength=len(counts)))
            chance[counts == 0] = 0
            yield pa.record_batch([batch.column("doc_id"), pa.array(chance.sum(1)), pa.array(list(chance))],
                                  names=["doc_id", "expected_grade", "at_least"])

    schema = T.StructType([T.StructField("doc_id", kind), T.StructField("expected_grade", T.DoubleType()),
                           T.StructField("at_least", T.ArrayType(T.DoubleType()))])
    return documents.select("doc_id", "text").mapInArrow(grade, schema)


def keep_good(documents: DataFrame, grader: Grader, least: float = KEPT_CHANCE) -> DataFrame:
    """Rows of ``documents`` whose chance of the best grade is at least ``least``, unchanged."""
    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, bucket, counts = _features(batch.column("text"))
            chance = grader.at_least(np.bincount(row, grader.weights[bucket], minlength=len(counts)))[:, -1]
            yield batch.filter(pa.array((chance >= least) & (counts > 0)))

    return documents.mapInArrow(good, documents.schema)


def ratings_of(labels: DataFrame) -> DataFrame:
    """Grades from the quality and toxic flags: 0 toxic, 1 poor, 2 good."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(
        (F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade"))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade, chances of the upper grades, and whether to keep each of ``documents``."""
    documents = table(spark, data_dir, "documents")
    grader = fit_grader(documents, ratings_of(table(spark, data_dir, "labels")))
    return grade_documents(documents, grader).select(
        "doc_id", "expected_grade", F.col("at_least")[0].alias("p_not_toxic"),
        F.element_at("at_least", -1).alias("p_good"), (F.element_at("at_least", -1) >= KEPT_CHANCE).alias("keep"))
