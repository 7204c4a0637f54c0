"""Text quality by ordinal regression on graded ratings.

All grades share one weight per hashed word; ordered thresholds on the summed weights
separate them (the cumulative-link model). A text's score gives its expected grade and
the probability that it reaches a grade, by which documents are selected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from engagekit.llm.storage import map_arrow
from engagekit.llm.texthash import hashed_texts

HASH_BITS = 18
#: Features past the hashed words: no words, and shares of words that repeat the one before.
EXTRA = 18
FEATURES = (1 << HASH_BITS) + EXTRA
#: Most rated documents that a fit uses, chosen by a hash of their id.
SAMPLE_ROWS = 12_000


@dataclass
class OrdinalModel:
    """``weights`` per feature; P(grade > k) is the logistic of score - thresholds[k]."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) by row and k."""
        return _logistic(score[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def features(words: np.ndarray) -> np.ndarray:
    """The distinct features of a text, given its word hashes."""
    if not len(words):
        return np.array([1 << HASH_BITS], np.int32)
    repeated = int((words[1:] == words[:-1]).sum())
    share = 1 + (64 * repeated // len(words)).bit_length() + (repeated > 0)
    present = np.unique((words >> np.uint64(64 - HASH_BITS)).astype(np.int32))
    return np.append(present, np.int32((1 << HASH_BITS) + share))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, rounds: int = 150,
                penalty: float = 2.4, rate: float = 0.05) -> OrdinalModel:
    """Maximum likelihood with a ridge penalty, by Adam over all rows.

    The penalty weighs the same against few rows as against many: it counts for less of
    the loss the more rows there are.

    Grades are 0, 1, ...; a grade that no row has gets a threshold at its neighbour's.
    """
    top = max(1, int(grades.max(initial=0)))
    flat = np.concatenate(rows)
    sizes = np.array([len(r) for r in rows])
    starts = np.cumsum(sizes) - sizes
    above = np.array([(grades > k).mean() for k in range(top)]).clip(1e-3, 1 - 1e-3)
    # The first threshold, then the logarithms of the steps to the next ones.
    levels = -np.log(above / (1 - above))
    free = np.concatenate([np.zeros(FEATURES), levels[:1],
                           np.log(np.maximum(np.diff(levels), 1e-2))])
    mean, square = np.zeros_like(free), np.zeros_like(free)
    index = np.arange(len(grades))
    for step in range(1, rounds + 1):
        weights, cuts = free[:FEATURES], free[FEATURES:]
        gaps = np.exp(cuts[1:])
        thresholds = cuts[0] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.add.reduceat(weights[flat], starts)
        tail = np.hstack([np.ones((len(grades), 1)), _logistic(score[:, None] - thresholds),
                          np.zeros((len(grades), 1))])
        slope = tail * (1 - tail)
        chance = np.maximum(tail[index, grades] - tail[index, grades + 1], 1e-9)
        low, high = slope[index, grades] / chance, slope[index, grades + 1] / chance
        pull = (high - low) / len(grades)            # derivative of the loss by the score
        by_cut = np.zeros(top + 2)
        np.add.at(by_cut, grades, low / len(grades))
        np.add.at(by_cut, grades + 1, -high / len(grades))
        by_cut = by_cut[1:-1]
        later = np.cumsum(by_cut[::-1])[::-1]
        slope_all = np.concatenate([
            np.bincount(flat, np.repeat(pull, sizes), FEATURES) + penalty / len(grades) * weights,
            later[:1], later[1:] * gaps])
        mean = 0.9 * mean + 0.1 * slope_all
        square = 0.99 * square + 0.01 * slope_all ** 2
        free = free - rate * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    cuts = free[FEATURES:]
    return OrdinalModel(free[:FEATURES].astype(np.float32),
                        cuts[0] + np.concatenate([[0], np.cumsum(np.exp(cuts[1:]))]))


def grade_of(quality: Column, toxic: Column) -> Column:
    """0 for toxic texts, 1 for poor ones, 2 for good ones; null without a full rating."""
    return F.when(toxic == 1, 0).when((toxic == 0) & quality.isNotNull(), 1 + quality)


def train_quality(docs: DataFrame, ratings: DataFrame, sample_rows: int = SAMPLE_ROWS,
                  id_col: str = "doc_id", text_col: str = "text") -> OrdinalModel:
    """Fit on at most ``sample_rows`` rated documents.

    ``ratings`` has (doc_id, grade); rows with a null are left out. A rating or document that
    is repeated counts once; of different texts with one id the one whose features come last
    in order counts. Without any rated document every text gets the top grade.
    """
    chosen = (ratings.select(F.col("doc_id").cast("long").alias("_rated"), F.col("grade").cast("int"))
              .dropna().distinct().orderBy(F.xxhash64("_rated"), "_rated", "grade").limit(sample_rows))
    rated = docs.select(F.col(id_col).cast("long").alias("_rated"), F.col(text_col).alias("text")
                        ).join(F.broadcast(chosen), "_rated")       # at most sample_rows rows

    def collect(batches):
        for batch in batches:
            rows = [features(w).tobytes() for w in hashed_texts(batch.column(2))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.binary())],
                                             ["_rated", "grade", "features"])

    found = map_arrow(rated.select("_rated", "grade", "text"), collect,
                      "_rated long, grade int, features binary")
    table = found.groupBy("_rated", "grade").agg(F.max("features").alias("features")).toArrow()
    if not len(table):
        return OrdinalModel(np.zeros(FEATURES, np.float32), np.array([-40.0, -40.0]))
    # A fixed order, so that the same rows always give the same weights.
    rows = sorted(zip(table["features"].to_pylist(), table["grade"].to_pylist()))
    return fit_ordinal([np.frombuffer(f, np.int32) for f, _ in rows],
                       np.array([g for _, g in rows]))


def score_quality(docs: DataFrame, model: OrdinalModel, text_col: str = "text") -> DataFrame:
    """``docs`` with expected_grade and top_probability (of the highest grade) added.

    Null and empty texts are scored as having no words. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop("expected_grade", "top_probability")
    at = rows.columns.index(text_col)

    def score(batches):
        model = shared.value
        for batch in batches:
            total = np.array([model.weights[features(w)].sum(dtype=np.float64)
                              for w in hashed_texts(batch.column(at))])
            tails = model.tails(total)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(tails.sum(1)), pa.array(tails[:, -1])],
                [*batch.schema.names, "expected_grade", "top_probability"])

    fields = T.StructType([*rows.schema, T.StructField("expected_grade", T.DoubleType()),
                           T.StructField("top_probability", T.DoubleType())])
    return map_arrow(rows, score, fields)


def select_quality(docs: DataFrame, model: OrdinalModel, at_least: float = 0.5,
                   text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` likely to have the top grade, with their own columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def keep(batches):
        model = shared.value
        for batch in batches:
            total = np.array([model.weights[features(w)].sum(dtype=np.float64)
                              for w in hashed_texts(batch.column(at))])
            yield batch.filter(pa.array(model.tails(total)[:, -1] >= at_least))

    return map_arrow(docs, keep, docs.schema)
