"""Grade documents with ordinal regression: one weight vector over hashed text, ordered thresholds between grades."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
#: Most labelled documents that the model learns from. They are chosen by a hash of their key.
SAMPLE = 12_000
#: Most features of these documents in all; the rest of the sample is left out beyond them.
MOST_FEATURES = 10_000_000
WORD = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+")


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words in lower case, their written form (capitals, signs) and repeats, weighted to unit length."""
    words = WORD.findall(text)
    if not words:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    shapes = ["\x01A" if w.isupper() and len(w) > 1 else "\x01" + w[:3] if not w[0].isalnum() else "" for w in words]
    tokens = [w.lower() for w in words] + [s for s in shapes if s] + ["\x02" for a, b in zip(words, words[1:]) if a == b]
    places = np.fromiter((xxhash.xxh32_intdigest(t) % BUCKETS for t in tokens), np.int64, len(tokens))
    places, counts = np.unique(places, return_counts=True)
    # Shares on a square-root scale: a word that stands out counts in a long text as well.
    values = np.sqrt(counts / len(words))
    return places.astype(np.int32), values.astype(np.float32)


@dataclass(frozen=True)
class GradeModel:
    """P(grade > k) = sigmoid(score - thresholds[k]), thresholds rising."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -50, 50)))


def fit(rows: list[np.ndarray], values: list[np.ndarray], grades: np.ndarray, n_grades: int, steps: int = 400, penalty: float = 2e-5) -> GradeModel:
    """Cumulative-link regression by Adam over all rows; rare grades weigh more, by the root of their share."""
    at = np.concatenate(rows).astype(np.int64)
    value = np.concatenate(values).astype(np.float64)
    row = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    above = (grades[:, None] > np.arange(n_grades - 1)).astype(float)
    share = np.bincount(grades, minlength=n_grades)
    importance = share[grades] ** -0.5
    importance /= importance.sum()
    # First threshold and the logs of the steps to the next ones keep the order.
    point = np.concatenate([np.zeros(BUCKETS), [-1.0], np.zeros(n_grades - 2)])
    mean, square = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, steps + 1):
        gaps = np.exp(point[BUCKETS + 1 :])
        model = GradeModel(point[:BUCKETS], point[BUCKETS] + np.append(0, np.cumsum(gaps)))
        scores = np.bincount(row, value * model.weights[at], minlength=len(rows))
        error = (model.tails(scores) - above) * importance[:, None]
        slope = np.bincount(at, value * error.sum(axis=1)[row], minlength=BUCKETS) + penalty * model.weights
        cuts = -error.sum(axis=0)
        gradient = np.concatenate([slope, [cuts.sum()], [cuts[k + 1 :].sum() * g for k, g in enumerate(gaps)]])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        point = point - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def learn(docs: DataFrame, ratings: DataFrame, n_grades: int, sample: int = SAMPLE, key: str = "doc_id") -> GradeModel:
    """Fit on at most `sample` rated documents of `ratings` (key, grade from 0), the same ones for the same keys.

    Only their hashed features reach the driver, until there are MOST_FEATURES. Of rows that share a key, the
    one with the largest text counts. Without any rating, every document gets the same grade.
    """
    chosen = ratings.dropna().groupBy(key).agg(F.min("grade").cast("int").alias("grade")).orderBy(F.xxhash64(key), key).limit(sample)
    texts = docs.select(key, F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), key)
    texts = texts.groupBy(key).agg(F.max("text").alias("text"), F.first("grade").alias("grade"))

    def hashed(batches):
        for batch in batches:
            found = [features(t) for t in batch["text"]]
            at, value = ([np.asarray(f[i], kind).tobytes() for f in found] for i, kind in ((0, np.int32), (1, np.float32)))
            yield pd.DataFrame({"at": at, "value": value, "grade": batch["grade"].to_numpy()})

    at, value, grades, size = [], [], [], 0
    for row in texts.select("text", "grade").mapInPandas(hashed, "at binary, value binary, grade int").toLocalIterator():
        size += len(row["at"]) // 4
        if size > MOST_FEATURES:
            break
        at.append(np.frombuffer(row["at"], np.int32))
        value.append(np.frombuffer(row["value"], np.float32))
        grades.append(row["grade"])
    return fit(at, value, np.array(grades), n_grades) if at else GradeModel(np.zeros(BUCKETS), np.arange(n_grades - 1.0))


def tail_probabilities(text: Column, model: GradeModel) -> Column:
    """P(grade > k) for each k."""

    @F.pandas_udf("array<double>")
    def compute(texts: pd.Series) -> pd.Series:
        scores = np.array([float(model.weights[at] @ value) for at, value in map(features, texts)])
        return pd.Series(list(model.tails(scores)), dtype=object)

    return compute(F.coalesce(text, F.lit("")))


def grade(docs: DataFrame, ratings: DataFrame, n_grades: int = 3, least: float = 0.5, key: str = "doc_id") -> DataFrame:
    """`docs` with `expected_grade`, `tail_probability` of the highest grade, and `kept` if that is at least `least`.

    Every row is graded on its whole text; null and empty texts have no features and get the thresholds'
    own probabilities. Columns with these names are replaced.
    """
    tails = tail_probabilities(F.col("text"), learn(docs, ratings, n_grades, key=key))
    return (
        docs.withColumn("_tails", tails)
        .withColumn("expected_grade", F.aggregate("_tails", F.lit(0.0), lambda a, x: a + x))
        .withColumn("tail_probability", F.element_at("_tails", -1))
        .withColumn("kept", F.col("tail_probability") >= least)
        .drop("_tails")
    )
