"""Whiten embeddings: rotate and scale vectors so that their covariance is the identity.

The centred vectors form a tall matrix A with one row for each vector. Its triangular factor R, with
A = QR for an orthonormal Q, is found by shifted CholeskyQR: a pass over the rows adds up the Gram
matrix, its Cholesky factor is applied to the rows in the next pass, and so on until the rows are
orthonormal. The product of the factors is R, and its singular value decomposition gives the
components. That keeps double precision where an eigendecomposition of the covariance would lose
half of the digits. Only matrices as wide as a vector ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

#: Gram matrices that one task adds up, and that reach the driver at most.
FAN_IN = 32
#: Passes after which the rows are as orthonormal as they get; two or three are usual.
MOST_PASSES = 6
EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """`components` holds one unit vector in each column, by falling `variances`. `total` is the sum of the `n` vectors."""

    n: int
    total: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    all_variance: float

    def explained(self) -> np.ndarray:
        """Share of each component in the variance of all dimensions."""
        return self.variances / self.all_variance if self.all_variance else self.variances

    def apply(self, vectors: np.ndarray, most: int | None = None) -> np.ndarray:
        """Whitened coordinates of each row, for the first `most` components."""
        return centred(vectors, self.n, self.total) @ (self.components / np.sqrt(self.variances))[:, :most]


def centred(vectors: np.ndarray, n: int, total: np.ndarray) -> np.ndarray:
    """`vectors` less their mean. Multiplied first, so that whole numbers are centred without rounding the mean."""
    return (vectors * n - total) / max(n, 1)


def usable(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows of `df` whose vector has entries, all of them finite numbers, and the most common length (the larger of equally common ones)."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    sound = df.filter((F.size(column) > 0) & finite)
    usual = sound.groupBy(F.size(column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return sound.filter(F.size(column) == usual["width"]) if usual else sound


def matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """The vectors of a batch as rows."""
    flat = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(batch.num_rows, -1)


def added_up(df: DataFrame, column: str, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of the matrix that `of` makes from some of them; zero without rows.

    Each task adds up its own rows, then tasks add up the sums of FAN_IN others until few are left.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from single(of(matrix(b, column)) for b in batches if b.num_rows)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from single(np.frombuffer(x) for b in batches for x in b.column("sum").to_pylist())

    def single(parts: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in parts:
            total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array([total.astype(float).tobytes()], pa.binary())], names=["sum"])

    vectors = df.select(F.col(column).cast("array<double>").alias(column))
    left, found = vectors.rdd.getNumPartitions(), vectors.mapInArrow(rows, "sum binary")
    while left > FAN_IN:
        left = -(-left // FAN_IN)
        found = found.repartition(left).mapInArrow(sums, "sum binary")
    return sum((np.frombuffer(r["sum"]) for r in found.collect()), np.zeros(1))


def fit(df: DataFrame, column: str = "embedding") -> Whitening:
    """The whitening of all vectors of `df`, which must be `usable`.

    Directions in which the vectors do not vary have no component, so a single vector, or none, yields
    no components. `df` is read once for each pass; store it first if it is costly to compute.
    """
    found = added_up(df, column, lambda x: np.append(x.sum(0), len(x)))
    n, total = int(found[-1]), found[:-1]
    width = len(total)
    if not n:
        return Whitening(0, total, np.zeros((0, 0)), np.zeros(0), 0.0)

    def gram(r: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            q = np.linalg.solve(r.T, centred(x, n, total).T)
            return (q @ q.T).ravel()

        return added_up(df, column, part).reshape(width, width)

    r = np.eye(width)
    g = gram(r)
    all_variance = float(np.trace(g)) / n
    for _ in range(MOST_PASSES):
        # The shift keeps the factorisation possible where rounding leaves a Gram matrix not quite positive.
        shift = 11 * width * (width + 1) * EPS * np.trace(g)
        if not shift or np.abs(g - np.eye(width)).max() < 100 * width * EPS:
            break
        r = np.linalg.cholesky(g + shift * np.eye(width)).T @ r
        g = gram(r)
    # What the last pass found is close to the identity, but for directions without variance.
    values, vectors = np.linalg.eigh(g)
    _, spread, components = np.linalg.svd((vectors * np.sqrt(values.clip(0))) @ vectors.T @ r)
    spread /= np.sqrt(n)
    real = spread > 4 * width * EPS * (np.abs(total / n).max() + spread.max())
    return Whitening(n, total, components[real].T, spread[real] ** 2, all_variance)


def whiten(df: DataFrame, model: Whitening, most: int | None = None, column: str = "embedding", out: str = "whitened") -> DataFrame:
    """`df` with the whitened coordinates `out` (array<double>) of each vector, for at most `most` components.

    `out` replaces a column of that name. Every row needs a vector of the model's length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = model.apply(matrix(batch, "_vector"), most)
                ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
                rest = [batch.column(c) for c in batch.schema.names if c != "_vector"]
                yield pa.record_batch([*rest, pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], names=[*kept, out])

    kept = [c for c in df.columns if c != out]
    schema = StructType([*df.select(*kept).schema.fields, StructField(out, ArrayType(DoubleType()))])
    return df.select(*kept, F.col(column).cast("array<double>").alias("_vector")).mapInArrow(run, schema)


def identity_error(df: DataFrame, model: Whitening, most: int | None = None, column: str = "embedding") -> float:
    """Largest entry by which the covariance of the whitened vectors of `df` differs from the identity."""

    def part(x: np.ndarray) -> np.ndarray:
        w = model.apply(x, most)
        return np.append((w.T @ w).ravel(), len(x))

    found = added_up(df, column, part)
    if len(found) == 1:
        return 0.0
    width = round(np.sqrt(len(found) - 1))
    return float(np.abs(found[:-1].reshape(width, width) / found[-1] - np.eye(width)).max())
