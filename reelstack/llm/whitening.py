"""Whitening of embeddings: principal components with unit variance.

The spectrum of the covariance is built up one vector at a time.  Each vector, less the mean so far, changes the scatter
matrix by a rank of one; the new eigenvalues are the roots of a secular equation, after directions that the vector does
not touch and equal eigenvalues are set aside (deflation).  Tasks do this for their vectors, and their spectra are joined by adding
one's eigenvectors to the other in the same way.  A last pass over all vectors measures the covariance in the basis found
and solves that small problem exactly (Rayleigh-Ritz), so rounding in the updates does not reach the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstack.llm.staging import staged

#: Embeddings are rounded down to whole multiples of 1/SCALE, so that counts and sums are exact.
SCALE = 256
COMPONENTS = 4
#: Halvings of the interval in which an eigenvalue lies; the last pass refines what remains.
HALVINGS = 32
#: Tasks that join the spectra of all others before the last one joins theirs.
JOINING_TASKS = 64

_EPS = np.finfo(float).eps
SPECTRUM = "n long, total array<long>, values array<double>, vectors array<double>"


def rank_one_update(values: np.ndarray, vectors: np.ndarray, vector: np.ndarray, weight: float):
    """Eigenvalues (rising) and eigenvectors of `vectors @ diag(values) @ vectors.T + weight * vector @ vector.T`."""
    z = vectors.T @ vector
    size = weight * float(z @ z)
    tiny = 8 * _EPS * max(abs(values[-1]), abs(values[0]), size)
    if size <= tiny:
        return values, vectors
    vectors = vectors.copy()
    # Within equal eigenvalues any basis will do: turn it so that the vector touches only the last direction.
    ends = np.flatnonzero(np.append(np.diff(values) > tiny, True)) + 1
    for start, end in zip(np.append(0, ends[:-1]), ends):
        if end - start > 1:
            w = z[start:end].copy()
            length = float(np.linalg.norm(w))
            w[-1] -= length
            if (square := float(w @ w)) > 0:
                block = vectors[:, start:end]
                vectors[:, start:end] = block - np.outer(block @ w, 2 / square * w)
            z[start:end] = 0
            z[end - 1] = length
    touched = np.flatnonzero(weight * np.abs(z) * np.sqrt(size / weight) > tiny)
    if not len(touched):
        return values, vectors
    d, z = values[touched], z[touched]
    k = len(d)
    upper = np.append(d[1:], d[-1] + weight * float(z @ z))
    squares = weight * z * z

    def secular(origin, offset):
        return 1 + (squares / ((d - origin[:, None]) - offset[:, None])).sum(axis=1)

    # Each root is sought as an offset from the nearer of the two eigenvalues that enclose it.
    half = (upper - d) / 2
    left = secular(d, half) >= 0
    left[-1] = True
    origin = np.where(left, d, upper)
    low, high = np.where(left, 0.0, -half), np.where(left, half, 0.0)
    high[-1] = upper[-1] - d[-1]
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        above = secular(origin, middle) >= 0
        low, high = np.where(above, low, middle), np.where(above, middle, high)
    offset = np.where(left, high, low)
    apart = (d - origin[:, None]) - offset[:, None]  # old eigenvalue j less new eigenvalue i
    # The vector for which these roots are exact gives eigenvectors at right angles.
    between = d[None, :] - d[:, None]
    np.fill_diagonal(between, 1.0)
    exact = np.sqrt(np.abs(np.prod(apart / between, axis=0)))
    turned = np.copysign(exact, z) / apart
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    values = values.copy()
    values[touched] = origin + offset
    vectors[:, touched] = vectors[:, touched] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number, sums and scatter matrix (as eigenvalues and eigenvectors) of the vectors added so far."""

    def __init__(self, dimensions: int):
        self.n, self.total = 0, np.zeros(dimensions, dtype=np.int64)
        self.values, self.vectors = np.zeros(dimensions), np.eye(dimensions)

    def _add(self, vector: np.ndarray, weight: float) -> None:
        self.values, self.vectors = rank_one_update(self.values, self.vectors, vector, weight)

    def add(self, x: np.ndarray) -> None:
        if self.n:
            self._add(x - self.total / self.n, self.n / (self.n + 1))
        self.n, self.total = self.n + 1, self.total + x

    def join(self, n: int, total: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> None:
        if self.n:
            for value, vector in zip(values, vectors.T):
                if value > 0:
                    self._add(vector, value)
            self._add(total / n - self.total / self.n, self.n * n / (self.n + n))
        else:
            self.values, self.vectors = values, vectors
        self.n, self.total = self.n + n, self.total + total


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _packed(spectrum: Spectrum) -> pa.RecordBatch:
    columns = [[spectrum.n], [spectrum.total], [spectrum.values], [spectrum.vectors.ravel()]]
    types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.list_(pa.float64())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n", "total", "values", "vectors"])


def find_spectrum(vectors: DataFrame, dimensions: int) -> Spectrum:
    """Spectrum of a column of whole-number vectors of equal length."""
    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum(dimensions)
        for batch in batches:
            for x in _matrix(batch.column(0), dimensions):
                spectrum.add(x)
        if spectrum.n:
            yield _packed(spectrum)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum(dimensions)
        for batch in batches:
            for row in batch.to_pylist():
                spectrum.join(row["n"], np.array(row["total"], dtype=np.int64), np.array(row["values"]),
                              np.array(row["vectors"]).reshape(dimensions, dimensions))
        if spectrum.n:
            yield _packed(spectrum)

    parts = vectors.mapInArrow(built, SPECTRUM)
    for tasks in (JOINING_TASKS, 1):
        parts = parts.repartition(tasks).mapInArrow(joined, SPECTRUM)
    spectrum = Spectrum(dimensions)
    for row in parts.collect():  # one row
        spectrum.join(row["n"], np.array(row["total"], dtype=np.int64), np.array(row["values"]),
                      np.array(row["vectors"]).reshape(dimensions, dimensions))
    return spectrum


def covariance(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray, n: int) -> np.ndarray:
    """Covariance of the vectors' coordinates in `basis`, each vector centred first."""
    size = basis.shape[1]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scatter = np.zeros((size, size))
        for batch in batches:
            placed = (_matrix(batch.column(0), len(mean)) - mean) @ basis
            scatter += placed.T @ placed
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(scatter), pa.list_(pa.float64()))],
                                         ["row", "sums"])

    sums = F.aggregate(F.collect_list("sums"), F.array_repeat(F.lit(0.0), size), lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    rows = vectors.mapInArrow(summed, "row int, sums array<double>")
    # Two steps, so that no group holds a row of every task.
    partly = rows.groupBy("row", (F.spark_partition_id() % JOINING_TASKS).alias("part")).agg(sums.alias("sums"))
    found = np.zeros((size, size))
    for row in partly.groupBy("row").agg(sums.alias("sums")).collect():
        found[row["row"]] = row["sums"]
    return found / n


@dataclass(frozen=True)
class Whitening:
    """What maps a vector to its whitened coordinates; `variances` fall, `basis` has a unit column for each."""

    n: int
    total: np.ndarray
    variances: np.ndarray
    basis: np.ndarray
    trace: float
    identity_error: float | None

    def scaled(self) -> np.ndarray:
        """The basis, each column divided by its standard deviation; columns without variance are NaN."""
        flat = self.variances <= 64 * _EPS * max(self.trace, 0.0)
        return self.basis / np.sqrt(np.where(flat, np.nan, self.variances))

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.total / self.n) @ self.scaled()

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over the dimensions of (n * x - total) squared, exact; None where it exceeds 64 bits."""
        most = self.n * int(np.abs(x).max(initial=0)) + int(np.abs(self.total).max(initial=0))
        exact = x if most * most * max(1, x.shape[1]) < 2 ** 63 else x.astype(object)
        return [int(s) if s < 2 ** 63 else None for s in ((exact * self.n - self.total) ** 2).sum(axis=1)]


def whole_numbers(vector: str):
    """The vector as whole multiples of 1/SCALE, rounded down; null if it is null or has a null or non-finite entry."""
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return F.when(sound, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)))


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn from every distinct vector once; None if there is none.

    Vectors that are null or hold null or non-finite entries are left out, and so are empty ones and those of
    another length than most distinct vectors have (of equally common lengths the greatest counts).
    """
    fitted = staged(vectors.select(whole_numbers(vector).alias("x")).where("size(x) > 0").distinct(), "distinct-vectors")
    lengths = fitted.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    if not (most := lengths.first()):
        return None
    fitted = fitted.where(F.size("x") == most["length"])
    spectrum = find_spectrum(fitted, most["length"])
    mean = spectrum.total / spectrum.n
    basis, _ = np.linalg.qr(spectrum.vectors)
    measured = covariance(fitted, mean, basis, spectrum.n)
    values, turned = np.linalg.eigh((measured + measured.T) / 2)
    best = np.argsort(-values, kind="stable")[:components]
    trace = float(np.trace(measured))
    found = Whitening(spectrum.n, spectrum.total, values[best], basis @ turned[:, best], trace, None)
    scaled = found.scaled()
    scaled = scaled[:, ~np.isnan(scaled).any(axis=0)]
    error = None
    if scaled.shape[1]:
        error = float(np.abs(covariance(fitted, mean, scaled, spectrum.n) - np.eye(scaled.shape[1])).max())
    return Whitening(found.n, found.total, found.variances, found.basis, trace, error)


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding", into: str = "whitened") -> DataFrame:
    """`vectors` with a struct column `into`: deviation (long) and values, the whitened coordinates.

    A coordinate along which the learned vectors don't vary is null.  `into` is null for vectors that `fit_whitening` leaves out.
    All rows and all other columns stay; a column named `into` is replaced.
    """
    width = len(model.total)

    @F.pandas_udf("deviation long, values array<double>")
    def placed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch.tolist()) if len(batch) else np.zeros((0, width), dtype=np.int64)
            values = [[None if np.isnan(v) else v for v in row] for row in model.apply(x).tolist()]
            yield pd.DataFrame({"deviation": pd.array(model.deviations(x), dtype="Int64"), "values": values})

    x = whole_numbers(vector)
    fits = F.size(x) == width
    zeros = F.array_repeat(F.lit(0).cast("long"), width)
    return vectors.withColumn(into, F.when(fits, placed(F.when(fits, x).otherwise(zeros))))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of every sound vector of `embeddings` along the four components of greatest variance, one row each.

    explained is the component's share of the total variance, identity_error the largest deviation of the whitened
    vectors' measured covariance from the identity.
    """
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    model = fit_whitening(vectors)
    result = "vec_id {}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], result.format(vectors.schema["vec_id"].dataType.simpleString()))
    shares = F.array(*[F.lit(float(v / model.trace) if model.trace else None).cast("double") for v in model.variances])
    return (whiten(vectors, model).where("whitened is not null")
            .select("vec_id", "whitened.deviation", F.posexplode("whitened.values").alias("at", "value"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    F.col("value").alias("whitened"), F.get(shares, F.col("at")).alias("explained"),
                    F.lit(model.identity_error).cast("double").alias("identity_error")))
