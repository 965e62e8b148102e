"""Whitening of embeddings: uncorrelated components of equal variance.

The covariance is summed in Spark. Its eigenvectors come from spectral
divide-and-conquer: the polar factor of the covariance less a shift has the
eigenvalues 1 above the shift and -1 below it, which gives the projector onto
one side. Both sides are then split further by themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Components with less than this share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``components`` holds unit eigenvectors as columns, by falling variance; ``variances`` are their eigenvalues."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose ``column`` holds only finite numbers and has the length that most such rows have, the greater among equals."""
    values = F.col(column).cast("array<double>")
    finite = vectors.where(~F.exists(values, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    lengths = finite.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return finite.where(F.size(column) == (lengths["length"] if lengths else 0))


def fit(vectors: DataFrame, column: str = "embedding") -> Whitening | None:
    """Measure ``column`` of all rows, arrays of finite numbers of one length; None for an empty table.

    Repeated rows count as often as they occur. Components without variance are left out.
    """
    count, sums, covariance = moments(vectors, column)
    if not count:
        return None
    variances, components = eigen(covariance)
    used = variances > LEAST_VARIANCE * max(variances[0], 0)
    return Whitening(count, sums, components[:, used], variances[used], float(np.trace(covariance)))


def whiten(vectors: DataFrame, model: Whitening, components: int, column: str = "embedding") -> DataFrame:
    """Add ``whitened``, the array of the first ``components`` whitened values, to every row.

    ``column`` holds arrays as for ``fit``. All other columns stay; one called ``whitened`` is replaced.
    """
    kept = [c for c in vectors.columns if c != "whitened"]
    mean = model.sums / model.count
    scaled = model.components[:, :components] / np.sqrt(model.variances[:components])
    work = vectors.select(*[F.col(f"`{c}`") for c in kept], F.col(column).cast("array<double>").alias("__values"))
    schema = T.StructType([*work.schema.fields[:-1], T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def run(batches):
        for batch in batches:
            values = (_matrix(batch.column(len(kept)), len(mean)) - mean) @ scaled
            offsets = np.arange(0, values.size + 1, max(scaled.shape[1], 1), dtype=np.int32)
            if not scaled.shape[1]:
                offsets = np.zeros(batch.num_rows + 1, np.int32)
            result = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], result], names=schema.names)

    return work.mapInArrow(run, schema)


def moments(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sum per dimension and covariance, which is centred before anything is multiplied."""
    values = vectors.select(F.col(column).cast("array<double>").alias("values"))
    first = values.select(F.size("values").alias("n")).first()
    if first is None:
        return 0, np.zeros(0), np.zeros((0, 0))
    size = first["n"]
    totals = _summed(values, size, lambda x: np.append(x.sum(axis=0), len(x)))
    count, sums = int(totals[-1]), totals[:-1]
    mean = sums / count
    products = _summed(values, size, lambda x: ((x - mean).T @ (x - mean)).ravel())
    return count, sums, products.reshape(size, size) / count


def _summed(values: DataFrame, size: int, measure) -> np.ndarray:
    """Sum of ``measure`` over batches of vectors; each task sends on one value per cell."""
    def run(batches):
        total = sum(measure(_matrix(b.column(0), size)) for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["cell", "value"])

    cells = values.mapInArrow(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(cells.collect())])


def _matrix(arrays: pa.ListArray, size: int) -> np.ndarray:
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), size)


def eigen(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors as columns."""
    basis = _split(symmetric, 1e-15 * np.linalg.norm(symmetric))
    values = np.einsum("ij,ij->j", basis, symmetric @ basis)
    order = np.argsort(-values, kind="stable")
    return values[order], basis[:, order]


def _split(a: np.ndarray, rounding: float) -> np.ndarray:
    """An orthogonal basis in which the symmetric ``a`` is diagonal."""
    n = len(a)
    middle = np.trace(a) / n if n else 0.0
    spread = np.linalg.norm(a - middle * np.eye(n))
    if n < 2 or spread <= rounding * n:
        return np.eye(n)
    start = np.random.default_rng(n).normal(size=(n, n))
    best = None
    # The mean lies between the eigenvalues. One that meets it has no side, so other shifts are tried then.
    for step in (0, 0.1, -0.1, 0.23, -0.23, 0.037, -0.037):
        sides = polar(a - (middle + step * spread / n) * np.eye(n))
        projector = (sides + np.eye(n)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < n:
            continue
        q = np.linalg.qr(projector @ start[:, :rank])[0]
        q = np.linalg.qr(projector @ q, mode="complete")[0]
        upper, lower = q[:, :rank], q[:, rank:]
        left = np.linalg.norm(lower.T @ a @ upper)
        if best is None or left < best[0]:
            best = left, upper, lower
        if left <= 10 * rounding * n:
            break
    _, upper, lower = best
    return np.hstack([part @ _split(_symmetric(part.T @ a @ part), rounding) for part in (upper, lower)])


def _symmetric(a: np.ndarray) -> np.ndarray:
    return (a + a.T) / 2


def polar(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix by dynamically weighted Halley iterations on QR factors."""
    n = len(a)
    x = a / np.linalg.norm(a)
    least = 1e-17
    for _ in range(12):
        square = least * least
        d = np.cbrt(4 * (1 - square) / (square * square))
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        factor = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(n)]))[0]
        after = _symmetric(q / r * x + (p - q / r) / np.sqrt(r) * factor[:n] @ factor[n:].T)
        moved = np.linalg.norm(after - x)
        x = after
        least = min(least * (p + q * square) / (1 + r * square), 1 - 1e-16)
        if moved < 1e-15 * n:
            break
    return x
