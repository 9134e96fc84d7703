"""Whitening of embeddings with Golub-Kahan-Lanczos bidiagonalisation.

The centred distinct vectors are the rows of a matrix X that stays distributed.
Each step multiplies it by a vector, Xv, and its transpose by the result, X'u,
which is one pass over the rows. The steps build orthonormal vectors in which X
has only two diagonals; the singular values and vectors of that small matrix give
the components and their deviations.

Left vectors u are as long as the table. Each is X times a short vector w, so w
stands for it, and u is never stored: products with left vectors follow from w
and X'u. Both sides are orthogonalised fully, twice, in every step.

There are as many steps as a vector has entries, or fewer if the rows span less.
So components with equal deviations are all found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import embeddings, stored

COMPONENTS = 16
# Vectors are whitened on a grid, so that equal ones and their sums are exact.
SCALE = 64
OFFSET = 1_000_000
SEED = 5
# What lies this far below the largest deviation is rounding.
ROUNDING = 1e-11


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, x) of the vectors that are not null or empty and hold finite numbers only; x is on the grid."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return vectors.filter(F.coalesce(finite, F.lit(False)) & (F.size(vector) > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform(vector, lambda c: F.floor(c * SCALE).cast("long") + OFFSET).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(rows: DataFrame, terms: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all rows of ``x``; ``terms`` gives the sum of some rows, an array of fixed length.

    Every task adds up its own rows, and the tasks' sums are added on the cluster.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(_matrix(batch["x"])) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total), dtype=np.int32), "value": total})

    found = rows.select("x").mapInArrow(run, f"place int, value {kind}").groupBy("place").agg(F.sum("value")).orderBy("place").collect()
    return np.array([value for _, value in found])


def bidiagonalise(rows: DataFrame, total: float, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values, falling, and right singular vectors, as columns, of the matrix with the given rows ``x``.

    ``total`` is the sum of all squared entries.
    """
    rng = np.random.default_rng(SEED)
    right, left, seen = (np.zeros((length, 0)) for _ in range(3))
    diagonal, above = [], []
    v, beta, found = _unit(rng.standard_normal(length)), 0.0, 0.0
    while True:
        w = v - beta * left[:, -1] if beta else v
        image = summed(rows, lambda x, w=w: x.T @ (x @ w))
        for _ in range(2):
            overlap = left.T @ image
            w, image = w - left @ overlap, image - seen @ overlap
        alpha = np.sqrt(max(w @ image, 0.0))
        if alpha <= ROUNDING * np.sqrt(total):
            alpha, w, image = 0.0, np.zeros(length), np.zeros(length)
        else:
            w, image = w / alpha, image / alpha
        right, left, seen = (np.column_stack([kept, new]) for kept, new in ((right, v), (left, w), (seen, image)))
        rest = _without(image - alpha * v, right)
        beta = np.linalg.norm(rest)
        found += alpha**2 + beta**2
        diagonal.append(alpha)
        if right.shape[1] == length:
            break
        if beta <= ROUNDING * np.sqrt(total):
            if found >= total * (1 - ROUNDING):
                break
            # The rows seen from here are exhausted, so go on in a new direction.
            beta, rest = 0.0, _without(rng.standard_normal(length), right)
        above.append(beta)
        v = _unit(rest)
    _, values, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above, 1))
    return values, right @ turned.T


def _unit(v: np.ndarray) -> np.ndarray:
    return v / np.linalg.norm(v)


def _without(v: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """What is left of a vector outside the space of orthonormal columns."""
    for _ in range(2):
        v = v - basis @ (basis.T @ v)
    return v


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The strongest components of every usable vector of ``vectors`` (vec_id, embedding), scaled to deviation 1.

    Each entry c becomes x = floor(64 * c) + 1000000. Mean and covariance are
    those of the distinct x, n in number, so copies have no weight; rows repeated
    in ``vectors`` are repeated in the result. Columns: vec_id, component (from 1,
    by falling variance; its sign is arbitrary but the same for all rows), n,
    deviation (squared distance from the mean, times n squared, exact; null beyond
    64 bits), whitened, explained (share of all variance), and identity_error
    (largest entry of the whitened vectors' covariance minus the identity).

    Vectors that are null, empty or hold null or non-finite entries have no rows.
    Components without variance are left out, so equal vectors alone give an empty
    result. All vectors have one length. Other columns are ignored.
    """
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    spark = vectors.sparkSession
    grid = stored(grid_vectors(vectors), "grid_vectors")
    distinct = stored(grid.select("x").distinct(), "distinct_vectors")
    n = distinct.count()
    if n < 2:
        return spark.createDataFrame([], schema)
    sums = summed(distinct, lambda x: x.sum(axis=0), "long")
    centred = stored(distinct.mapInArrow(lambda batches: (_row(x=(n * _matrix(b["x"]) - sums) / n) for b in batches),
                                         "x array<double>"), "centred_vectors")
    total = float(summed(centred, lambda x: (x * x).sum(axis=0)).sum())
    values, axes = bidiagonalise(centred, total, len(sums))
    used = min(components, int((values > ROUNDING * values[0]).sum()))
    to_white = axes[:, :used] / values[:used] * np.sqrt(n)
    covariance = summed(centred, lambda x: ((x @ to_white).T @ (x @ to_white)).reshape(-1)) / n
    error = float(np.abs(covariance.reshape(used, used) - np.eye(used)).max())
    explained = values[:used] ** 2 / total

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = n * _matrix(batch["x"]) - sums
            fits = (offsets.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            rows = pa.array(np.repeat(np.arange(batch.num_rows), used))
            size = len(rows)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(rows), "component": np.tile(np.arange(1, used + 1, dtype=np.int32), batch.num_rows),
                "n": np.full(size, n), "deviation": pa.array((offsets**2).sum(axis=1), mask=~fits).take(rows),
                "whitened": (offsets / n @ to_white).reshape(-1), "explained": np.tile(explained, batch.num_rows),
                "identity_error": np.full(size, error)})

    return grid.mapInArrow(project, schema)


def _row(x: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"x": pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.reshape(-1))})


def whitening_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all embeddings on their 16 strongest components."""
    return whiten(embeddings(spark, folder))
