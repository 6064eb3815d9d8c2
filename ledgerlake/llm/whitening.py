"""Whitening of embeddings by shifted CholeskyQR.

Whitened vectors have uncorrelated components of variance one.  The textbook way, eigenvectors of the covariance
matrix, squares the ratio of the largest to the smallest deviation and so loses half of the digits.  Here the
centred rows A are made orthogonal instead: each pass sums the Gram matrix of the rows over all tasks, factors it
as R'R (with a small shift on the diagonal as long as it may be singular) and solves the rows against R.  The factors
of all passes multiply to the R of A = QR, and the singular values and right singular vectors of that small matrix
are the deviations and the components.

Entries are first rounded down to 64ths and kept as whole numbers, so sums, the centre and each vector's distance
from it are exact.  Components are fitted on distinct vectors: a vector that is stored a million times counts once.

Rows: a vector that is null, empty, or holds null, NaN or infinite entries is left out, and so is one of another
length than most (the longer ones, if two lengths are as frequent).  ``deviation`` is null where it exceeds 64 bits.  Directions in which the vectors don't differ have
no component.  An empty table, or one without two different vectors, gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import fresh_dir

STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 16

#: Another pass is made until the Gram matrix is this close to the identity.
ORTHOGONAL = 1e-12
MOST_PASSES = 8

#: Components with a smaller part of the largest deviation are rounding errors.
LEAST_DEVIATION = 1e-10


def whole_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """``vectors`` with ``x``, the entries as whole 64ths plus a million, without the rows that have none."""
    c = F.col(vector)
    usable = (F.size(c) > 0) & F.forall(c, lambda e: F.coalesce(F.abs(e.cast("double")) < float("inf"), F.lit(False)))
    x = F.transform(c, lambda e: F.floor(e.cast("double") * STEPS).cast("long") + OFFSET)
    rows = vectors.where(c.isNotNull()).where(usable).withColumn("x", x)
    usual = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("x") == (usual["size"] if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Centre:
    """Number of distinct vectors and their sums; n * x - sums is exact, in Python's numbers where 64 bits don't hold it."""

    n: int
    sums: list[int]

    def numerators(self, x: np.ndarray) -> np.ndarray:
        if self.n * int(np.abs(x).max()) + max(map(abs, self.sums)) < 1 << 62:
            return x * self.n - np.array(self.sums, dtype=np.int64)
        return x.astype(object) * self.n - np.array(self.sums, dtype=object)

    def rows(self, x: np.ndarray) -> np.ndarray:
        return self.numerators(x).astype(np.float64) / self.n

    def squares(self, x: np.ndarray) -> pa.Array:
        """Sum of the squared numerators of each row; null where 64 bits don't hold it."""
        d = self.numerators(x)
        if int(np.abs(d).max()) ** 2 * d.shape[1] < 1 << 63:
            return pa.array((d * d).sum(axis=1), pa.int64())
        totals = (d.astype(object) ** 2).sum(axis=1)
        return pa.array([v if v < 1 << 63 else None for v in totals.tolist()], pa.int64())


def find_centre(rows: DataFrame) -> Centre:
    """Count and sums of ``x``; each task sends one row a dimension."""
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column("x"))
                yield pa.record_batch({"i": pa.array(np.arange(x.shape[1]), pa.int32()), "n": pa.array(np.full(x.shape[1], len(x))), "s": pa.array(x.sum(axis=0))})

    found = rows.select("x").mapInArrow(part, "i int, n long, s long").groupBy("i").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).orderBy("i").collect()
    return Centre(found[0].n if found else 0, [r.s for r in found])


def gram(rows: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of a'a over the blocks ``a`` that ``of`` makes of ``x``; each task sends one matrix and Spark adds them up."""
    i, j = np.triu_indices(size)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                a = of(_matrix(batch.column("x")))
                total += a.T @ a
        yield pa.record_batch({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "v": pa.array(total[i, j])})

    out = np.zeros((size, size))
    for r in rows.select("x").mapInArrow(part, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect():
        out[r.i, r.j] = out[r.j, r.i] = r.v
    return out


def triangular_factor(rows: DataFrame, centre: Centre, live: np.ndarray, first: np.ndarray) -> np.ndarray:
    """R of the centred rows' QR decomposition; ``first`` is their Gram matrix, ``live`` the dimensions that vary."""
    size, factors, g = len(live), [], first
    unit = np.finfo(float).eps / 2

    def solved(x: np.ndarray) -> np.ndarray:
        a = centre.rows(x)[:, live].T
        for r in factors:
            a = np.linalg.solve(r.T, a)
        return a.T

    for _ in range(MOST_PASSES):
        shift = 11 * (centre.n * size + size * (size + 1)) * unit * np.linalg.norm(g, 2)
        try:
            if not factors:
                raise np.linalg.LinAlgError("the first pass is always shifted")
            factors.append(np.linalg.cholesky(g).T)
        except np.linalg.LinAlgError:
            factors.append(np.linalg.cholesky(g + shift * np.eye(size)).T)
        g = gram(rows, size, solved)
        if np.abs(g - np.eye(size)).max() < ORTHOGONAL:
            break
    return np.linalg.multi_dot(factors[::-1]) if len(factors) > 1 else factors[0]


@dataclass
class Whitening:
    """Centre, components (one a column) with their variances, largest first, and the variance of all dimensions."""

    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    trace: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centre.rows(x) @ self.components / np.sqrt(self.variances)


def fit_whitening(rows: DataFrame, most: int = COMPONENTS) -> Whitening:
    """Up to ``most`` components of the distinct vectors ``x`` in ``rows``."""
    centre = find_centre(rows)
    size = len(centre.sums)
    none = Whitening(centre, np.zeros((size, 0)), np.zeros(0), 0.0)
    if centre.n < 2:
        return none
    first = gram(rows, size, centre.rows)
    live = np.flatnonzero(np.diag(first))
    _, deviations, turned = np.linalg.svd(triangular_factor(rows, centre, live, first[np.ix_(live, live)]))
    kept = int((deviations > LEAST_DEVIATION * deviations[0]).sum())
    components = np.zeros((size, min(most, kept)))
    components[live] = turned[:components.shape[1]].T
    variances = deviations ** 2 / centre.n
    return Whitening(centre, components, variances[:components.shape[1]], float(variances.sum()))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of all usable embeddings, one row for each vector and component."""
    rows = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
    path = fresh_dir(spark, "distinct-vectors")
    rows.select("x").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    model = fit_whitening(distinct)
    count = len(model.variances)
    error = float(np.abs(gram(distinct, count, model.apply) / model.centre.n - np.eye(count)).max()) if count else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and count:
                x, times = _matrix(batch.column("x")), len(batch)
                owner = pa.array(np.repeat(np.arange(times), count))
                yield pa.record_batch({
                    "vec_id": batch.column("vec_id").take(owner),
                    "component": pa.array(np.tile(np.arange(1, count + 1), times), pa.int32()),
                    "n": pa.array(np.full(times * count, model.centre.n)),
                    "deviation": model.centre.squares(x).take(owner),
                    "whitened": pa.array(model.apply(x).ravel()),
                    "explained": pa.array(np.tile(model.variances / model.trace, times)),
                    "identity_error": pa.array(np.full(times * count, error))})

    return rows.select("vec_id", "x").mapInArrow(
        project, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
