"""Whitens embeddings by the leading components of their covariance.

Vectors are put on a grid of 1/256, and each distinct one counts once. Sums and
centred products are taken by Spark; what reaches the driver is one matrix of
dimensions by dimensions. Its leading eigenvectors are found in three steps: a
Householder reduction to tridiagonal form, bisection by Sturm counts for the
eigenvalues, and inverse iteration for the vectors, with those of close
eigenvalues kept orthogonal. The components then go to all tasks, which project
their rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.llm.components import shared_folder

GRID = 256
COMPONENTS = 4
#: Components with less than this share of the whole variance are noise of the arithmetic.
LEAST_SHARE = 1e-12
#: Whole numbers up to here are summed and squared in 64 bits, larger ones in Python's own.
SMALL = 1 << 31


def on_grid(vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and those as rows of whole numbers.

    Null vectors and those with a null or non-finite entry aren't usable.
    Shorter ones are filled up with zeros; entries beyond 64 bits take the limit.
    """
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes nan
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    usable = vectors.is_valid().to_numpy(zero_copy_only=False).copy()
    usable[rows[~np.isfinite(flat)]] = False
    kept = usable[rows]
    table = np.zeros((len(lengths), dimensions), np.int64)
    limit = float(2**63 - 1024)
    with np.errstate(over="ignore"):
        table[rows[kept], columns[kept]] = np.clip(np.floor(GRID * flat[kept]), -limit, limit).astype(np.int64)
    return usable, table[usable]


def _whole(x: np.ndarray) -> np.ndarray:
    """`x` in a type whose sums don't overflow."""
    return x if not x.size or max(int(x.max()), -int(x.min())) < SMALL else x.astype(object)


def _packed(dimensions: int) -> Callable[[pa.Array], pa.Array]:
    def pack(vectors: pa.Array) -> pa.Array:
        usable, grid = on_grid(vectors, dimensions)
        each = iter(grid)
        return pa.array([next(each).tobytes() if ok else None for ok in usable], pa.binary())

    return pack


def _unpacked(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["x"].to_pylist()), np.int64).reshape(batch.num_rows, -1)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, total = 0, 0
    for batch in batches:
        if batch.num_rows:
            n, total = n + batch.num_rows, total + _whole(_unpacked(batch)).sum(0).astype(object)
    if n:
        yield pa.RecordBatch.from_pydict({"place": range(len(total)), "n": [n] * len(total), "sum": [str(x) for x in total]})


def _products(mean: np.ndarray, basis: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                centred = _unpacked(batch) - mean
                centred = centred if basis is None else centred @ basis
                total = centred.T @ centred + (0 if total is None else total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"place": range(len(total)), "products": list(total)})

    return multiply


def _add_up(parts: pa.Table) -> pa.Table:
    total = np.sum(np.stack(parts["products"].to_numpy()), axis=0)
    return pa.table({"place": parts["place"][:1], "products": [total]})


def covariance(distinct: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the vectors, or of their projections, divided by `n`.

    They are centred before they are multiplied. Each partition gives a matrix,
    whose rows are added up apart from each other.
    """
    shape = "place long, products array<double>"
    added = distinct.mapInArrow(_products(mean, basis), shape).groupBy("place").applyInArrow(_add_up, shape)
    return np.array([r.products for r in added.orderBy("place").collect()]) / n  # dimensions x dimensions


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections that lead there."""
    a, mirrors = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        mirrors.append(v)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = p - (v @ p) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        column = a[k + 1 :, k]
        column -= 2 * (v @ column) * v
        a[k, k + 1 :] = column
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues are below each of `values`, by the signs of a Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    q = diagonal[0] - values
    count = (q < 0).astype(int)
    for d, e in zip(diagonal[1:], beside, strict=True):
        q = d - values - e * e / np.where(q == 0, tiny, q)
        count += q < 0
    return count


def leading_values(diagonal: np.ndarray, beside: np.ndarray, most: int) -> np.ndarray:
    """The `most` largest eigenvalues in falling order, by bisection."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    ranks = len(diagonal) - 1 - np.arange(min(most, len(diagonal)))
    low, high = np.full(len(ranks), (diagonal - reach).min()), np.full(len(ranks), (diagonal + reach).max())
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        below = count_below(diagonal, beside, middle) > ranks
        low, high = np.where(below, low, middle), np.where(below, middle, high)


def _solve(diagonal: np.ndarray, beside: np.ndarray, value: float, right: np.ndarray, tiny: float) -> np.ndarray:
    """x with (T - value) x = right, by elimination with row exchanges."""
    n = len(diagonal)
    d, up, far, x = (diagonal - value).tolist(), [*beside.tolist(), 0.0], [0.0] * n, right.tolist()
    for i in range(n - 1):
        low = float(beside[i])
        if abs(low) > abs(d[i]):
            d[i], low = low, d[i]
            up[i], d[i + 1] = d[i + 1], up[i]
            far[i], up[i + 1] = up[i + 1], 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
        factor = low / (d[i] or tiny)
        d[i + 1] -= factor * up[i]
        up[i + 1] -= factor * far[i]
        x[i + 1] -= factor * x[i]
    for i in range(n - 1, -1, -1):
        known = (up[i] * x[i + 1] if i + 1 < n else 0.0) + (far[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = (x[i] - known) / (d[i] if abs(d[i]) > tiny else tiny)
    return np.array(x)


def leading_components(matrix: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues of a symmetric matrix and their unit eigenvectors, as columns.

    Those that are zero but for rounding are left out. Of equal eigenvalues,
    any orthogonal vectors of their space are given.
    """
    scale = np.abs(matrix).max() if matrix.size else 0.0
    if not scale:
        return np.empty(0), np.empty((len(matrix), 0))
    diagonal, beside, mirrors = tridiagonal(matrix / scale)
    values = leading_values(diagonal, beside, most)
    values = values[values > LEAST_SHARE * np.trace(matrix / scale)]
    draw, vectors = np.random.default_rng(0), []
    for k, value in enumerate(values):
        close = [v for v, other in zip(vectors, values, strict=False) if other - value < 1e-3 * values[0]]
        x = draw.standard_normal(len(diagonal))
        for _ in range(6):
            x = _solve(diagonal, beside, value, x / np.linalg.norm(x), np.finfo(float).eps * 1e-3)
            x /= np.abs(x).max()
            for _ in range(2):
                for v in close:
                    x -= (v @ x) * v
        vectors.append(x / np.linalg.norm(x))
    found = np.array(vectors).T
    for k in range(len(mirrors) - 1, -1, -1):
        found[k + 1 :] -= 2 * np.outer(mirrors[k], mirrors[k] @ found[k + 1 :])
    return values * scale, found


@dataclass(frozen=True)
class Whitening:
    """What a fit has learnt; its size depends on the dimensions only."""

    n: int
    sums: list[int]
    #: Columns are the components, each divided by the root of its variance.
    basis: np.ndarray
    explained: list[float]
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def fit_whitening(vectors: DataFrame, most: int = COMPONENTS) -> Whitening | None:
    """Learns from the distinct vectors in the only column of `vectors`.

    None where no vector is usable.
    """
    spark, column = vectors.sparkSession, F.col(f"`{vectors.columns[0]}`")
    dimensions = vectors.agg(F.max(F.size(column))).first()[0] or 0
    if dimensions <= 0:
        return None
    place = f"{shared_folder(spark)}/vectors-{uuid.uuid4().hex}"
    vectors.select(F.arrow_udf(_packed(dimensions), "binary")(column).alias("x")).filter("x is not null").distinct().write.parquet(place)
    distinct = spark.read.parquet(place)
    sums = distinct.mapInArrow(_sums, "place long, n long, sum string").groupBy("place").agg(F.sum("n").alias("n"), F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum"))
    rows = sums.orderBy("place").collect()  # one for each dimension
    if not rows:
        return None
    n, totals = rows[0].n, [int(r.sum) for r in rows]
    mean = np.array([s / n for s in totals])
    spread = covariance(distinct, n, mean)
    values, components = leading_components(spread, most)
    basis = components / np.sqrt(values)
    error = np.abs(covariance(distinct, n, mean, basis) - np.eye(len(values))).max() if len(values) else 0.0
    return Whitening(n, totals, basis, (values / np.trace(spread)).tolist(), float(error))


def whitened(vector: Column, fit: Whitening) -> Column:
    """deviation and whitened (one number for each component) of a vector; null where it isn't usable.

    deviation is the exact sum of (n x - sum)^2 over the dimensions, null
    beyond 64 bits.
    """
    def project(vectors: pa.Array) -> pa.Array:
        usable, grid = on_grid(vectors, len(fit.sums))
        values = (grid - fit.mean) @ fit.basis
        far = grid.astype(object) * fit.n - np.array(fit.sums, object) if fit.n >= SMALL or _whole(grid).dtype == object else grid * fit.n - np.array(fit.sums)
        reach = max(int(far.max()), -int(far.min())) if far.size else 0
        squares = ((far if reach * reach * far.shape[1] < 1 << 63 else far.astype(object)) ** 2).sum(1)
        each = iter(zip(squares.tolist(), values.tolist(), strict=True))
        out = [dict(zip(("deviation", "whitened"), next(each), strict=True)) if ok else None for ok in usable]
        for x in out:
            if x and x["deviation"] >= 1 << 63:
                x["deviation"] = None
        return pa.array(out, pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))]))

    return F.arrow_udf(project, "deviation long, whitened array<double>")(vector)


def run_whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable embedding along the four leading components, whitened."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    fit = fit_whitening(rows.select("embedding")) or Whitening(0, [], np.empty((0, 0)), [], 0.0)
    placed = rows.withColumn("x", whitened(F.col("embedding"), fit)) if fit.n else rows.limit(0).withColumn("x", F.lit(None).cast("struct<deviation: long, whitened: array<double>>"))
    each = placed.filter("x is not null").select("vec_id", "x.deviation", F.posexplode("x.whitened").alias("place", "whitened"))
    explained = F.array(*[F.lit(x) for x in fit.explained]).cast("array<double>")
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
