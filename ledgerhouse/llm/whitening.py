"""Whitened embeddings: projections on the principal components, each with variance one.

Tasks add up sums first and then products of centred vectors, so that only a
matrix as wide as a vector reaches Spark's driver.  There the leading
eigenpairs are found by Householder tridiagonalisation, bisection on Sturm
counts and inverse iteration.  The components travel back as a broadcast of
a few vectors, and every row is projected where it lies.

Entries are fitted on a grid of 1/1024, as whole numbers: sums are exact, and a row gives the same
result wherever it is computed.
"""

import decimal
from collections import namedtuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhouse.sources.scratch import stored
from ledgerhouse.sources.tables import read_table

COMPONENTS = 8
GRID, OFFSET = 1024, 100_000
#: Directions with a smaller share of the variance are rounding errors.
LEAST_SHARE = 1e-11

#: Rows fitted, exact sums per dimension, eigenvalues (falling), unit components as rows, and the variance in all directions.
Fit = namedtuple("Fit", ["n", "sums", "values", "components", "total"])


# ---------------------------------------------------------------- eigenpairs of a symmetric matrix


def tridiagonal(matrix):
    """(diagonal, off-diagonal, reflections) of a similar tridiagonal matrix, by Householder reflections."""
    a, reflections = np.array(matrix, np.float64), []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            rest = a[k:, k:]
            v = np.r_[0.0, v]
            p = rest @ v
            w = p - (v @ p) * v
            rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        reflections.append(v[-(len(a) - k - 1) :])
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def values_below(diagonal, off, bounds):
    """How many eigenvalues are less than each bound: the negative pivots of the shifted matrix."""
    least = np.finfo(float).tiny / np.finfo(float).eps
    squares = np.r_[0.0, off * off]
    pivot, count = np.ones(len(bounds)), np.zeros(len(bounds), int)
    for d, s in zip(diagonal, squares):
        pivot = d - bounds - s / pivot
        pivot[np.abs(pivot) < least] = -least
        count += pivot < 0
    return count


def leading_values(diagonal, off, count):
    """The largest eigenvalues, falling, by bisection."""
    reach = np.abs(np.r_[0.0, off]) + np.abs(np.r_[off, 0.0])
    rank = len(diagonal) - 1 - np.arange(count)
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, np.nextafter((diagonal + reach).max(), np.inf))
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = values_below(diagonal, off, middle) > rank
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solved(diagonal, off, right, least):
    """x with T x = right for a tridiagonal T, by elimination with row exchanges; pivots are raised to ``least``."""
    n = len(diagonal)
    main, upper, second = diagonal.tolist(), [*off.tolist(), 0.0], [0.0] * n
    x = right.tolist()
    for i in range(n - 1):
        below, after, beyond = float(off[i]), main[i + 1], upper[i + 1]
        if abs(below) > abs(main[i]):
            main[i], below = below, main[i]
            upper[i], after = after, upper[i]
            second[i], beyond = beyond, 0.0
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(main[i]) < least:
            main[i] = least
        factor = below / main[i]
        main[i + 1], upper[i + 1] = after - factor * upper[i], beyond - factor * second[i]
        x[i + 1] -= factor * x[i]
    if abs(main[-1]) < least:
        main[-1] = least
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - (upper[i] * x[i + 1] if i + 1 < n else 0.0) - (second[i] * x[i + 2] if i + 2 < n else 0.0)) / main[i]
    return np.array(x)


def leading_pairs(matrix, count):
    """(values, unit vectors as rows) of the largest eigenvalues of a symmetric matrix.

    Vectors of neighbouring eigenvalues are made orthogonal after every step, as they are not by themselves.
    """
    diagonal, off, reflections = tridiagonal(matrix)
    count = min(count, len(diagonal))
    values, vectors = leading_values(diagonal, off, count), []
    scale = max(np.abs(diagonal).max(), np.abs(off).max(initial=0))
    draw = np.random.default_rng(5)
    for i, value in enumerate(values):
        cluster = [v for v, other in zip(vectors, values) if abs(other - value) <= 1e-3 * scale]
        x = draw.standard_normal(len(diagonal))
        for _ in range(5):
            x = solved(diagonal - value, off, x / np.linalg.norm(x), np.finfo(float).eps * scale)
            for _ in range(2):
                for v in cluster:
                    x -= (v @ x) * v
        vectors.append(x / np.linalg.norm(x))
    found = np.array(vectors)
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        found[:, k + 1 :] -= 2 * np.outer(found[:, k + 1 :] @ v, v)
    return values, found


# ---------------------------------------------------------------- fitting


def on_grid(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): vectors as whole numbers; those that are NULL or hold NULL or non-finite entries are left out."""
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return vectors.where(sound).select("vec_id", F.transform(vector, lambda c: F.floor(c * GRID) + OFFSET).alias("x"))


def _matrix(batch):
    column = batch.column("x")
    return column.flatten().to_numpy().reshape(len(column), -1)


def _centred(x, fit):
    """x minus the mean; rounded once, so equal vectors give exact zeros."""
    return (fit.n * x - fit.sums) / fit.n


def _products(fit):
    def run(batches):
        total = np.zeros((len(fit.sums), len(fit.sums)))
        for batch in batches:
            y = _centred(_matrix(batch), fit)
            total += y.T @ y
        yield pa.record_batch({"i": pa.array(range(len(total)), pa.int32()), "row": pa.array(list(total), pa.list_(pa.float64()))})

    return run


def fitted(grid: DataFrame, count: int = COMPONENTS) -> Fit:
    """The leading principal components of vectors on the grid, or None if no two of them differ.

    Vectors must have one length.  What reaches the driver is a sum per dimension and the covariance matrix.
    """
    sums = grid.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s"), F.count("*").alias("n")).orderBy("pos").collect()
    if not sums:
        return None
    start = Fit(sums[0].n, np.array([r.s for r in sums], np.int64), None, None, None)
    parts = grid.select("x").mapInArrow(_products(start), "i int, row array<double>")
    cells = parts.select("i", F.posexplode("row").alias("j", "v")).groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()
    matrix = np.zeros((len(sums), len(sums)))
    matrix[cells["i"].to_numpy(), cells["j"].to_numpy()] = cells["v"].to_numpy() / start.n
    total = np.trace(matrix)
    if not total:
        return None
    values, components = leading_pairs(matrix, count)
    real = values > LEAST_SHARE * total
    return start._replace(values=values[real], components=components[real], total=total)


def _deviations(x, fit):
    """Sum of (n x - sum)^2 of each row, exact at any size."""
    most = float(fit.n) * np.abs(x).max(initial=0) + float(np.abs(fit.sums).max())
    if most * most * len(fit.sums) < 2**62:
        y = fit.n * x - fit.sums
        return pa.array((y * y).sum(axis=1), pa.int64()).cast(pa.decimal128(38, 0))
    if most < 2**62:
        y = fit.n * x - fit.sums
        if float(np.abs(y).max()) ** 2 * len(fit.sums) < 2**62:
            return pa.array((y * y).sum(axis=1), pa.int64()).cast(pa.decimal128(38, 0))
    y = fit.n * x.astype(object) - fit.sums.astype(object)
    return pa.array([decimal.Decimal(int(v)) for v in (y * y).sum(axis=1)], pa.decimal128(38, 0))


def _projected(shared):
    def run(batches):
        fit = shared.value
        turned = (fit.components / np.sqrt(fit.values)[:, None]).T
        for batch in batches:
            x = _matrix(batch)
            scores = list(_centred(x, fit) @ turned)
            yield pa.record_batch({"vec_id": batch.column("vec_id"), "deviation": _deviations(x, fit), "scores": pa.array(scores, pa.list_(pa.float64()))})

    return run


_RESULT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def whitened_vectors(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """One row per vector and principal component, numbered from 1 by falling variance.

    ``whitened`` is the centred vector's projection with variance one, ``explained`` the component's share of all
    variance, ``deviation`` the vector's squared distance from the mean times n squared, exact.
    ``identity_error`` is measured on the projections written: the largest entry by which their covariance differs from the identity.

    Needs ``vec_id`` and an ``embedding`` array; other columns are ignored.  Vectors that are NULL, empty, or hold
    NULL or non-finite entries give no rows, and neither do those of another length than most.  Repeated
    rows count each time.  There are fewer components where the vectors span fewer directions, and no rows if all are equal.
    """
    spark = vectors.sparkSession
    grid = on_grid(vectors).where("size(x) > 0")
    lengths = grid.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    grid = grid.where(F.size("x") == (lengths[0].size if lengths else 0))
    fit = fitted(grid, count)
    if fit is None:
        return spark.createDataFrame([], _RESULT)
    # A few vectors and a sum per dimension.
    shared = spark.sparkContext.broadcast(fit)
    rows = stored(grid.mapInArrow(_projected(shared), "vec_id long, deviation decimal(38,0), scores array<double>"))
    pairs = [(i, j) for i in range(len(fit.values)) for j in range(i + 1)]
    covariance = rows.agg(*[F.covar_pop(F.col("scores")[i], F.col("scores")[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(covariance, pairs))
    explained = F.array(*[F.lit(float(v / fit.total)) for v in fit.values])
    each = rows.select("vec_id", "deviation", F.posexplode("scores").alias("at", "whitened"))
    return each.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight whitened components of the whole ``embeddings`` table; ``deviation`` is NULL where it passes 64 bits."""
    rows = whitened_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS long)"))
