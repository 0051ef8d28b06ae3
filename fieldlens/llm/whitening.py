"""Embedding whitening: vectors projected on components without correlation, each of variance 1.

The centred vectors become the rows of a distributed block matrix. Its transpose times itself
is the scatter matrix, as wide as a vector is long, and its eigenvectors are found locally. One
more block multiplication projects all rows.
"""

from __future__ import annotations

from math import ceil

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.tables import numbered, stored

# Entries are rounded down to whole steps of 1/1024 and shifted, so that sums are exact.
STEPS, SHIFT = 1024, 100_000
# Rows of a block, and blocks whose products one task adds up.
BLOCK_ROWS, TASK_BLOCKS = 1024, 32
# Components with less than this share of the largest variance are rounding errors.
NO_VARIANCE = 1e-12


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    return vector.isNotNull() & finite


def _block_matrix(rows: DataFrame, n: int, width: int) -> BlockMatrix:
    """The arrays ``row`` at their ``position`` as blocks of all columns."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("position", array_to_vector("row").alias("row")), "row")
    return IndexedRowMatrix(vectors, n, width).toBlockMatrix(BLOCK_ROWS, width)


def scatter(matrix: BlockMatrix, n: int) -> np.ndarray:
    """The matrix's transpose times itself.

    All blocks meet in a single block of the result. So the rows are split among tasks, as many
    as their number needs, whose sums are then added. Only the method below PySpark's own
    ``multiply`` takes that number.
    """
    splits = max(1, ceil(n / (BLOCK_ROWS * TASK_BLOCKS)))
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(
    vectors: DataFrame, *, vec_id: str = "vec_id", vector: str = "embedding", components: int = 8
) -> DataFrame:
    """One row per vector: ``vec_id, n, deviation, whitened, explained, identity_error``.

    ``whitened`` has the vector's places on the ``components`` with the largest variances, and
    ``explained`` the share of each in the total variance. ``deviation`` is the exact squared
    distance from the mean, times ``n * n`` for ``n`` vectors, in steps. ``identity_error``
    tells how far the covariance of ``whitened`` is from the identity.

    Vectors that are null or have null or non-finite entries are left out. Shorter vectors
    count as 0 where they have no entry. Repeated rows count as often as they occur. Components
    without variance, as in equal vectors, have null places and are not part of the error; where
    nothing varies, ``explained`` is null. Vectors without entries have no components. Without
    usable vectors there are no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = vectors.select(vectors[vec_id].alias("vec_id"), vectors[vector].cast("array<double>").alias("vector")).where(_usable(F.col("vector")))
    steps = F.transform("vector", lambda c: F.floor(c * STEPS) + SHIFT)
    rows = numbered(usable.select("vec_id", steps.alias("x")), "vec_id", "x")
    width = rows.agg(F.max(F.size("x"))).first()[0]
    padded = F.concat("x", F.array_repeat(F.lit(SHIFT).cast("long"), F.lit(width or 0) - F.size("x")))
    rows = stored(rows.select("vec_id", "position", padded.alias("x")), "vectors")

    sums = rows.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("total"))
    totals = [r["total"] for r in sums.orderBy("at").collect()]
    n = rows.count()
    whole = F.lit(n).cast("long")

    def distance(x: Column) -> Column:
        apart = F.zip_with(x, F.array(*map(F.lit, totals)).cast("array<bigint>"), lambda a, s: whole * a - s)
        return F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda done, d: (done + d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast("decimal(38,0)"))

    known = rows.select("vec_id", "position", whole.alias("n"), distance(F.col("x")).alias("deviation"))
    if not totals:
        nothing = F.array().cast("array<double>")
        return known.select("vec_id", "n", F.lit(0).cast("decimal(38,0)").alias("deviation"), nothing.alias("whitened"), nothing.alias("explained"), F.lit(0.0).alias("identity_error"))

    # n * x - sum is exact; only the division rounds.
    centred = rows.select("position", F.zip_with("x", F.array(*map(F.lit, totals)).cast("array<bigint>"), lambda a, s: (whole * a - s) / whole).alias("row"))
    matrix = _block_matrix(centred, n, width)
    variances, directions = np.linalg.eigh(scatter(matrix, n) / n)
    order = np.argsort(-variances)[:components]
    varies = variances[order] > NO_VARIANCE * max(variances.max(), 0)
    total = float(np.clip(variances, 0, None).sum())
    projection = np.where(varies, directions[:, order] / np.sqrt(np.where(varies, variances[order], 1)), 0)
    weights = DenseMatrix(*projection.shape, projection.ravel(order="F").tolist())
    projected = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), weights)], 1), width, len(order)))

    identity = scatter(projected, n) / n - np.eye(len(order))
    error = float(np.abs(identity[np.ix_(varies, varies)]).max(initial=0))
    places = projected.toIndexedRowMatrix().rows.map(lambda row: (row.index, row.vector.toArray().tolist()))
    places = stored(spark.createDataFrame(places, "position long, whitened array<double>"), "whitened")
    shares = [float(max(v, 0) / total) if total > 0 else None for v in variances[order]]
    kept = F.transform("whitened", lambda v, i: F.when(F.get(F.lit(varies.tolist()), i), v))
    return known.join(places, "position").select(
        "vec_id", "n", "deviation", kept.alias("whitened"), F.array(*(F.lit(s).cast("double") for s in shares)).alias("explained"), F.lit(error).alias("identity_error")
    )
