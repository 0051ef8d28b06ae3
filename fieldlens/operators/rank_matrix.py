"""Rank correlations of all pairs of columns at once.

Each column is ranked once, from its value counts. Rows then carry ranks in place of values, and
every task adds up the products of all pairs of ranks in one small matrix. So the work per row
grows with the pairs, but what is shuffled or held depends on the columns alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.numeric_text import normalized_zero, zero_filled
from fieldlens.operators.ranks import running_counts
from fieldlens.session import checkpoint_root


def rank_correlations(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Spearman's correlation of every pair of the double ``columns``, as a square matrix.

    Null and NaN count as 0.0, and ties share their mean rank. Where a column is constant, or
    there are fewer than two rows, the matrix has NaN.
    """
    m = len(columns)
    rows = df.select(*(normalized_zero(zero_filled(F.col(f"`{c}`"))).alias(f"x{i}") for i, c in enumerate(columns)))
    tall = rows.select(F.inline(F.array(*(F.struct(F.lit(i).alias("c"), F.col(f"x{i}").alias("value")) for i in range(m)))))
    checkpoint_root(df.sparkSession)
    counts = tall.groupBy("c", "value").agg(F.count("*").alias("count")).checkpoint()
    counted = running_counts(counts, ["c"], "value", "count", small_keys=True)
    rank = F.col("_below") + (F.col("count") + 1) / 2 - (F.col("_n") + 1) / 2
    ranks = counted.select("c", "value", rank.alias("rank")).checkpoint()
    for i in range(m):
        of_column = ranks.where(F.col("c") == i).select(F.col("value").alias(f"v{i}"), F.col("rank").alias(f"r{i}"))
        rows = rows.join(of_column, F.col(f"x{i}") == F.col(f"v{i}")).drop(f"x{i}", f"v{i}")

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((m, m))
        for batch in batches:
            block = np.stack([np.asarray(column) for column in batch.columns])
            total += block @ block.T
        yield pa.RecordBatch.from_arrays([pa.array(range(m * m)), pa.array(total.ravel())], ["at", "total"])

    ordered = rows.select(*(f"r{i}" for i in range(m)))
    sums = ordered.mapInArrow(products, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    matrix = np.zeros(m * m)
    for row in sums.collect():
        matrix[row["at"]] = row["total"]
    matrix = matrix.reshape(m, m)
    spread = np.sqrt(np.diag(matrix))
    spread[spread == 0] = np.nan
    return matrix / np.outer(spread, spread)
