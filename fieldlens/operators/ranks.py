"""Running counts over sorted values, without one huge window partition.

Average ranks (for Spearman) and exact quantiles both need, for every
distinct value of a series, how many rows hold a smaller value.  A window
ordered by value over a whole series puts the series in one task.  Here
the distinct values are first cut into value ranges ("buckets") whose
edges come from an approximate quantile sketch of the distinct values, so
every bucket holds about the same number of distinct values:

1. edges per series: ``percentile_approx`` over the distinct values;
2. each value's bucket is the number of edges below it, a monotone
   function of the value, so equal values always share a bucket;
3. a window partitioned by ``(series, bucket)`` gives the running count
   within the bucket and the bucket's total in one pass;
4. a small window over bucket totals gives each bucket's offset.

The edges only affect load balance, never the result.  Input is a table
with one row per ``(keys..., value)`` and a row count, so heavy ties were
already absorbed by map-side aggregation.  When a size check shows every
series is small enough for one task, a single window pass replaces the
value ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.operators.util import join_on, quoted

# Number of value ranges each series is cut into.
DEFAULT_BUCKETS = 64
# A series with at most this many distinct values is ranked by one window
# partition (one task sorts it); larger series are cut into value ranges.
SINGLE_TASK_ROWS = 1_000_000


def running_counts(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    buckets: int = DEFAULT_BUCKETS,
    small_keys: bool = False,
) -> DataFrame:
    """Add ``_below`` (rows with a smaller value in the same series) and
    ``_n`` (rows in the series) to a ``(keys..., value, weight)`` table.

    ``small_keys`` says the number of distinct ``keys`` is a small constant
    (for example one series per profiled column), which lets the edge
    table be broadcast without a runtime size check.
    """
    keys = list(keys)
    kcols = [F.col(quoted(k)) for k in keys]
    # Size check: the largest series decides whether one task per series
    # is safe.  This reads only the (already aggregated) value counts.
    largest = df.groupBy(*kcols).agg(F.count(F.lit(1)).alias("_rows")).agg(F.max("_rows")).first()[0] or 0
    if largest <= SINGLE_TASK_ROWS:
        series = Window.partitionBy(*kcols)
        return df.select(
            "*",
            F.coalesce(
                F.sum(F.col(weight)).over(series.orderBy(F.col(value)).rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).alias("_below"),
            F.sum(F.col(weight)).over(series).alias("_n"),
        )
    fractions = [i / buckets for i in range(1, buckets)]
    edges = df.groupBy(*kcols).agg(
        F.percentile_approx(F.col(value), fractions, buckets * 8).alias("_edges")
    )
    if small_keys:
        edges = F.broadcast(edges)
    bucketed = join_on(df, edges, keys).withColumn(
        "_bucket", F.size(F.filter(F.col("_edges"), lambda e: e < F.col(value)))
    ).drop("_edges")

    in_bucket = Window.partitionBy(*kcols, F.col("_bucket"))
    running = in_bucket.orderBy(F.col(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.select(
        "*",
        F.coalesce(F.sum(F.col(weight)).over(running), F.lit(0)).alias("_run"),
        F.sum(F.col(weight)).over(in_bucket).alias("_bucket_total"),
    )

    totals = ranked.groupBy(*kcols, F.col("_bucket")).agg(F.first("_bucket_total").alias("_bucket_total"))
    earlier = Window.partitionBy(*kcols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *kcols,
        "_bucket",
        F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_bucket_total").over(Window.partitionBy(*kcols)).alias("_n"),
    )
    if small_keys:
        offsets = F.broadcast(offsets)
    out = join_on(ranked, offsets, keys + ["_bucket"])
    return out.withColumn("_below", F.col("_offset") + F.col("_run")).drop(
        "_run", "_bucket_total", "_offset", "_bucket"
    )
