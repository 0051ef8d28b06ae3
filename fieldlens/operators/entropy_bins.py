"""Cut measures into the value ranges that best separate a yes-or-no label.

Starting from one range per measure, each range is cut where the labels of its parts are purest,
as long as the gain pays for describing the cut (minimum description length). Only counts per
distinct value take part, with running totals from the lowest value on. All ranges of all
measures are cut in the same few jobs, one step of the recursion after another.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.numeric_text import normalized_zero
from fieldlens.operators.ranks import running_counts
from fieldlens.operators.util import quoted
from fieldlens.session import checkpoint_root

# Cuts whose entropies differ by no more are equally good.
SAME_ENTROPY = 1e-12


def _entropy(n: Column, hits: Column) -> Column:
    def part(count: Column) -> Column:
        share = count / n
        return F.when(count > 0, -share * F.log2(share)).otherwise(0.0)

    return part(hits) + part(n - hits)


def _labels(n: Column, hits: Column) -> Column:
    """How many different labels there are."""
    return (hits > 0).cast("int") + (hits < n).cast("int")


def _best_cuts(values: DataFrame) -> DataFrame:
    """The cut of each range that pays, as the running totals ``cut, cut_hits`` up to it."""
    n, hits = F.col("size"), F.col("size_hits")
    low, low_hits = F.col("upto") - F.col("begin"), F.col("upto_hits") - F.col("begin_hits")
    high, high_hits = n - low, hits - low_hits
    parts = (low * _entropy(low, low_hits) + high * _entropy(high, high_hits)) / n
    candidates = values.where(low < n).withColumn("entropy", parts)
    least = candidates.groupBy("column_name", "begin").agg(F.min("entropy").alias("least"))
    best = candidates.join(least, ["column_name", "begin"]).where(F.col("entropy") <= F.col("least") + SAME_ENTROPY)
    kept = ["upto", "upto_hits", "begin_hits", "size", "size_hits", "entropy"]
    lowest = best.groupBy("column_name", "begin").agg(F.min(F.struct(*kept)).alias("at")).select("column_name", "begin", "at.*")
    k, whole = _labels(n, hits), _entropy(n, hits)
    price = (
        F.log2(n - 1)
        + F.log2(F.pow(F.lit(3.0), k) - 2)
        - k * whole
        + _labels(low, low_hits) * _entropy(low, low_hits)
        + _labels(high, high_hits) * _entropy(high, high_hits)
    )
    pays = whole - F.col("entropy") > price / n
    return lowest.where(pays).select("column_name", "begin", F.col("upto").alias("cut"), F.col("upto_hits").alias("cut_hits"))


def entropy_bins(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """One row per measure and range: ``column_name, bin, from_value, to_value, rows, hits``.

    ``columns`` are doubles and ``label`` is boolean; ``hits`` are the rows where it is true.
    Ranges are numbered from 1 at the lowest values. Rows without a label, and values that are
    null or NaN, count nowhere; a measure without any values has no row.
    """
    checkpoint_root(df.sparkSession)
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), normalized_zero(F.col(quoted(c))).alias("value")) for c in columns))
    tall = df.where(F.col(quoted(label)).isNotNull()).select(F.col(quoted(label)).alias("label"), F.inline(cells))
    tall = tall.where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = tall.groupBy("column_name", "value").agg(F.count("*").alias("n"), F.count_if("label").alias("hits")).checkpoint()
    counted = running_counts(counts, ["column_name"], "value", "n", small_keys=True)
    counted = counted.select("column_name", "value", "hits", (F.col("_below") + F.col("n")).alias("upto"), F.col("_n").alias("size"))
    counted = running_counts(counted, ["column_name"], "value", "hits", small_keys=True)
    # Each value knows its range: the totals below it, and its own.
    none = F.lit(0).cast("long")
    total = (F.col("_below") + F.col("hits")).alias("upto_hits")
    ranges = ["begin", "begin_hits", "size", "size_hits"]
    values = counted.select(
        "column_name", "value", "upto", total, none.alias("begin"), none.alias("begin_hits"), "size", F.col("_n").alias("size_hits")
    ).checkpoint()
    finished = []
    while True:
        cuts = _best_cuts(values).checkpoint()
        if cuts.isEmpty():
            finished.append(values)
            break
        parted = values.join(cuts, ["column_name", "begin"], "left")
        finished.append(parted.where("cut is null").select(values.columns))
        below = F.col("upto") <= F.col("cut")
        moved = {
            "begin": F.when(below, F.col("begin")).otherwise(F.col("cut")),
            "begin_hits": F.when(below, F.col("begin_hits")).otherwise(F.col("cut_hits")),
            "size": F.when(below, F.col("cut") - F.col("begin")).otherwise(F.col("begin") + F.col("size") - F.col("cut")),
            "size_hits": F.when(below, F.col("cut_hits") - F.col("begin_hits")).otherwise(
                F.col("begin_hits") + F.col("size_hits") - F.col("cut_hits")
            ),
        }
        values = parted.where("cut is not null").withColumns(moved).select(values.columns).checkpoint()
    bins = reduce(DataFrame.union, finished).groupBy("column_name", *ranges).agg(F.min("value").alias("from_value"), F.max("value").alias("to_value"))
    # One row per range, of which there are few.
    in_order = F.row_number().over(Window.partitionBy("column_name").orderBy("begin"))
    return bins.select(
        "column_name", in_order.alias("bin"), "from_value", "to_value", F.col("size").alias("rows"), F.col("size_hits").alias("hits")
    )
