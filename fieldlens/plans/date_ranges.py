"""Profiles of any range of dates from stored daily summaries.

A day's summary holds what adds up over days: the number of values, their mean and squared
deviations, the extremes, and mergeable sketches for quantiles and distinct values. New reports
change only the summaries of their own dates, and no range needs the reports again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.functions.numeric_text import normalized_zero
from fieldlens.operators.profile import QUANTILE_POINTS
from fieldlens.plans.refresh import utc_date
from fieldlens.plans.reports import measures_as_double
from fieldlens.plans.weather import MEASURES, read_table
from fieldlens.session import new_work_dir

# Keeps the rank of a quantile within a thousandth of the number of values.
QUANTILE_SKETCH_SIZE = 8192


def summarise_days(observations: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per UTC date of ``obs_ts`` and measure, also where it has no value that day."""
    rows = observations.select(utc_date(F.col("obs_ts")).alias("day"), *measures)
    rows = rows.withColumns(measures_as_double(rows, measures))
    tall = rows.select("day", F.inline(F.array(*(F.struct(F.lit(m).alias("column_name"), normalized_zero(m).alias("x")) for m in measures))))
    x = F.col("x")
    return tall.groupBy("day", "column_name").agg(
        F.count(x).alias("n"),
        F.count_if(F.isnan(x)).alias("n_nan"),
        F.max(x).alias("max"),
        F.min(x).alias("min"),
        F.avg(x).alias("mean"),
        (F.var_pop(x) * F.count(x)).alias("squares"),
        F.max(F.when(~F.isnan(x), x)).alias("max_number"),
        # The sketch skips NaN, which is above all numbers, so it takes the place of infinity.
        F.kll_sketch_agg_double(F.nanvl(x, F.lit(float("inf"))), QUANTILE_SKETCH_SIZE).alias("quantiles"),
        F.hll_sketch_agg(F.when(x.isNotNull(), F.xxhash64(x))).alias("distinct"),
    )


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """One summary for all rows with the same ``keys``.

    The moments of the merged rows are gathered per key, as squared deviations need the common
    mean first. So keys should join days to months, or months to years, rather than all at once."""
    moments = F.struct("n", "mean", "squares")
    merged = summaries.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("n_nan").alias("n_nan"),
        F.max("max").alias("max"),
        F.max("max_number").alias("max_number"),
        F.min("min").alias("min"),
        F.collect_list(F.when(F.col("n") > 0, moments)).alias("parts"),
        F.kll_merge_agg_double("quantiles", QUANTILE_SKETCH_SIZE).alias("quantiles"),
        F.hll_union_agg("distinct").alias("distinct"),
    )

    def total(value) -> Column:
        return F.aggregate("parts", F.lit(0.0), lambda done, part: done + value(part))

    merged = merged.withColumn("mean", F.when(F.col("n") > 0, total(lambda p: p["n"] * p["mean"]) / F.col("n")))
    squares = total(lambda p: p["squares"] + p["n"] * (p["mean"] - F.col("mean")) * (p["mean"] - F.col("mean")))
    return merged.withColumn("squares", F.when(F.col("n") > 0, squares)).drop("parts")


def profile_from_summary() -> list[Column]:
    """The statistics of a merged summary, from ``max`` to ``distinct``."""
    n, numbers = F.col("n"), F.col("n") - F.col("n_nan")
    finite = (F.col("n_nan") == 0) & (F.abs("max") != float("inf")) & (F.abs("min") != float("inf"))
    quantiles = []
    for name, per_ten_thousand in QUANTILE_POINTS:
        found = F.kll_sketch_get_quantile_double("quantiles", F.lit(per_ten_thousand / 10_000))
        is_nan = (F.ceil(n * per_ten_thousand / 10_000) > numbers) | ((found == float("inf")) & (F.col("max_number") != float("inf")))
        quantiles.append(F.when(n == 0, None).when(is_nan, float("nan")).otherwise(found).alias(name))
    std = F.when(n < 2, None).when(~finite, float("nan")).when(F.col("max") == F.col("min"), 0.0).otherwise(F.sqrt(F.col("squares") / (n - 1)))
    distinct = F.when(n == 0, 0.0).otherwise(F.hll_sketch_estimate("distinct").cast("double"))
    return [F.col("max"), F.col("min"), F.col("mean"), std.alias("std"), *quantiles, distinct.alias("distinct")]


def profile_of_date_range(spark: SparkSession, tables_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Profiles of the twelve months up to each month that has reports.

    The daily summaries are written to ``summary_dir``, or below the checkpoint folder, and all
    ranges are answered from there."""
    path = summary_dir or new_work_dir(spark, "daily-summaries")
    summarise_days(read_table(spark, tables_dir, "observations")).write.parquet(path)
    days = spark.read.parquet(path)
    months = merge_summaries(days.withColumn("month", F.trunc("day", "month")), "month", "column_name")
    last_months = days.select(F.trunc("day", "month").alias("last_month")).distinct()
    ends = F.transform(F.sequence(F.lit(0), F.lit(11)), lambda i: F.add_months("month", i))
    in_ranges = months.withColumn("last_month", F.explode(ends)).join(last_months, "last_month")
    ranges = merge_summaries(in_ranges, "last_month", "column_name")
    return ranges.select(F.add_months("last_month", -11).alias("range_start"), F.last_day("last_month").alias("range_end"), "column_name", *profile_from_summary())
