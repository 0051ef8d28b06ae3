"""Stations and wind directions as numbers: how often rain follows them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators.util import quoted
from fieldlens.plans.forecast import WIND_DIRECTIONS
from fieldlens.plans.reports import first_deliveries, rain_label
from fieldlens.plans.weather import read_table

FOLDS = 5
# How many reports of average outcome each value starts with, so that rare values stay near the mean.
PRIOR_ROWS = 20


def encode_out_of_fold(df: DataFrame, columns: Sequence[str], target: str, fold: str) -> DataFrame:
    """Add ``<column>_code`` for each column: the mean target of rows with the same value.

    A row's own fold (0 to ``FOLDS`` - 1) never counts, so no target leaks into its own code.
    Rows without a target count nowhere. Values are taken as written, and null is one of them.
    A code is null where no other fold has a target.

    Each value has one small row of counts by fold, which is all that is joined back.
    """

    def by_fold(what: str) -> list[Column]:
        present = F.col(target).isNotNull()
        value = F.col(target) if what == "sum" else F.lit(1.0)
        return [F.coalesce(F.sum(F.when(present & (F.col(fold) == f), value)), F.lit(0.0)) for f in range(FOLDS)]

    def counts() -> list[Column]:
        return [F.array(*by_fold("sum")).alias("_sums"), F.array(*by_fold("count")).alias("_counts")]

    def others(counted: Column) -> Column:
        total = F.aggregate(counted, F.lit(0.0), lambda a, b: a + b)
        return total - F.get(counted, F.col(fold))

    whole = df.agg(*counts()).first()
    mean = others(F.lit(whole["_sums"])) / F.nullif(others(F.lit(whole["_counts"])), F.lit(0.0))
    out = df.withColumn("_mean", mean)
    for c in columns:
        values = df.groupBy(F.col(quoted(c)).alias("_value")).agg(*counts())
        code = (others(F.col("_sums")) + PRIOR_ROWS * F.col("_mean")) / (others(F.col("_counts")) + PRIOR_ROWS)
        out = out.join(values, F.col(quoted(c)).eqNullSafe(F.col("_value")), "left").withColumn(f"{c}_code", code).drop("_value", "_sums", "_counts")
    return out.drop("_mean")


def target_encoding_out_of_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per report with codes for its station and wind directions, as inputs for models."""
    columns = ["station_id", *WIND_DIRECTIONS]
    reports = first_deliveries(read_table(spark, tables_dir, "observations"), [*columns, "RainTomorrow"])
    reports = reports.withColumns({"fold": F.pmod("obs_id", F.lit(FOLDS)).cast("int"), "rained": rain_label(F.col("RainTomorrow")).cast("double")})
    return encode_out_of_fold(reports, columns, "rained", "fold").select("obs_id", "fold", *(f"{c}_code" for c in columns))
