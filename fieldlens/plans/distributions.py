"""How measures are distributed: by the rain that follows, and over the years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators.change_points import change_points
from fieldlens.operators.entropy_bins import entropy_bins
from fieldlens.plans.refresh import utc_date
from fieldlens.plans.reports import first_deliveries, measures_as_double, rain_label
from fieldlens.plans.weather import MEASURES, read_table


def _reports(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    reports = first_deliveries(read_table(spark, tables_dir, "observations"), [column, *MEASURES])
    return reports.withColumns(measures_as_double(reports, MEASURES))


def supervised_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per measure and value range: its reports, and how many were followed by rain.

    The ranges are those that tell rain from no rain best, so they can replace a measure in
    simple models and in reports."""
    reports = _reports(spark, tables_dir, "RainTomorrow").withColumn("rained", rain_label(F.col("RainTomorrow")))
    return entropy_bins(reports, MEASURES, "rained").withColumnsRenamed({"rows": "reports", "hits": "rained"})


def distribution_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per measure and month: how far the year from it on differs from the year before,
    and whether the measure changed for good then, as after a sensor swap."""
    reports = _reports(spark, tables_dir, "obs_ts").withColumn("day", utc_date(F.col("obs_ts")))
    return change_points(reports, MEASURES, "day")
