"""Daily deliveries checked against the value ranges that were known when they arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.functions.numeric_text import trimmed
from fieldlens.operators.history import import_profiles, profiles_as_of
from fieldlens.plans.refresh import utc_date
from fieldlens.plans.reports import measures_as_double
from fieldlens.plans.weather import MEASURES, read_table


def check_deliveries(observations: DataFrame, history: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Count, per delivery and measure, the cells outside the range of the profile then valid.

    A delivery is all rows received on one UTC day. One row per day and measure that had a
    usable profile before: ``delivered_on, column_name, profile_id, cells, below_min,
    above_max``. Null and NaN are no cells; infinite values are. A missing, null or NaN limit
    limits nothing, and no older profile takes its place.

    The ranges for a day fit into one row, so the reports are read once and meet a table that
    has as many rows as there are days.
    """
    names = {m.lower(): m for m in measures}
    stored, _ = import_profiles(history, keys=("profile_id", "column_name", "computed_at"))
    stored = stored.withColumn("column_key", F.lower(trimmed(F.col("column_name")))).where(F.col("column_key").isin(*names))
    reports = observations.select(utc_date(F.col("received_at")).alias("delivered_on"), *measures)
    reports = reports.withColumns(measures_as_double(reports, measures))
    days = observations.select(utc_date(F.col("received_at")).alias("day")).distinct()
    valid = profiles_as_of(days, stored.select("column_key", "computed_at", "profile_id", "min", "max"))
    ranges = valid.groupBy(F.col("day").alias("delivered_on")).agg(F.map_from_entries(F.collect_list(F.struct("column_key", F.struct("profile_id", "min", "max")))).alias("ranges"))

    cells = F.array(*(F.struct(F.lit(m).alias("column_name"), F.col(m).alias("x"), F.try_element_at("ranges", F.lit(m.lower())).alias("range")) for m in measures))
    tall = reports.join(ranges, "delivered_on").select("delivered_on", F.inline(cells)).where("range is not null")
    x, low, high = F.col("x"), F.col("range.min"), F.col("range.max")
    present = x.isNotNull() & ~F.isnan(x)
    return tall.groupBy("delivered_on", "column_name", "range.profile_id").agg(
        F.count_if(present).alias("cells"),
        F.count_if(present & ~F.isnan(low) & (x < low)).alias("below_min"),
        F.count_if(present & ~F.isnan(high) & (x > high)).alias("above_max"),
    )


def check_deliveries_against_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily delivery of reports against the profiles stored before it: many cells out of
    range point to a broken sensor or a changed unit."""
    history = read_table(spark, tables_dir, "profile_history").where("dataset = 'observations'")
    return check_deliveries(read_table(spark, tables_dir, "observations"), history)
