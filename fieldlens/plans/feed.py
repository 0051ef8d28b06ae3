"""Jobs over a folder of raw CSV feed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators.indexing import index_labels
from fieldlens.operators.prepare import cast_to_double, drop_columns, select_columns
from fieldlens.plans.column_stats import profile_and_annotate
from fieldlens.plans.refresh import utc_date
from fieldlens.plans.reports import finite, first_deliveries, measures_as_double
from fieldlens.plans.weather import JOB_MEASURES, MEASURES, RAIN_LABELS
from fieldlens.sources.feed_csv import read_feed_text, type_feed


def ingest_feed(spark: SparkSession, feed_dir: str, table_dir: str) -> DataFrame:
    """Load every feed file below ``feed_dir`` into the typed report table
    at ``table_dir`` (declared schema, no inference pass); returns the
    table as stored."""
    type_feed(read_feed_text(spark, feed_dir)).write.mode("append").parquet(table_dir)
    return spark.read.parquet(table_dir)


def prepare_and_profile_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The whole profiling job from raw CSV: read the files with their
    header, prepare, index both rain labels, profile and annotate the six
    prepared columns; returns the profile table."""
    raw = read_feed_text(spark, feed_dir)
    kept = cast_to_double(select_columns(raw, JOB_MEASURES + RAIN_LABELS), JOB_MEASURES)
    prepared = drop_columns(index_labels(kept, RAIN_LABELS), RAIN_LABELS)
    _, table = profile_and_annotate(prepared)
    return table


def check_feed(feed: DataFrame, observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Compare each feed row with the delivered reports of the same station code and UTC day.

    ``feed`` is the typed feed table. The result tells, per feed row, how many reports match and
    how many of its known cells are ``confirmed`` by an equal value in one of them,
    ``contradicted`` by other values only, or ``unchecked``, as no report has a value.

    Reports are first combined to the distinct values of each station's day. A measure has few of
    them, as it has a range and a resolution, however often a station reports.

    A feed seldom covers the whole history, so the ids of reports with a copy on one of its
    stations' days are found first, from three narrow columns. Only these reports are combined.
    """
    codes = stations.select("station_id", "station_code")
    feed_days = feed.select("station_code", "obs_date").distinct().join(codes, "station_code")
    copies = observations.select("obs_id", "station_id", utc_date(F.col("obs_ts")).alias("obs_date"))
    in_feed = copies.join(feed_days, ["station_id", "obs_date"], "left_semi").select("obs_id").distinct()
    reports = (
        first_deliveries(observations, ["station_id", "obs_ts", *MEASURES])
        .join(in_feed.withColumn("in_feed", F.lit(True)), "obs_id", "left")
        .where("in_feed or obs_id is null")  # a missing id equals none in a join
    )
    values = measures_as_double(reports, MEASURES)
    coded = reports.join(codes, "station_id")
    days = coded.groupBy(F.col("station_code").alias("code"), utc_date(F.col("obs_ts")).alias("day")).agg(
        F.count("*").alias("matching_reports"), *(F.collect_set(finite(x)).alias(f"{c}_reported") for c, x in values.items())
    )
    rows = feed.join(days, (feed["station_code"] == days["code"]) & (feed["obs_date"] == days["day"]), "left")

    def cells(test) -> Column:
        found = (F.when(finite(feed[c]).isNotNull() & test(feed[c], F.coalesce(f"{c}_reported", F.array().cast("array<double>"))), 1).otherwise(0) for c in MEASURES)
        return sum(found, F.lit(0)).cast("long")

    return rows.select(
        feed["obs_id"],
        F.coalesce("matching_reports", F.lit(0)).cast("long").alias("matching_reports"),
        cells(lambda value, reported: F.array_contains(reported, value)).alias("confirmed"),
        cells(lambda value, reported: (F.size(reported) > 0) & ~F.array_contains(reported, value)).alias("contradicted"),
        cells(lambda value, reported: F.size(reported) == 0).alias("unchecked"),
    )
