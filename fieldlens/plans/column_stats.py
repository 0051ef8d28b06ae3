"""Profiling jobs over the report table.

Every job reads all rows of ``observations`` (repeated rows included) and
converts measures with the measurement-text rule.  The rain-tomorrow
label is indexed on the same rows unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.operators.annotate import attach_profile, read_profile
from fieldlens.operators.indexing import index_labels
from fieldlens.operators.prepare import cast_to_double, drop_columns, select_columns
from fieldlens.operators.profile import profile
from fieldlens.plans.weather import (
    JOB_COLUMNS,
    JOB_MEASURES,
    MEASURES,
    MIXED_TYPE_COLUMNS,
    RAIN_INDEXES,
    RAIN_LABELS,
    TARGET,
    read_table,
)


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "observations")


def indexed_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports with both rain labels indexed over the whole table."""
    return index_labels(observations(spark, tables_dir), RAIN_LABELS)


def _mixed_stats(spark: SparkSession, tables_dir: str, statistics, exact: bool = False) -> DataFrame:
    return profile(observations(spark, tables_dir), MIXED_TYPE_COLUMNS, None, exact=exact, statistics=statistics)


def stat_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest value of each mixed-type measure (NaN above all numbers)."""
    return _mixed_stats(spark, tables_dir, ["max"])


def stat_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest value of each mixed-type measure."""
    return _mixed_stats(spark, tables_dir, ["min"])


def stat_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arithmetic mean of each mixed-type measure."""
    return _mixed_stats(spark, tables_dir, ["mean"])


def stat_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of each mixed-type measure."""
    return _mixed_stats(spark, tables_dir, ["std"])


def stat_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ distinct count (rsd 0.05) of each mixed-type measure."""
    return _mixed_stats(spark, tables_dir, ["distinct"])


def stat_distinct_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct count of each mixed-type measure."""
    return _mixed_stats(spark, tables_dir, ["distinct"], exact=True)


_QUANTILES = ["quantile_10", "median", "quantile_90", "quantile_99"]


def stat_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched 0.1, 0.5, 0.9 and 0.99 quantiles of each mixed-type measure."""
    return _mixed_stats(spark, tables_dir, _QUANTILES)


def stat_quantiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact, never interpolated quantiles of each mixed-type measure."""
    return _mixed_stats(spark, tables_dir, _QUANTILES, exact=True)


def _mixed_corr(spark: SparkSession, tables_dir: str, statistic: str, spearman_nulls: str = "zero") -> DataFrame:
    df = index_labels(observations(spark, tables_dir), ["RainTomorrow"])
    return profile(df, MIXED_TYPE_COLUMNS, TARGET, statistics=[statistic], spearman_nulls=spearman_nulls)


def corr_pearson(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson's r of each mixed-type measure with the rain-tomorrow index."""
    return _mixed_corr(spark, tables_dir, "cor_pearson")


def corr_spearman(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman's rho with the rain-tomorrow index, null and NaN as 0.0."""
    return _mixed_corr(spark, tables_dir, "cor_spearman")


def corr_spearman_drop_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman's rho over rows where both sides are present."""
    return _mixed_corr(spark, tables_dir, "cor_spearman", spearman_nulls="drop")


def profile_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-mode profile of all 17 measures and both rain indexes."""
    return profile(indexed_observations(spark, tables_dir), MEASURES + RAIN_INDEXES, TARGET)


def profile_all_columns_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profile of all 17 measures and both rain indexes."""
    return profile(indexed_observations(spark, tables_dir), MEASURES + RAIN_INDEXES, TARGET, exact=True)


def profile_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of afternoon humidity against the rain-tomorrow index."""
    df = index_labels(observations(spark, tables_dir), ["RainTomorrow"])
    return profile(df, ["Humidity3pm"], TARGET)


def feature_ranking_by_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures ranked by absolute Spearman correlation with rain tomorrow.

    Rank 1 is the strongest; null or NaN correlations rank last; ties go to
    the name that sorts first.  The ranking window covers one row per
    measure, so it is tiny whatever the table size.
    """
    df = index_labels(observations(spark, tables_dir), ["RainTomorrow"])
    corr = profile(df, MEASURES, TARGET, exact=True, statistics=["cor_spearman", "cor_pearson"])
    strength = F.when(F.isnan("cor_spearman"), F.lit(None)).otherwise(F.abs("cor_spearman"))
    order = Window.orderBy(strength.desc_nulls_last(), F.col("column_name"))
    return corr.select(
        "column_name", "cor_spearman", "cor_pearson", F.row_number().over(order).cast("int").alias("rank")
    )


def prepare_observations(df: DataFrame) -> DataFrame:
    """The profiling job's preparation: six columns, measures as double,
    both rain labels indexed on these rows, label columns dropped."""
    kept = select_columns(df, JOB_MEASURES + RAIN_LABELS)
    typed = cast_to_double(kept, JOB_MEASURES)
    return drop_columns(index_labels(typed, RAIN_LABELS), RAIN_LABELS)


def profile_and_annotate(prepared: DataFrame, exact: bool = False) -> tuple[DataFrame, DataFrame]:
    """Profile the prepared columns against the target and attach each
    profile to its column.  Returns (annotated table, profile table read
    back from the annotations)."""
    profiles = profile(prepared, JOB_COLUMNS, TARGET, exact=exact)
    annotated = attach_profile(prepared, profiles)
    table, _ = read_profile(annotated)
    return annotated, table


def prepare_and_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole job: prepare reports, index both rain labels, profile the
    six prepared columns against the rain-tomorrow index, annotate them."""
    prepared = prepare_observations(observations(spark, tables_dir))
    _, table = profile_and_annotate(prepared)
    return table


def drop_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six prepared columns, rain labels replaced by their indexes."""
    return prepare_observations(observations(spark, tables_dir))


def profile_numeric_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prepared columns against next-day rainfall, a numeric target."""
    df = observations(spark, tables_dir)
    prepared = cast_to_double(
        index_labels(select_columns(df, JOB_MEASURES + RAIN_LABELS + ("RISK_MM",)), RAIN_LABELS),
        JOB_MEASURES + ("RISK_MM",),
    )
    return profile(prepared, JOB_COLUMNS, "RISK_MM")


def profile_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four main measures profiled per station.

    The target is indexed once over the whole table.  A station holding a
    large share of the rows is absorbed by map-side aggregation: every
    statistic comes from aggregates keyed by station, never from one task
    holding the station's rows.
    """
    df = index_labels(observations(spark, tables_dir), ["RainTomorrow"]).where(F.col("station_id").isNotNull())
    return profile(df, JOB_MEASURES, TARGET, group_by=["station_id"])


def profile_per_station_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`profile_per_station`, with exact distinct counts and quantiles."""
    df = index_labels(observations(spark, tables_dir), ["RainTomorrow"]).where(F.col("station_id").isNotNull())
    return profile(df, JOB_MEASURES, TARGET, group_by=["station_id"], exact=True)


def utc_month(ts: Column) -> Column:
    """First day of the timestamp's UTC month, whatever the session time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")), "month")


def profile_per_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four main measures per station region and UTC calendar month."""
    obs = index_labels(observations(spark, tables_dir), ["RainTomorrow"])
    stations = read_table(spark, tables_dir, "stations").select("station_id", "region")
    # One row per station: small next to the reports; adaptive execution
    # broadcasts it when its measured size allows.
    joined = obs.join(stations, "station_id").withColumn("month", utc_month(F.col("obs_ts")))
    return profile(joined, JOB_MEASURES, TARGET, group_by=["region", "month"])


def profile_with_station_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude, longitude and elevation of each report's station against
    the rain-tomorrow index; reports without a known station count as null."""
    obs = index_labels(observations(spark, tables_dir), ["RainTomorrow"])
    stations = read_table(spark, tables_dir, "stations").select("station_id", "latitude", "longitude", "elevation_m")
    joined = obs.join(stations, "station_id", "left")
    return profile(joined, ["latitude", "longitude", "elevation_m"], TARGET)
