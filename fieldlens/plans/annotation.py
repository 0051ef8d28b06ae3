"""Jobs that attach profiles to column metadata and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldlens.operators.annotate import append_profile_columns as with_profile_columns
from fieldlens.operators.annotate import attach_profile as attach
from fieldlens.operators.annotate import read_profile as read_annotations
from fieldlens.operators.indexing import index_labels
from fieldlens.operators.profile import profile
from fieldlens.plans.column_stats import observations, prepare_observations
from fieldlens.plans.weather import JOB_COLUMNS, TARGET, read_table
from fieldlens.session import new_work_dir


def attach_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report unchanged, afternoon humidity annotated with its profile
    against the rain-tomorrow index."""
    obs = observations(spark, tables_dir)
    stats = profile(index_labels(obs, ["RainTomorrow"]), ["Humidity3pm"], TARGET)
    return attach(obs, stats)


def read_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles read back from the prepared columns' metadata after a
    Parquet round trip."""
    prepared = prepare_observations(observations(spark, tables_dir))
    annotated = attach(prepared, profile(prepared, JOB_COLUMNS, TARGET, exact=True))
    path = new_work_dir(spark, "annotated_reports")
    annotated.write.parquet(path)
    table, _ = read_annotations(spark.read.parquet(path))
    return table


def append_profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station with the profile of its elevation against latitude on
    each row."""
    stations = read_table(spark, tables_dir, "stations").select("station_id", "elevation_m", "latitude")
    stats = profile(stations, ["elevation_m"], "latitude")
    return with_profile_columns(stations.drop("latitude"), stats)
