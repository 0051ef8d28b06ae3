"""Preparation and cast-quality jobs over the report table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fieldlens.operators import prepare
from fieldlens.plans.weather import CAST_MEASURES, JOB_MEASURES, RAIN_LABELS, TEXT_MEASURES, read_table
from fieldlens.session import new_work_dir


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six columns the profiling job needs, unchanged, in order."""
    obs = read_table(spark, tables_dir, "observations")
    return prepare.select_columns(obs, JOB_MEASURES + RAIN_LABELS)


def cast_to_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report id, arrival time and the fifteen measures as double."""
    obs = read_table(spark, tables_dir, "observations").select("obs_id", "received_at", *CAST_MEASURES)
    return prepare.cast_to_double(obs, CAST_MEASURES)


def fill_null_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperatures and rainfall with null and NaN replaced by 0.0."""
    cols = ("MinTemp", "MaxTemp", "Temp9am", "Temp3pm", "Rainfall")
    obs = read_table(spark, tables_dir, "observations").select("obs_id", "received_at", *cols)
    return prepare.fill_null_zero(prepare.cast_to_double(obs, ["Rainfall"]), cols)


def cast_failures(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Text measure cells that are neither numbers nor missing markers.

    They are written to a folder of this run's own below ``quarantine_dir``, by default below
    the checkpoint folder, and returned as written."""
    obs = read_table(spark, tables_dir, "observations")
    failed = prepare.cast_failures(obs, TEXT_MEASURES, ["obs_id", "received_at"])
    target = f"{quarantine_dir}/run-{uuid.uuid4().hex}" if quarantine_dir else new_work_dir(spark, "cast_failures")
    failed.write.parquet(target)
    return spark.read.schema(failed.schema).parquet(target)


def cast_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text measure: null, missing-marker, failed and parsed cells."""
    obs = read_table(spark, tables_dir, "observations")
    return prepare.cast_summary(obs, TEXT_MEASURES)
