"""Profile history jobs: JSON export and import, appending a run, the
latest stored profile per column and drift against it."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.operators.history import compacted_history, drift, export_profiles, import_profiles, latest_profiles
from fieldlens.operators.profile import STATISTICS, profile
from fieldlens.plans.column_stats import (
    indexed_observations,
    observations,
    prepare_observations,
    profile_and_annotate,
)
from fieldlens.plans.weather import JOB_COLUMNS, MEASURES, RAIN_INDEXES, TARGET, read_table
from fieldlens.session import new_work_dir


def _exact_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile(indexed_observations(spark, tables_dir), MEASURES + RAIN_INDEXES, TARGET, exact=True)


def profile_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact profile of every column as one JSON text per column."""
    return export_profiles(_exact_profile(spark, tables_dir))


def profile_json_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored profile JSON parsed back into profile rows; unusable rows are
    written to a quarantine table below the checkpoint folder."""
    good, bad = import_profiles(read_table(spark, tables_dir, "profile_history"))
    bad.write.mode("errorifexists").parquet(new_work_dir(spark, "profile_json_quarantine"))
    return good


def profile_json_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact profiles exported to JSON and imported again, unchanged."""
    exported = export_profiles(_exact_profile(spark, tables_dir))
    good, _ = import_profiles(exported, keys=("column_name",))
    return good


def latest_profile_per_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest usable stored profile per dataset, column and target."""
    return latest_profiles(read_table(spark, tables_dir, "profile_history"))


def profile_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh exact profile of the prepared columns against each column's
    latest stored profile (dataset observations, rain-tomorrow target)."""
    current = profile(prepare_observations(observations(spark, tables_dir)), JOB_COLUMNS, TARGET, exact=True)
    stored = latest_profiles(read_table(spark, tables_dir, "profile_history")).where(
        (F.col("dataset") == "observations") & (F.col("target_col") == TARGET)
    )
    return drift(current, stored)


HISTORY_COLUMNS = (
    "profile_id", "run_id", "request_id", "computed_at", "dataset", "column_name", "target_col", "profile_json"
)


def new_history_rows(history: DataFrame, profiles: DataFrame, dataset: str, target: str) -> DataFrame:
    """History rows for one run: fresh profile ids, one new run id.

    The id bases come from one aggregate over the history (a single row);
    the run's rows are one per profiled column, so numbering them with a
    window is tiny.
    """
    (base,) = history.agg(
        F.coalesce(F.max("profile_id"), F.lit(0)).alias("pid"), F.coalesce(F.max("run_id"), F.lit(0)).alias("rid")
    ).collect()
    position = F.row_number().over(Window.orderBy("column_name"))
    return export_profiles(profiles).select(
        (F.lit(base["pid"]) + position).cast("bigint").alias("profile_id"),
        F.lit(base["rid"] + 1).cast("bigint").alias("run_id"),
        F.lit(None).cast("bigint").alias("request_id"),
        F.current_timestamp().alias("computed_at"),
        F.lit(dataset).alias("dataset"),
        "column_name",
        F.lit(target).alias("target_col"),
        "profile_json",
    )


def append_profile_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Run the profiling job once and append its profiles to the history kept in
    ``history_dir``; returns the appended rows as stored.

    The table ``profile_history`` is where the history starts, so ids are new to both.
    Without ``history_dir`` the rows go to a new folder below the checkpoint folder."""
    history = read_table(spark, tables_dir, "profile_history")
    target_dir = history_dir or new_work_dir(spark, "profile_history_appended")
    try:
        history = history.select("profile_id", "run_id").union(spark.read.parquet(target_dir).select("profile_id", "run_id"))
    except AnalysisException:
        pass  # the first run
    _, table = profile_and_annotate(prepare_observations(observations(spark, tables_dir)))
    rows = new_history_rows(history, table, "observations", TARGET)
    run_id = rows.first()["run_id"]
    rows.write.mode("append").parquet(target_dir)
    return spark.read.parquet(target_dir).where(F.col("run_id") == run_id)


def profile_history_compaction(spark: SparkSession, tables_dir: str, compacted_dir: str | None = None) -> DataFrame:
    """Fold the profile history into a stored table with the latest row of each dataset, column
    and target, so that readers need not go through all earlier runs.

    The table goes to ``compacted_dir``, which must be new, or below the checkpoint folder."""
    path = compacted_dir or new_work_dir(spark, "profile_history_compacted")
    compacted_history(read_table(spark, tables_dir, "profile_history")).write.parquet(path)
    return spark.read.parquet(path)
