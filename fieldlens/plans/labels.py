"""Label dictionary jobs for the two rain labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators.indexing import apply_label_dictionary, dictionary_drift, fit_label_dictionary
from fieldlens.plans.weather import EARLY_CUTOFF, RAIN_LABELS, read_table


def string_index_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label dictionary of each rain label over all reports."""
    obs = read_table(spark, tables_dir, "observations")
    return fit_label_dictionary(obs, RAIN_LABELS).select("column_name", "label", "label_index", "label_count")


def string_index_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report with both rain labels and their indexes."""
    obs = read_table(spark, tables_dir, "observations").select("obs_id", "received_at", *RAIN_LABELS)
    return apply_label_dictionary(obs, fit_label_dictionary(obs, RAIN_LABELS), RAIN_LABELS)


def string_index_apply_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later reports indexed with dictionaries learnt on early reports;
    labels the early reports never used get the extra index."""
    obs = read_table(spark, tables_dir, "observations").select("obs_id", "received_at", "obs_ts", *RAIN_LABELS)
    early = obs.where(F.col("obs_ts") < F.lit(EARLY_CUTOFF))
    later = obs.where(F.col("obs_ts") >= F.lit(EARLY_CUTOFF)).drop("obs_ts")
    return apply_label_dictionary(later, fit_label_dictionary(early, RAIN_LABELS), RAIN_LABELS)


def label_dictionary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the rain label dictionaries changed between reports observed
    before 2020 and from 2020 on: new, vanished and re-ranked labels.  An
    index learnt on early reports means something else on later ones when
    labels moved, which this makes visible before a saved model is reused."""
    obs = read_table(spark, tables_dir, "observations").select("obs_ts", *RAIN_LABELS)
    early = obs.where(F.col("obs_ts") < F.lit(EARLY_CUTOFF))
    late = obs.where(F.col("obs_ts") >= F.lit(EARLY_CUTOFF))
    return dictionary_drift(fit_label_dictionary(early, RAIN_LABELS), fit_label_dictionary(late, RAIN_LABELS))
