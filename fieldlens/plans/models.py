"""Fitted profiler pipelines: fit once, save, reload and annotate data.

The pipeline converts the four job measures to double, indexes both rain
labels with Spark ML's ``StringIndexer`` (most frequent label first, ties
by label, null and unseen labels kept with the extra index) and profiles
the six prepared columns against the rain-tomorrow index.  Applying the
saved model attaches the stored statistics; it reads none from the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.ml import ColumnProfiler, MeasureTextToDouble
from fieldlens.operators.annotate import read_profile
from fieldlens.plans.weather import EARLY_CUTOFF, JOB_COLUMNS, JOB_MEASURES, RAIN_INDEXES, RAIN_LABELS, TARGET, read_table
from fieldlens.session import new_work_dir


def profiler_pipeline(exact: bool = False) -> Pipeline:
    return Pipeline(
        stages=[
            MeasureTextToDouble(inputCols=list(JOB_MEASURES)),
            StringIndexer(
                inputCols=list(RAIN_LABELS),
                outputCols=list(RAIN_INDEXES),
                handleInvalid="keep",
                stringOrderType="frequencyDesc",
            ),
            ColumnProfiler(inputCols=list(JOB_COLUMNS), targetCol=TARGET, exact=exact),
        ]
    )


def fit_and_save(df: DataFrame, path: str, exact: bool = False) -> PipelineModel:
    model = profiler_pipeline(exact).fit(df)
    model.write().save(path)
    return model


def annotated_profiles(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply a fitted pipeline and read the statistics back from metadata."""
    annotated = model.transform(df).select(*JOB_COLUMNS)
    table, _ = read_profile(annotated)
    return table


def fit_and_save_profiler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on all reports, save, reload in a fresh session and read the
    statistics back from the annotated columns."""
    obs = read_table(spark, tables_dir, "observations")
    path = new_work_dir(spark, "profiler_model")
    fit_and_save(obs, path)
    fresh = spark.newSession()
    return annotated_profiles(PipelineModel.load(path), read_table(fresh, tables_dir, "observations"))


def apply_saved_profiler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on reports observed before 2020, save, reload and apply to all
    reports: the statistics stay those of the early reports."""
    obs = read_table(spark, tables_dir, "observations")
    path = new_work_dir(spark, "profiler_model_early")
    fit_and_save(obs.where(F.col("obs_ts") < F.lit(EARLY_CUTOFF)), path)
    return annotated_profiles(PipelineModel.load(path), obs)
