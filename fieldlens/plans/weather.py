"""The weather report tables: column roles and loaders."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

# The seventeen weather measures, in feed order.
MEASURES = (
    "MinTemp",
    "MaxTemp",
    "Rainfall",
    "Evaporation",
    "Sunshine",
    "WindGustSpeed",
    "WindSpeed9am",
    "WindSpeed3pm",
    "Humidity9am",
    "Humidity3pm",
    "Pressure9am",
    "Pressure3pm",
    "Cloud9am",
    "Cloud3pm",
    "Temp9am",
    "Temp3pm",
    "RISK_MM",
)
# Measures delivered as text in the report table.
TEXT_MEASURES = ("Rainfall", "Evaporation", "Sunshine", "WindGustSpeed", "WindSpeed9am", "WindSpeed3pm", "RISK_MM")
# Measures the preparation step converts (all but evaporation and sunshine).
CAST_MEASURES = tuple(m for m in MEASURES if m not in ("Evaporation", "Sunshine"))
# The four measures the profiling job keeps, and its rain labels.
JOB_MEASURES = ("MinTemp", "MaxTemp", "Rainfall", "WindGustSpeed")
RAIN_LABELS = ("RainToday", "RainTomorrow")
RAIN_INDEXES = ("RainTodayIndex", "RainTomorrowIndex")
TARGET = "RainTomorrowIndex"
# The six prepared columns the job profiles, target included.
JOB_COLUMNS = JOB_MEASURES + RAIN_INDEXES
# One column of each stored type: double, int, decimal and text.
MIXED_TYPE_COLUMNS = ("MinTemp", "Temp3pm", "Humidity3pm", "Pressure3pm", "Rainfall", "WindGustSpeed")
# Wind directions, labels and free text pass through unchanged.
TEXT_COLUMNS = ("WindGustDir", "WindDir9am", "WindDir3pm", "RainToday", "RainTomorrow", "remarks")
# Reports observed before this instant form the "early" fitting set.
EARLY_CUTOFF = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
