"""Raw CSV report feeds.

Feed files are comma-separated text with a header line (sometimes led by
a byte-order mark).  Lines may be short, carry an extra trailing field,
be empty or quote the station code.  Spark's CSV reader covers all of
this in PERMISSIVE mode: every file's header line is skipped, short rows
are padded with null, extra fields are dropped, empty lines give no row,
quotes are removed and empty fields become null.

``read_feed_text`` reads with a declared all-text schema, so no inference
pass scans the data; ``type_feed`` then applies the library's conversion
rules.  ``read_feed_inferred`` is the convenience reader that lets Spark
infer column types (one extra pass over the files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlens.functions.numeric_text import text_to_double

# The feed's 25 fields, in header order.
FEED_COLUMNS = (
    "obs_id",
    "station_code",
    "obs_date",
    "MinTemp",
    "MaxTemp",
    "Rainfall",
    "Evaporation",
    "Sunshine",
    "WindGustDir",
    "WindGustSpeed",
    "WindDir9am",
    "WindDir3pm",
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
    "RainToday",
    "RISK_MM",
    "RainTomorrow",
)
FEED_MEASURES = tuple(c for c in FEED_COLUMNS[3:] if c not in ("WindGustDir", "WindDir9am", "WindDir3pm", "RainToday", "RainTomorrow"))
FEED_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in FEED_COLUMNS])

CSV_OPTIONS = {"header": "true", "mode": "PERMISSIVE", "sep": ",", "quote": '"', "recursiveFileLookup": "true"}


def read_feed_text(spark: SparkSession, path: str) -> DataFrame:
    """Every data line of every feed file below ``path``, all fields text."""
    return spark.read.options(**CSV_OPTIONS).schema(FEED_TEXT_SCHEMA).csv(path)


def read_feed_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Feed files with column types inferred from the data."""
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def stream_feed_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream of text rows; new files are picked up
    as they arrive, and the query's checkpoint records which were read."""
    reader = spark.readStream.options(**CSV_OPTIONS).schema(FEED_TEXT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(path)


def type_feed(df: DataFrame) -> DataFrame:
    """The typed report table: 64-bit report id, ``YYYY-MM-DD`` date, the
    17 measures as double; other fields stay text as written."""
    date_text = F.col("obs_date")
    typed = {
        "obs_id": F.col("obs_id").try_cast("bigint"),
        "obs_date": F.when(date_text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(date_text, "yyyy-MM-dd")),
    }
    typed.update({c: text_to_double(F.col(c)) for c in FEED_MEASURES})
    return df.select(*[typed.get(c, F.col(c)).alias(c) for c in FEED_COLUMNS])
