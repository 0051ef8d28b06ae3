"""Stored profiles: export to JSON rows, import with quarantine, latest
profile per column and drift against a fresh profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.profile_json import parsed_json, profile_to_json, statistics_from_json
from fieldlens.functions.numeric_text import trimmed
from fieldlens.operators.profile import STATISTICS


def export_profiles(profiles: DataFrame, keys=("column_name",)) -> DataFrame:
    """One JSON text per profile row, next to its key columns."""
    return profiles.select(*keys, profile_to_json().alias("profile_json"))


def import_profiles(history: DataFrame, keys=("profile_id", "column_name")) -> tuple[DataFrame, DataFrame]:
    """Parse ``profile_json``; returns (profile rows, quarantined rows).

    Rows whose text is null, invalid or not a JSON object are quarantined
    with all their columns; the others give ``keys`` plus the eleven
    statistics.
    """
    parsed = history.withColumn("_json", parsed_json(F.col("profile_json")))
    good = parsed.where(F.col("_json").isNotNull()).select(*keys, *statistics_from_json(F.col("_json")))
    bad = parsed.where(F.col("_json").isNull()).drop("_json")
    return good, bad


def latest_profiles(history: DataFrame) -> DataFrame:
    """Latest usable stored profile per (dataset, column_key, target_col).

    ``column_key`` is the column name trimmed and lower-cased.  The latest
    is the row with the largest ``computed_at``, then the largest
    ``profile_id``.  One aggregation; no window over a group.
    """
    rows, _ = import_profiles(
        history, keys=("profile_id", "column_name", "dataset", "target_col", "computed_at")
    )
    keyed = rows.withColumn("column_key", F.lower(trimmed(F.col("column_name"))))
    best = keyed.groupBy("dataset", "column_key", "target_col").agg(
        F.max_by(F.struct("profile_id", "computed_at", *STATISTICS), F.struct("computed_at", "profile_id")).alias("_b")
    )
    return best.select(
        "dataset", "column_key", "target_col", *[F.col("_b").getField(c).alias(c) for c in ("profile_id", "computed_at", *STATISTICS)]
    )


def drift(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Statistic-by-statistic comparison of current and stored profiles.

    ``current`` is a profile table; ``stored`` has ``column_key``,
    ``profile_id`` and the eleven statistics.  One row per column that has
    a stored profile and per statistic.
    """
    cur = current.withColumn("_key", F.lower(trimmed(F.col("column_name"))))
    st = stored.select(F.col("column_key").alias("_key"), F.col("profile_id").alias("stored_profile_id"),
                       *[F.col(s).alias(f"_stored_{s}") for s in STATISTICS])
    joined = cur.join(st, "_key")
    pairs = F.array(
        *[
            F.struct(F.lit(s).alias("statistic"), F.col(s).alias("current"), F.col(f"_stored_{s}").alias("stored"))
            for s in STATISTICS
        ]
    )
    return joined.select("column_name", "stored_profile_id", F.inline(pairs)).select(
        "column_name",
        "statistic",
        "current",
        "stored",
        (F.col("current") - F.col("stored")).alias("change"),
        "stored_profile_id",
    )


def compacted_history(history: DataFrame) -> DataFrame:
    """The latest usable history row of each dataset, column and target, exactly as stored.

    Columns are told apart without regard to case and surrounding white space. Of rows with the
    same ``computed_at``, the larger ``profile_id`` wins. The result is a history of its own: it
    can be compacted again, and together with rows appended since it stands for all rows so far.
    """
    usable = history.where(parsed_json(F.col("profile_json")).isNotNull())
    groups = usable.groupBy("dataset", "target_col", F.lower(trimmed(F.col("column_name"))).alias("_column"))
    latest = groups.agg(F.max_by(F.struct(*history.columns), F.struct("computed_at", "profile_id")).alias("_latest"))
    return latest.select("_latest.*")


def profiles_as_of(days: DataFrame, profiles: DataFrame) -> DataFrame:
    """For each day and column, the latest profile computed before the day began (UTC).

    ``days`` has one date column ``day``; ``profiles`` has ``column_key``, ``computed_at``,
    ``profile_id`` and further columns, which pass through. Days before a column's first profile
    are missing from the result.

    Profiles of one day collapse first, so a column's timeline never has more than two rows for
    each calendar day, however long the history.
    """
    known_from = F.date_add(F.date_from_unix_date(F.floor(F.unix_micros("computed_at") / F.lit(86_400_000_000)).cast("int")), 1)
    carried = F.struct(*profiles.columns)
    daily = profiles.groupBy("column_key", known_from.alias("day")).agg(F.max_by(carried, F.struct("computed_at", "profile_id")).alias("profile"))
    wanted = daily.select("column_key").distinct().join(F.broadcast(days.select("day").distinct()))
    timeline = daily.select("column_key", "day", "profile", F.lit(False).alias("asked")).union(
        wanted.select("column_key", "day", F.lit(None).cast(daily.schema["profile"].dataType), F.lit(True))
    )
    # A profile that is known from this day on comes before the question for the day.
    so_far = Window.partitionBy("column_key").orderBy("day", "asked")
    latest = timeline.withColumn("profile", F.last("profile", ignorenulls=True).over(so_far))
    return latest.where(F.col("asked") & F.col("profile").isNotNull()).select("day", "profile.*")
