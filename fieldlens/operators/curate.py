"""Report curation: one row per report, typed measures, merged corrections.

Repeated and re-sent reports collapse with aggregations keyed by report
id; map-side combining absorbs a report that arrives many times, so no
task ever holds all copies of a hot id.  Corrections are pivoted to one
row per report before they meet the (much larger) report table, so the
merge is a single join on the unique report id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.numeric_text import as_double, text_to_double, trimmed
from fieldlens.operators.util import quoted


def _earliest_known(column: str, arrival: str):
    """The column's value in the earliest copy that has one (copies of a
    report agree, but a copy may have lost a value)."""
    c = F.col(quoted(column))
    return F.min_by(c, F.when(c.isNotNull(), F.col(quoted(arrival))))


def dedupe_reports(df: DataFrame, key: str = "obs_id", arrival: str = "received_at") -> DataFrame:
    """One row per report id: the report's station and observation time,
    its first and last arrival and its number of copies."""
    return df.groupBy(key).agg(
        _earliest_known("station_id", arrival).alias("station_id"),
        _earliest_known("obs_ts", arrival).alias("obs_ts"),
        F.min(arrival).alias("first_received_at"),
        F.max(arrival).alias("last_received_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def curate_reports(
    df: DataFrame,
    numeric_columns: Sequence[str],
    text_columns: Sequence[str],
    key: str = "obs_id",
    arrival: str = "received_at",
    passthrough: Sequence[str] = ("station_id", "obs_ts"),
) -> DataFrame:
    """One row per report with its earliest arrival; measures as double.

    Each value comes from the earliest copy that has one (copies of a
    report agree except for the arrival time, but a copy may have lost a
    value).  Text columns pass through exactly as written.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    value_cols = list(passthrough) + list(numeric_columns) + list(text_columns)
    typed = df.select(
        F.col(key),
        F.col(arrival),
        *[F.col(quoted(c)) for c in passthrough],
        *[as_double(F.col(quoted(c)), types[c]).alias(c) for c in numeric_columns],
        *[F.col(quoted(c)) for c in text_columns],
    )
    first = typed.groupBy(key).agg(
        F.min(arrival).alias(arrival), *[_earliest_known(c, arrival).alias(c) for c in value_cols]
    )
    return first.select(key, *passthrough, arrival, *numeric_columns, *text_columns)


def merge_fixes(
    curated: DataFrame,
    fixes: DataFrame,
    numeric_columns: Sequence[str],
    label_columns: Sequence[str],
    key: str = "obs_id",
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Apply late corrections to a curated report table.

    ``fixes`` has ``fix_id, obs_id, action, column_name, new_value,
    fixed_at``.  Repeated fix rows count once.  A report with any ``void``
    fix is removed.  For each other report and settable column, the
    ``set`` fix naming that column (ignoring case and surrounding white
    space) with the latest ``fixed_at`` (then the larger ``fix_id``) gives
    the new cell: numeric columns convert the text, labels take it as
    written, a null value sets null.

    ``store`` writes the curated table and returns it read back.  Each
    report is stored with what its fixes say: ``withdrawn``, and in
    ``corrections`` the new value of each column that has one; both are null
    where no fix names the report.  Texts are converted once per fix, not in
    each report.  A table that was just curated is still partitioned by
    report id, so fixes join it without another shuffle, and the results read
    the stored rows.

    Returns (merged table, fixes set aside because they name an unknown
    report or column).  Applying the same fixes again changes nothing.
    """
    settable = list(numeric_columns) + list(label_columns)
    lower_to_name = {c.lower(): c for c in settable}
    fx = fixes.dropDuplicates(["fix_id"]).withColumn("_target", F.lower(trimmed(F.col("column_name"))))

    # Fixes of unknown reports find no row in this join, and unknown columns
    # set nothing.
    order = F.struct("fixed_at", "fix_id")
    texts = fx.withColumn("_number", text_to_double("new_value"))
    per_report = texts.groupBy(key).agg(
        F.coalesce(F.max(F.col("action") == "void"), F.lit(False)).alias("withdrawn"),
        F.struct(*[
            F.max_by(
                F.struct(F.col("_number" if c in numeric_columns else "new_value").alias("value")),
                F.when((F.col("action") == "set") & (F.col("_target") == c.lower()), order),
            ).alias(c)
            for c in settable
        ]).alias("corrections"),
    )
    reports = curated.join(per_report, key, "left")
    if store is not None:
        reports = store(reports)

    out = []
    for c in curated.columns:
        if c in settable:
            fixed = F.col("corrections")[c]
            out.append(F.when(fixed.isNotNull(), fixed["value"]).otherwise(F.col(quoted(c))).alias(c))
        else:
            out.append(F.col(quoted(c)))
    merged = reports.where(F.col("withdrawn").isNull() | ~F.col("withdrawn")).select(*out)

    known_reports = reports.where(F.col("withdrawn").isNotNull()).select(F.col(key).alias("_known"))
    checked = fx.join(known_reports, fx[key] == F.col("_known"), "left")
    unknown_report = F.col("_known").isNull()
    unknown_column = (F.col("action") == "set") & ~F.coalesce(
        F.col("_target").isin(*lower_to_name.keys()), F.lit(False)
    )
    rejected = checked.where(unknown_report | unknown_column).select(
        *fixes.columns,
        F.when(unknown_report, F.lit("unknown report")).otherwise(F.lit("unknown column")).alias("reason"),
    )
    return merged, rejected
