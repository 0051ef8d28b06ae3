"""Profiles attached to, and read back from, column metadata.

A fitted profile travels with its column as eleven metadata keys.  The
metadata survives renames, aliases and Parquet round trips, but not
arithmetic or casts, so it is attached last and the profile table stays
the source of truth.  Non-finite statistics are stored as the strings
``NaN``, ``Infinity`` and ``-Infinity`` (column metadata is JSON) and are
parsed back when read.  Keys already present, such as the ``ml_attr`` of
Spark ML's indexers, are kept.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlens.operators.profile import PROFILE_SCHEMA, STATISTICS
from fieldlens.operators.util import quoted

log = logging.getLogger(__name__)

_NON_FINITE = {"NaN": float("nan"), "Infinity": float("inf"), "-Infinity": float("-inf")}


def metadata_value(v: float | None):
    """A statistic as stored in metadata: finite doubles as numbers."""
    if v is None:
        return None
    v = float(v)
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    return v


def value_from_metadata(v) -> float | None:
    if v is None:
        return None
    if isinstance(v, str):
        return _NON_FINITE[v] if v in _NON_FINITE else None
    if isinstance(v, bool):
        return None
    return float(v)


def profiles_by_column(profile: DataFrame | Iterable[Row]) -> dict[str, dict[str, float | None]]:
    """Collect a profile table (one row per column, so small) into a dict."""
    rows = profile.collect() if isinstance(profile, DataFrame) else list(profile)
    return {r["column_name"]: {s: r[s] for s in STATISTICS} for r in rows}


def attach_profile(df: DataFrame, profiles: Mapping[str, Mapping[str, float | None]] | DataFrame) -> DataFrame:
    """Write each column's statistics into its metadata; rows are unchanged.

    ``profiles`` maps column names to statistics, or is a profile table.
    The result is one lazy projection; no job runs.
    """
    if isinstance(profiles, DataFrame):
        profiles = profiles_by_column(profiles)
    unknown = set(profiles) - set(df.columns)
    if unknown:
        raise ValueError(f"profiled columns not in the table: {sorted(unknown)}")
    out = []
    for field in df.schema.fields:
        c = F.col(quoted(field.name))
        if field.name in profiles:
            meta = dict(field.metadata)
            meta.update({s: metadata_value(profiles[field.name].get(s)) for s in STATISTICS})
            c = c.alias(field.name, metadata=meta)
        out.append(c)
    return df.select(*out)


def read_profile(df: DataFrame) -> tuple[DataFrame, list[tuple[str, str]]]:
    """The profile table stored in ``df``'s column metadata.

    Returns the table (one row per numeric column carrying all eleven keys)
    and the rejected columns with the reason: columns that carry some keys
    but not all, or carry keys but are not numeric.  Unannotated columns are
    simply skipped.
    """
    rows, rejected = [], []
    for field in df.schema.fields:
        meta = field.metadata or {}
        present = [s for s in STATISTICS if s in meta]
        if not present:
            continue
        if not isinstance(field.dataType, T.NumericType):
            rejected.append((field.name, f"not numeric ({field.dataType.simpleString()})"))
            continue
        if len(present) < len(STATISTICS):
            missing = [s for s in STATISTICS if s not in meta]
            rejected.append((field.name, f"missing keys {missing}"))
            continue
        rows.append((field.name, *[value_from_metadata(meta[s]) for s in STATISTICS]))
    for name, reason in rejected:
        log.warning("column %s carries no usable profile: %s", name, reason)
    spark = df.sparkSession
    return spark.createDataFrame(rows, PROFILE_SCHEMA), rejected


def append_profile_columns(df: DataFrame, profile: Mapping[str, float | None] | DataFrame) -> DataFrame:
    """Put one column's fitted statistics on every row as eleven columns.

    The statistics are literals in a projection, so no join is needed.
    """
    if isinstance(profile, DataFrame):
        (stats,) = profiles_by_column(profile).values()
    else:
        stats = profile
    return df.withColumns({s: F.lit(stats.get(s)).cast("double") for s in STATISTICS})
