"""Column preparation: projection, tolerant casts, drops and zero fills.

All are single projections that Catalyst folds into the scan: unused
columns are pruned from the Parquet read and the casts run inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.numeric_text import as_double, cell_class, zero_filled
from fieldlens.operators.util import quoted


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in the given order, types and values unchanged."""
    return df.select(*[F.col(quoted(c)) for c in columns])


def cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert ``columns`` to double in place.

    Text follows the measurement-text rule (unreadable text becomes null);
    integer, decimal and double values keep their value.  No row fails.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: as_double(F.col(quoted(c)), types[c]) for c in columns})


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove ``columns``; the others keep their order."""
    return df.drop(*columns)


def fill_null_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null and NaN with 0.0 in the double ``columns``."""
    return df.withColumns({c: zero_filled(F.col(quoted(c))) for c in columns})


def cast_failures(df: DataFrame, text_columns: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Cells of ``text_columns`` whose text is neither a number nor a missing marker.

    One row per failing cell: the ``carry`` columns, ``column_name`` and
    ``raw_text`` exactly as written.
    """
    cells = df.select(
        *[F.col(quoted(c)) for c in carry],
        F.inline(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(quoted(c)).alias("raw_text")) for c in text_columns]
            )
        ),
    )
    return cells.where(cell_class(F.col("raw_text")) == "failed")


def cast_summary(df: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Per text column: rows, null, missing-marker, failed and parsed cells."""
    aggs = []
    for i, c in enumerate(text_columns):
        cls = cell_class(F.col(quoted(c)))
        aggs += [F.count_if(cls == k).alias(f"_{k}{i}") for k in ("null", "missing", "failed", "parsed")]
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("_rows").alias("rows"),
                        F.col(f"_null{i}").alias("null_cells"),
                        F.col(f"_missing{i}").alias("missing_cells"),
                        F.col(f"_failed{i}").alias("failed_cells"),
                        F.col(f"_parsed{i}").alias("parsed_cells"),
                    )
                    for i, c in enumerate(text_columns)
                ]
            )
        )
    )
