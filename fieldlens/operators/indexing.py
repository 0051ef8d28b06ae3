"""Categorical label indexing.

A label dictionary maps each distinct non-null label of a column to an
index: the most frequent label gets 0.0, the next 1.0, and so on; equal
counts are ordered by the label itself (code point order).  Labels are
taken exactly as written, so ``Yes``, ``yes`` and `` Yes`` are three
labels.  Null and labels missing from the dictionary get the column's
number of labels, the extra index Spark ML's ``StringIndexer`` uses with
``handleInvalid="keep"``.

The dictionary is a DataFrame ``(column_name, label, label_index,
label_count)``.  Fitting is one aggregation with map-side combining, so a
label holding most rows costs no more than any other.  Applying a
dictionary whose size has been checked to be small is a pure projection
(an inline map literal, no join and no shuffle); a larger one is applied
with a join that adaptive execution splits where one label is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.operators import ranks
from fieldlens.operators.util import quoted
from fieldlens.session import checkpoint_root

# Dictionaries up to this many labels (all columns together) are inlined
# into the plan as map literals; Spark looks map literals up by scanning
# their keys, so larger dictionaries are joined instead.
INLINE_LABEL_LIMIT = 512


def fit_label_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Learn the label dictionary of each column in ``columns``."""
    if not columns:
        raise ValueError("no label columns given")
    tall = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(quoted(c)).cast("string").alias("label"))
                    for c in columns
                ]
            )
        )
    ).where(F.col("label").isNotNull())
    counts = tall.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("label_count"))
    return number_labels(counts)


def number_labels(counts: DataFrame) -> DataFrame:
    """Number each column's labels by descending count, then label.

    Input: ``(column_name, label, label_count)``; output adds
    ``label_index`` (0.0, 1.0, ...).

    The counts are checkpointed first, so that the size check, the numbering
    and every use of the dictionary read them and not the labelled table.
    When every column has at most
    ``ranks.SINGLE_TASK_ROWS`` distinct labels, one window partition per
    column does it.  Otherwise the labels are sorted globally (range
    partitioned, so no task holds a whole column), the sorted table is
    checkpointed so its partitions are fixed, and each label's position is
    its partition's offset plus its place within the partition.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint()
    largest = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0
    if largest <= ranks.SINGLE_TASK_ROWS:
        order = Window.partitionBy("column_name").orderBy(F.desc("label_count"), F.asc("label"))
        return counts.select(
            "column_name",
            "label",
            (F.row_number().over(order) - 1).cast("double").alias("label_index"),
            "label_count",
        )
    ordered = (
        counts.orderBy("column_name", F.desc("label_count"), F.asc("label"))
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    # Row ids hold the partition in the upper bits and the place within it below.
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sorted(
        (r["_part"], r["_rows"])
        for r in ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).collect()
    )
    offsets, total = {}, 0
    for p, n in sizes:
        offsets[p] = total
        total += n
    offset_of = F.element_at(
        F.map_from_arrays(F.lit([p for p, _ in sizes]).cast("array<long>"),
                          F.lit([offsets[p] for p, _ in sizes]).cast("array<long>")),
        part,
    )
    positioned = ordered.withColumn("_pos", offset_of + place)
    starts = {r["column_name"]: r["_start"] for r in positioned.groupBy("column_name").agg(F.min("_pos").alias("_start")).collect()}
    start_of = F.element_at(
        F.map_from_arrays(F.lit(list(starts)).cast("array<string>"), F.lit(list(starts.values())).cast("array<long>")),
        F.col("column_name"),
    )
    return positioned.select(
        "column_name", "label", (F.col("_pos") - start_of).cast("double").alias("label_index"), "label_count"
    )


def _inline_index(column: Column, entries: list[tuple[str, float]], n_labels: int) -> Column:
    if not entries:
        return F.lit(float(n_labels))
    mapping = F.create_map(*[x for label, idx in entries for x in (F.lit(label), F.lit(idx))])
    return F.coalesce(F.try_element_at(mapping, column.cast("string")), F.lit(float(n_labels)))


def apply_label_dictionary(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str],
    output_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Append the dictionary index of each label column as a double.

    ``output_columns`` defaults to each name with ``Index`` appended.  The
    index is never null.  Rows are never dropped.
    """
    output_columns = list(output_columns or [f"{c}Index" for c in columns])
    wanted = dictionary.where(F.col("column_name").isin(*columns)).select("column_name", "label", "label_index")
    # Size check: read at most one row past the inline limit.
    small = wanted.limit(INLINE_LABEL_LIMIT + 1).collect()
    if len(small) <= INLINE_LABEL_LIMIT:
        by_column: dict[str, list[tuple[str, float]]] = {c: [] for c in columns}
        for row in small:
            by_column[row["column_name"]].append((row["label"], float(row["label_index"])))
        return df.withColumns(
            {
                out: _inline_index(F.col(quoted(c)), by_column[c], len(by_column[c]))
                for c, out in zip(columns, output_columns)
            }
        )
    return _join_label_dictionary(df, wanted, columns, output_columns)


def _join_label_dictionary(df, wanted, columns, output_columns) -> DataFrame:
    """Join path for dictionaries too large to inline.

    A plain left join on the label; with adaptive execution's skew-join
    handling on (see ``fieldlens.session.RECOMMENDED_CONF``), a label that
    holds a large share of the rows is split over several tasks by its map
    output blocks, which also covers many identical rows.
    """
    n_labels = {
        r["column_name"]: r["n"]
        for r in wanted.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    out = df
    keep = [F.col(quoted(x)) for x in df.columns]
    for c, o in zip(columns, output_columns):
        d = wanted.where(F.col("column_name") == c).select(
            F.col("label").alias("_label"), F.col("label_index").alias("_label_index")
        )
        out = out.join(d, F.col(quoted(c)).cast("string") == F.col("_label"), "left").select(
            *keep, *[F.col(quoted(x)) for x in output_columns[: output_columns.index(o)]],
            F.coalesce(F.col("_label_index"), F.lit(float(n_labels.get(c, 0)))).alias(o),
        )
    return out


def index_labels(
    df: DataFrame,
    columns: Sequence[str],
    fit_on: DataFrame | None = None,
    output_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Fit dictionaries on ``fit_on`` (default ``df``) and apply them to ``df``."""
    dictionary = fit_label_dictionary(fit_on if fit_on is not None else df, columns)
    return apply_label_dictionary(df, dictionary, columns, output_columns)


def fit_scoped_label_dictionary(df: DataFrame, columns: Sequence[str], scope: str) -> DataFrame:
    """Label dictionaries fit separately within each value of ``scope``.

    Returns ``(scope, column_name, label, label_index, label_count)``.
    """
    tall = df.select(
        F.col(quoted(scope)).alias("scope"),
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(quoted(c)).cast("string").alias("label"))
                    for c in columns
                ]
            )
        ),
    ).where(F.col("label").isNotNull())
    checkpoint_root(df.sparkSession)
    counts = tall.groupBy("scope", "column_name", "label").agg(F.count(F.lit(1)).alias("label_count")).checkpoint()
    # Number within each (scope, column) by treating the pair as the series.
    keyed = counts.select(
        F.to_json(F.struct("scope", "column_name")).alias("_series"), "scope", F.col("column_name").alias("_column"),
        "label", "label_count",
    )
    numbered = number_labels(keyed.withColumnRenamed("_series", "column_name"))
    return numbered.join(
        keyed.select(F.col("_series").alias("column_name"), "scope", "_column").distinct(), "column_name"
    ).select("scope", F.col("_column").alias("column_name"), "label", "label_index", "label_count")


def apply_scoped_label_dictionary(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str], scope: str,
    output_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Index each row's labels with the dictionary of its scope; null and
    unseen labels get the scope's number of labels."""
    output_columns = list(output_columns or [f"{c}Index" for c in columns])
    entries = dictionary.where(F.col("column_name").isin(*columns))
    small = entries.limit(INLINE_LABEL_LIMIT + 1).collect()
    if len(small) > INLINE_LABEL_LIMIT:
        n_labels = entries.groupBy("scope", "column_name").agg(F.count(F.lit(1)).cast("double").alias("_n"))
        out = df
        for c, o in zip(columns, output_columns):
            d = entries.where(F.col("column_name") == c).select(
                F.col("scope").alias("_scope"), F.col("label").alias("_label"), F.col("label_index").alias("_idx")
            )
            n = n_labels.where(F.col("column_name") == c).select(F.col("scope").alias("_nscope"), "_n")
            keep = [F.col(quoted(x)) for x in out.columns]
            out = (
                out.join(d, (F.col(quoted(scope)) == F.col("_scope")) & (F.col(quoted(c)).cast("string") == F.col("_label")), "left")
                .join(n, F.col(quoted(scope)) == F.col("_nscope"), "left")
                .select(*keep, F.coalesce(F.col("_idx"), F.col("_n"), F.lit(0.0)).alias(o))
            )
        return out
    by_scope: dict[tuple[str, str], list[tuple[str, float]]] = {}
    for r in small:
        by_scope.setdefault((r["scope"], r["column_name"]), []).append((r["label"], float(r["label_index"])))
    scopes = sorted({s for s, _ in by_scope})
    exprs = {}
    for c, o in zip(columns, output_columns):
        branches = None
        for s in scopes:
            labels = by_scope.get((s, c), [])
            idx = _inline_index(F.col(quoted(c)), labels, len(labels))
            cond = F.col(quoted(scope)) == F.lit(s)
            branches = F.when(cond, idx) if branches is None else branches.when(cond, idx)
        exprs[o] = branches.otherwise(F.lit(0.0)) if branches is not None else F.lit(0.0)
    return df.withColumns(exprs)


def dictionary_drift(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two label dictionaries of the same columns.

    One row per column and label seen in either: both indexes and counts
    (null where absent) and a status: ``new`` (only after), ``vanished``
    (only before), ``moved`` (index changed) or ``same``.
    """
    b = before.select("column_name", "label", F.col("label_index").alias("before_index"),
                      F.col("label_count").alias("before_count"))
    a = after.select("column_name", "label", F.col("label_index").alias("after_index"),
                     F.col("label_count").alias("after_count"))
    joined = b.join(a, ["column_name", "label"], "full_outer")
    status = (
        F.when(F.col("before_index").isNull(), F.lit("new"))
        .when(F.col("after_index").isNull(), F.lit("vanished"))
        .when(F.col("before_index") != F.col("after_index"), F.lit("moved"))
        .otherwise(F.lit("same"))
    )
    return joined.select(
        "column_name", "label", "before_index", "after_index", "before_count", "after_count", status.alias("status")
    )
