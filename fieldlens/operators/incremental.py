"""Incremental profile refresh from batch-level counts.

A profile is not additive, but the counts it is computed from are.  Each
delivered batch is reduced to counts per (column, value, target label)
and stored as its own partition of a state table; re-delivering a batch
overwrites its partition, so it changes nothing.  The profile over all
rows received so far is computed from the merged counts: label
dictionaries are refit from the label counts and the statistics come from
``profile_pair_counts``.  Old rows are never read again, and the state
grows with the number of distinct values, not with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.numeric_text import as_double
from fieldlens.operators.indexing import apply_label_dictionary, number_labels
from fieldlens.operators.profile import profile_pair_counts
from fieldlens.operators.util import quoted
from fieldlens.session import checkpoint_root


def batch_counts(
    rows: DataFrame, measures: Sequence[str], label_columns: Sequence[str], target_label: str, batch: str
) -> DataFrame:
    """Counts per (batch, column, measure value, label value, target label).

    Measures are converted to double; label columns keep their text (in
    ``label``) so dictionaries can be refit after any batch.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    entries = [
        F.struct(
            F.lit(m).alias("column_name"),
            as_double(F.col(quoted(m)), types[m]).alias("x"),
            F.lit(None).cast("string").alias("label"),
        )
        for m in measures
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("x"), F.col(quoted(c)).alias("label"))
        for c in label_columns
    ]
    tall = rows.select(F.col(batch), F.col(quoted(target_label)).alias("target_label"), F.inline(F.array(*entries)))
    return tall.groupBy(batch, "column_name", "x", "label", "target_label").agg(F.count(F.lit(1)).alias("count"))


def store_batches(counts: DataFrame, state_dir: str, batch: str) -> None:
    """Merge batch counts into the state table, replacing whole batches.

    The state is partitioned by the batch's month (``batch_month``), keeping
    the batch date as a column, so a long daily history stays a modest
    number of files.  For every month touched, the month's other batches
    are kept, the delivered batches replace any earlier copy of themselves,
    and only those months are overwritten; delivering a batch twice
    therefore leaves the state unchanged.
    """
    spark = counts.sparkSession
    month = F.trunc(F.col(batch), "month")
    fresh = counts.withColumn("batch_month", month)
    try:
        state = spark.read.parquet(state_dir)
    except AnalysisException:
        state = None
    if state is not None:
        delivered = fresh.select(batch).distinct()
        touched = fresh.select("batch_month").distinct()
        kept = state.join(touched, "batch_month", "left_semi").join(delivered, batch, "left_anti")
        checkpoint_root(spark)
        # Written to the checkpoint folder first: the months are rewritten
        # from data that no longer depends on the files being replaced.
        fresh = kept.unionByName(fresh).checkpoint()
    (
        # Rows of a month go together, but a large month is split into several tasks.
        fresh.hint("rebalance", F.col("batch_month"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_month")
        .parquet(state_dir)
    )


def profile_from_state(
    state: DataFrame,
    measures: Sequence[str],
    label_columns: Sequence[str],
    target_label: str,
    index_suffix: str = "Index",
) -> DataFrame:
    """Exact profile of the measures and indexed labels against the
    indexed target label, from merged counts."""
    # The state is many small per-batch files; read and merge them once and
    # cut the lineage (written to the session's checkpoint folder).
    checkpoint_root(state.sparkSession)
    merged = (
        state.groupBy("column_name", "x", "label", "target_label").agg(F.sum("count").alias("count")).checkpoint()
    )
    label_counts = (
        merged.where(F.col("column_name").isin(*label_columns) & F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(F.sum("count").alias("label_count"))
    )
    dictionary = number_labels(label_counts)
    target_index = f"{target_label}{index_suffix}"
    indexed = apply_label_dictionary(
        merged.withColumn(target_label, F.col("target_label")),
        dictionary,
        [target_label],
        [target_index],
    )
    for c in label_columns:
        indexed = indexed.withColumn(c, F.when(F.col("column_name") == c, F.col("label")))
    indexed = apply_label_dictionary(indexed, dictionary, list(label_columns), [f"_{c}_index" for c in label_columns])
    x = F.col("x")
    for c in label_columns:
        x = F.when(F.col("column_name") == c, F.col(f"_{c}_index")).otherwise(x)
    pairs = indexed.select(
        F.when(F.col("column_name").isin(*label_columns), F.concat(F.col("column_name"), F.lit(index_suffix)))
        .otherwise(F.col("column_name"))
        .alias("column_name"),
        x.alias("x"),
        F.col(target_index).alias("y"),
        "count",
    )
    names = list(measures) + [f"{c}{index_suffix}" for c in label_columns]
    return profile_pair_counts(pairs, names, exact=True)
