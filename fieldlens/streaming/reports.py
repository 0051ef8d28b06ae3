"""Streaming jobs over the report stream.

The source is a folder of Parquet files with the report table's schema
that receives new files as reports arrive.  Each ``start_*`` function
returns a running ``StreamingQuery``; ``trigger_once`` runs until the
files present are processed, which is how batch-style schedulers drive
them.  Snapshot sinks write the full aggregate of every micro-batch to
its own ``batch=<id>`` folder; ``read_snapshot`` returns the latest one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fieldlens.functions.numeric_text import as_double, cell_class, normalized_zero
from fieldlens.operators.indexing import number_labels
from fieldlens.operators.profile import QUANTILE_POINTS
from fieldlens.operators.util import quoted

# Look-back for repeated reports: a copy arrives at most this long after
# the report's first copy.
REPEAT_WINDOW = "3 days"


def report_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Reports arriving as Parquet files in ``folder``, oldest file first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", str(files_per_batch))
        .parquet(folder)
    )


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _snapshot_writer(folder: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch overwrites its own folder: idempotent.
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id:012d}")

    return write


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The latest snapshot written by a snapshot sink."""
    snapshots = spark.read.parquet(folder)
    latest = snapshots.agg(F.max("batch")).first()[0]
    return snapshots.where(F.col("batch") == latest).drop("batch")


def _measures_tall(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    types = {f.name: f.dataType for f in stream.schema.fields}
    return stream.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), as_double(F.col(quoted(c)), types[c]).alias("value"))
                    for c in columns
                ]
            )
        )
    )


def running_moments(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Streaming aggregate: count, max, min, mean and sample std per column."""
    v = F.col("value")
    return _measures_tall(stream, columns).groupBy("column_name").agg(
        F.count(v).alias("value_count"), F.max(v).alias("max"), F.min(v).alias("min"),
        F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
    )


def start_moments(stream: DataFrame, columns, snapshot_dir: str, checkpoint: str, available_now=True) -> StreamingQuery:
    writer = running_moments(stream, columns).writeStream.outputMode("complete").foreachBatch(
        _snapshot_writer(snapshot_dir)
    )
    return _start(writer, checkpoint, available_now)


def running_sketches(stream: DataFrame, columns: Sequence[str], rsd: float = 0.05, accuracy: int = 10000) -> DataFrame:
    """Streaming aggregate: HyperLogLog++ distinct count and quantile sketch
    per column; the sketches are the operator's state."""
    v = F.col("value")
    ps = [p / 10000 for _, p in QUANTILE_POINTS]
    agg = _measures_tall(stream, columns).groupBy("column_name").agg(
        F.approx_count_distinct(normalized_zero(v), rsd).cast("double").alias("distinct"),
        F.percentile_approx(v, ps, accuracy).alias("_q"),
    )
    return agg.select(
        "column_name", "distinct",
        *[F.element_at("_q", i + 1).alias(q) for i, (q, _) in enumerate(QUANTILE_POINTS)],
    )


def start_sketches(stream: DataFrame, columns, snapshot_dir: str, checkpoint: str, available_now=True) -> StreamingQuery:
    writer = running_sketches(stream, columns).writeStream.outputMode("complete").foreachBatch(
        _snapshot_writer(snapshot_dir)
    )
    return _start(writer, checkpoint, available_now)


def running_label_counts(stream: DataFrame, label_columns: Sequence[str]) -> DataFrame:
    """Streaming aggregate: rows per (label column, label as written)."""
    tall = stream.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(quoted(c)).alias("label")) for c in label_columns]))
    ).where(F.col("label").isNotNull())
    return tall.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("label_count"))


def _dictionary_snapshot_writer(folder: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        current = number_labels(batch).select("column_name", "label", "label_index", "label_count")
        current.write.mode("overwrite").parquet(f"{folder}/batch={batch_id:012d}")

    return write


def start_label_counts(stream: DataFrame, label_columns, snapshot_dir: str, checkpoint: str, available_now=True) -> StreamingQuery:
    """Running label counts; every micro-batch stores the current label
    dictionary (index by descending count, ties by label)."""
    writer = running_label_counts(stream, label_columns).writeStream.outputMode("complete").foreachBatch(
        _dictionary_snapshot_writer(snapshot_dir)
    )
    return _start(writer, checkpoint, available_now)


def start_annotate(
    stream: DataFrame, model_path: str, keep: Sequence[str], columns: Sequence[str], table_dir: str, checkpoint: str,
    available_now=True,
) -> StreamingQuery:
    """Apply a saved profiler pipeline to the stream and append the prepared,
    annotated rows to a Parquet table (which keeps column metadata)."""
    model = PipelineModel.load(model_path)
    out = model.transform(stream).select(*[F.col(quoted(c)) for c in list(keep) + list(columns)])
    writer = out.writeStream.outputMode("append").format("parquet").option("path", table_dir)
    return _start(writer, checkpoint, available_now)


def start_cast_quarantine(
    stream: DataFrame, carry: Sequence[str], numeric: Sequence[str], text: Sequence[str],
    main_dir: str, quarantine_dir: str, checkpoint: str, available_now=True,
) -> StreamingQuery:
    """Convert measures to double and pass the rows on; cells whose text
    neither converts nor is a missing marker go to a quarantine table."""
    types = {f.name: f.dataType for f in stream.schema.fields}

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both outputs read the micro-batch; keep it for the batch's duration.
        batch.persist()
        main = batch.select(
            *[F.col(quoted(c)) for c in carry], *[as_double(F.col(quoted(c)), types[c]).alias(c) for c in numeric]
        )
        failed = batch.select(
            *[F.col(quoted(c)) for c in carry],
            F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(quoted(c)).alias("raw_text")) for c in text])),
        ).where(cell_class(F.col("raw_text")) == "failed")
        main.write.mode("overwrite").parquet(f"{main_dir}/batch={batch_id:012d}")
        failed.write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id:012d}")
        batch.unpersist()

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def start_dedupe(
    stream: DataFrame, key: str, arrival: str, keep: Sequence[str], table_dir: str, checkpoint: str,
    available_now=True,
) -> StreamingQuery:
    """Emit each report once, as its earliest copy.

    Within a micro-batch copies collapse by aggregation.  What earlier
    batches emitted is known from a small table of recent reports, kept
    with the stream's progress: each batch reads only the table that the
    batch before it left, and forgets reports older than ``REPEAT_WINDOW``,
    so its work doesn't grow with the stream's age.  Tables of older
    batches are never read again and may be expired.  Spark's
    ``dropDuplicatesWithinWatermark`` would bound state the same way, but
    within one micro-batch it keeps whichever copy reaches the operator
    first after the shuffle, not the earliest arrival.  Each batch writes
    its own folders (overwritten if the batch is replayed), so a restart
    neither loses nor repeats a report.
    """
    recent_dir = f"{checkpoint}/recent_reports"
    window = F.expr(f"INTERVAL {REPEAT_WINDOW}")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        first = batch.groupBy(key).agg(
            F.min_by(F.struct(*[F.col(quoted(c)) for c in keep]), F.col(arrival)).alias("_row"),
            F.min(arrival).alias(arrival),
        ).select(key, *[F.col("_row").getField(c).alias(c) for c in keep], arrival)
        earliest = batch.agg(F.min(arrival)).first()[0]
        recent = spark.read.parquet(f"{recent_dir}/batch={batch_id - 1:012d}") if batch_id else None
        if recent is not None:
            first = first.join(recent, key, "left_anti")
        emitted = f"{table_dir}/batch={batch_id:012d}"
        first.write.mode("overwrite").parquet(emitted)
        known = spark.read.schema(first.schema).parquet(emitted).select(key, arrival)
        if recent is not None:
            known = known.union(recent)
        if earliest is not None:
            known = known.where(F.col(arrival) >= F.lit(earliest) - window)
        known.write.mode("overwrite").parquet(f"{recent_dir}/batch={batch_id:012d}")
        batch.unpersist()

    return _start(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of a per-batch table, without the batch column."""
    return spark.read.parquet(folder).drop("batch")
