"""Streaming ingestion of feed files into the typed report table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldlens.sources.feed_csv import stream_feed_text, type_feed


def start_feed_ingest(
    spark: SparkSession, feed_dir: str, table_dir: str, checkpoint: str, files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Watch ``feed_dir`` for new CSV files and append their typed rows to
    the Parquet table at ``table_dir``.  The file source's log in the
    checkpoint records which files were read and the file sink's commit
    log which batches were written, so a restart neither skips nor
    repeats a file."""
    typed = type_feed(stream_feed_text(spark, feed_dir, files_per_batch))
    writer = (
        typed.writeStream.outputMode("append")
        .format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
