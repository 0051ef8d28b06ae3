"""Intermediate tables in the session's shared folder, and keys of whole texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.session import new_work_dir

# What separates words, for both engines: space, tab, line feed, vertical tab, form feed, return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read; it tells the planner the
    table's true size, so that only small tables are broadcast; and it lets adaptive
    execution split hot keys of joins, which it can't do directly above an aggregate.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``position``, which counts the rows from 0 in the order of the given columns.

    Rows are sorted in ranges, so no task holds all of them. A row's position is its place in
    its range and the rows of all earlier ranges. The sorted table is stored first, so that a
    range that is computed anew can't shift the others.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = stored(ranges.select("*", F.spark_partition_id().alias("range_"), place.alias("place_")), "in-order")
    before = Window.orderBy("range_").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range, whatever the number of rows.
    sizes = ranges.groupBy("range_").agg(F.count("*").alias("size_"))
    starts = sizes.select("range_", F.coalesce(F.sum("size_").over(before), F.lit(0)).alias("start_"))
    placed = ranges.join(F.broadcast(starts), "range_")
    return placed.withColumn("position", F.col("start_") + F.col("place_")).drop("range_", "place_", "start_")


def text_of(df: DataFrame, column: str) -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(df[column].cast("string"), F.lit(""))


def text_key(text: Column) -> Column:
    """A 64-bit key of the whole text: equal texts, and in practice only those, share it."""
    return F.xxhash64(text)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of the ``size`` words, 2 or more, from each word on; none in shorter texts.

    Hashes of 2, 4, 8... words are each made from two of half the length, so a window takes
    a few steps whatever its size.
    """

    def paired(left: Column, right: Column, apart: int) -> Column:
        return F.zip_with(left, F.slice(right, F.lit(apart + 1), F.size(right)), lambda a, b: F.xxhash64(a, b))

    def grown(level: Column, width: int, done: Column | None, length: int) -> Column:
        if size & width:
            done = level if done is None else paired(done, level, length)
            length += width
        if length == size:
            return done
        return let(paired(level, level, width), lambda wider: grown(wider, 2 * width, done, length))

    def hashes(found: Column) -> Column:
        return F.slice(grown(found, 1, None, 0), F.lit(1), F.greatest(F.size(found) - size + 1, F.lit(0)))

    return let(words, hashes)
