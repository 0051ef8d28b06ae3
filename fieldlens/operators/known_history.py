"""What was known when a report arrived: means over earlier reports that had arrived by then."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Rows handled at once, unless one group has more.
CHUNK_ROWS = 1 << 17


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of about ``CHUNK_ROWS`` sorted rows that split no group, each with its rows' group numbers."""

    def numbered(table):
        new = np.zeros(table.num_rows, bool)
        for c in keys:
            column = table[c].combine_chunks()
            new[1:] |= np.asarray(pc.not_equal(column[1:], column[:-1]))
        return np.cumsum(new)

    held, rows, enough = [], 0, CHUNK_ROWS
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= enough:
            table = pa.Table.from_batches(held)
            groups = numbered(table)
            cut = int(np.searchsorted(groups, groups[-1]))
            if cut:
                yield table.slice(0, cut), groups[:cut]
            held, rows = table.slice(cut).to_batches(), rows - cut
            enough = max(CHUNK_ROWS, 2 * rows)
    if rows:
        table = pa.Table.from_batches(held)
        yield table, numbered(table)


def _summands(values: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Arrays with powers of two by which their sums count. Differences of their running totals lose
    nothing, even next to a value that is wrong by many digits: whole parts are integers, the rest
    is below 1, and values of very different size are apart."""
    bands = np.maximum(np.frexp(values)[1], 0) // 30
    parts = []
    for band in np.unique(bands):
        power = 30 * int(band) - 12
        scaled = np.ldexp(np.where(bands == band, values, 0.0), -power)
        whole = np.rint(scaled)
        parts += [(power, whole.astype(np.int64)), (power, scaled - whole)]
    return parts


def _range_sums(ranks: np.ndarray, first: np.ndarray, end: np.ndarray, below: np.ndarray, arrays: list[np.ndarray]) -> list[np.ndarray]:
    """For each query, the sums of the arrays over the places ``first:end`` with a rank under ``below``.

    Ranks are split by one binary digit after the other, highest first. Where the limit has 1, all
    ranks of the range with 0 are below it; the search goes on among those that share its digit."""
    sums = [np.zeros(len(first), a.dtype) for a in arrays]
    for digit in reversed(range(len(ranks).bit_length())):
        zero = (ranks >> digit) & 1 == 0
        zeros = np.concatenate([[0], np.cumsum(zero)])
        order = np.concatenate([np.flatnonzero(zero), np.flatnonzero(~zero)])
        one = (below >> digit) & 1 == 1
        low, high = zeros[first], zeros[end]
        for i, a in enumerate(arrays):
            arrays[i] = a = a[order]
            totals = np.concatenate([np.zeros(1, a.dtype), np.cumsum(a[: zeros[-1]])])
            sums[i][one] += totals[high[one]] - totals[low[one]]
        first, end = np.where(one, zeros[-1] + first - low, low), np.where(one, zeros[-1] + end - high, high)
        ranks = ranks[order]
    return sums


def known_history(reports: DataFrame, values: Sequence[str], span_micros: int, keep: Sequence[str] = ()) -> DataFrame:
    """Per report, the number and means of the same place's earlier reports known on its arrival.

    ``reports`` has a unique ``id``, ``place``, the times ``at`` and ``arrived`` in microseconds,
    and the value columns. A report's history is all others of its place that are earlier by at
    most the span and arrived no later than it did. The result has ``id``, the columns to ``keep``,
    ``reports`` and the mean of each value, null where no value is left. Reports without a place
    have no row.

    Time is cut into blocks as long as the span. Each report goes to its own block, where it asks
    for its history, and to the next one as history of others. So a task holds two spans of a place
    at a time, and its work grows with their reports, not with their pairs.
    """
    block = F.expr(f"(at - pmod(at, {span_micros}L)) div {span_micros}L")
    kept = F.struct("id", *keep)
    entries = F.array(
        F.struct(block.alias("block"), kept.alias("kept")),
        F.struct((block + 1).alias("block"), F.lit(None).alias("kept")),
    )
    rows = reports.where("place is not null").select("place", "at", "arrived", *values, F.inline(entries))
    rows = rows.repartition("place", "block").sortWithinPartitions("place", "block", "at")
    names = list(values)
    schema = T.StructType([rows.schema["kept"], T.StructField("reports", T.LongType()), *(T.StructField(c, T.DoubleType()) for c in names)])

    def histories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, groups in _whole_groups(batches, ["place", "block"]):
            asks = np.flatnonzero(np.asarray(pc.is_valid(table["kept"])))
            # Times count from the start of the block before, and groups follow each other.
            at = np.asarray(table["at"]) - (np.asarray(table["block"]) - 1) * span_micros + groups * (2 * span_micros)
            arrived = np.asarray(table["arrived"])
            by_arrival = np.argsort(arrived, kind="stable")
            ranks = np.empty(len(arrived), np.int64)
            ranks[by_arrival] = np.arange(len(arrived))
            below = np.searchsorted(arrived[by_arrival], arrived[asks], "right")
            arrays, powers = [np.ones(len(at), np.int64)], []
            for c in names:
                parts = _summands(np.asarray(pc.fill_null(table[c], 0.0)))
                arrays += [np.asarray(pc.is_valid(table[c])).astype(np.int64), *(a for _, a in parts)]
                powers.append([p for p, _ in parts])
            sums = iter(_range_sums(ranks, np.searchsorted(at, at[asks] - span_micros), np.searchsorted(at, at[asks]), below, arrays))
            columns = [table["kept"].combine_chunks().take(pa.array(asks)), pa.array(next(sums))]
            for of_value in powers:
                count = next(sums)
                total = sum(np.ldexp(next(sums).astype(float), p) for p in of_value)
                columns.append(pa.array(total / np.maximum(count, 1), mask=count == 0))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return rows.mapInArrow(histories, schema).select("kept.*", "reports", *names)
