"""Substring dedup: passages that occur more than once are removed everywhere.

Texts are read as paths through a de Bruijn graph of word k-mers. Of all k-mers only anchors
are kept: the one with the smallest hash in each window, so every window has an anchor, and
equal windows have the same. Consecutive anchors are joined by an edge that stands for all
words in between. Where a repeated anchor always goes on by the same edge, and the next is
always reached by it, the path does not branch: such paths are compacted, and all they cover
is repeated as a whole. Only windows with a repeated anchor outside of compacted paths, near
the ends of repeated passages, are compared one by one by their place in the source.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.tables import stored, text_key, text_of
from fieldlens.llm.word_arrays import Words, span_hashes, text_slices

ANCHOR = 8


def anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each window of words, the place of its anchor; ``hashes`` has all k-mers in order."""
    span = window - ANCHOR + 1
    if len(hashes) < span:
        return np.zeros(0, int)
    views = np.lib.stride_tricks.sliding_window_view(hashes, span)
    return views.argmin(axis=1) + np.arange(len(views))


def _texts_with_windows(words: Words, window: int) -> Iterator[tuple[int, int, int]]:
    for i, (begin, end) in enumerate(zip(words.first[:-1], words.first[1:])):
        if end - begin >= window:
            yield i, begin, end


def _edges(texts: DataFrame, window: int) -> DataFrame:
    """``text_key, at, anchor, before, after``: each anchor with hashes of the words up to the
    end of the next anchor, and from the previous one on; 0 at the ends of a text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = Words(batch.column("text"))
            kmers = words.windows(ANCHOR)
            keys = np.asarray(batch.column("text_key"))
            parts = []
            for i, begin, end in _texts_with_windows(words, window):
                at = np.unique(anchors(kmers[begin : end - ANCHOR + 1], window)) + begin
                edges = span_hashes(words.hashes[begin:end], at[:-1] - begin, at[1:] + ANCHOR - begin)
                none = np.zeros(1, np.uint64)
                parts.append(
                    np.stack([np.full(len(at), keys[i]), at - begin, *(x.astype(np.int64) for x in (kmers[at], np.concatenate([none, edges]), np.concatenate([edges, none])))])
                )
            columns = np.concatenate(parts, axis=1) if parts else np.zeros((5, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["text_key", "at", "anchor", "before", "after"])

    return texts.mapInArrow(read, "text_key long, at long, anchor long, before long, after long")


def _repeated_windows(texts: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """``text_key, at, passage`` for windows with a repeated anchor that no path covers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = Words(batch.column("text"))
            kmers = words.windows(ANCHOR)
            keys = np.asarray(batch.column("text_key"))
            parts = []
            for i, begin, end in _texts_with_windows(words, window):
                repeated = np.zeros(end - begin, bool)
                repeated[np.array(batch.column("anchors")[i].as_py(), int)] = True
                open_ = repeated[anchors(kmers[begin : end - ANCHOR + 1], window)]
                for first, last in batch.column("paths")[i].as_py():
                    open_[first : max(first, last - window + 1)] = False
                at = np.flatnonzero(open_)
                hashes = span_hashes(words.hashes[begin:end], at, at + window)
                parts.append(np.stack([np.full(len(at), keys[i]), at, hashes.astype(np.int64)]))
            columns = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["text_key", "at", "passage"])

    rows = texts.join(paths, "text_key").select("text_key", "text", "anchors", F.transform("paths", lambda p: F.array(p["first"], p["last"])).alias("paths"))
    return rows.mapInArrow(read, "text_key long, at long, passage long")


def _compacted(places: DataFrame, window: int) -> DataFrame:
    """Per text: the places of repeated anchors, and the compacted paths through them as first
    word and the word after the last."""
    places = places.groupBy("text_key").agg(
        F.sort_array(F.collect_set(F.struct("at", "one_way_out", "one_way_in", "before", "after"))).alias("steps")
    )

    def extend(path, step):
        joined = path["open"] & step["one_way_in"] & (path["after"] == step["before"]) & (step["before"] != 0)
        done = F.when(joined | (path["last"] - path["first"] < window), path["done"]).otherwise(
            F.concat(path["done"], F.array(F.struct(path["first"].alias("first"), path["last"].alias("last"))))
        )
        return F.struct(
            done.alias("done"),
            F.when(joined, path["first"]).otherwise(step["at"]).alias("first"),
            (step["at"] + ANCHOR).alias("last"),
            step["one_way_out"].alias("open"),
            step["after"].alias("after"),
        )

    zero = F.lit(0).cast("long")
    start = F.struct(
        F.array().cast("array<struct<first:long,last:long>>").alias("done"), zero.alias("first"), zero.alias("last"), F.lit(False).alias("open"), zero.alias("after")
    )
    end = F.struct(zero.alias("at"), F.lit(False).alias("one_way_out"), F.lit(False).alias("one_way_in"), zero.alias("before"), zero.alias("after"))
    paths = F.aggregate(F.concat("steps", F.array(end)), start, extend, lambda path: path["done"])
    return places.select("text_key", F.col("steps.at").alias("anchors"), paths.alias("paths"))


def repeated_spans(docs: DataFrame, text: str, window: int) -> DataFrame:
    """``text_key, spans``: stretches of words, as first and end, that repeated windows cover."""
    texts = docs.select(text_of(docs, text).alias("text")).select("text", text_key(F.col("text")).alias("text_key"))
    edges = _edges(texts, window)
    graph = edges.groupBy("anchor").agg(
        F.count("*").alias("n"),
        (F.min("after") == F.max("after")).alias("one_way_out"),
        (F.min("before") == F.max("before")).alias("one_way_in"),
    )
    graph = stored(graph.where("n > 1").drop("n"), "repeated-anchors")
    paths = stored(_compacted(edges.join(graph, "anchor"), window), "paths")
    windows = stored(_repeated_windows(texts, paths, window), "open-windows")
    repeated = stored(windows.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1").select("passage"), "repeated-windows")
    single = windows.join(repeated, "passage").select("text_key", F.col("at").alias("first"), (F.col("at") + window).alias("end"))
    long = paths.select("text_key", F.explode("paths").alias("path")).select("text_key", "path.first", F.col("path.last").alias("end"))
    covered = single.union(long).groupBy("text_key").agg(F.collect_set(F.struct("first", "end")).alias("spans"))
    return stored(covered, "repeated-spans")


def remove_repeated_passages(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept_text``.

    A word is removed if it lies in ``window`` consecutive words that also start anywhere else,
    in the same document or another. ``kept_text`` has the other words, joined by one space.
    Passages are judged on the input, not on what is left of it. Null texts have no words.
    Repeated rows are copies of each other, so all their long passages go. Other columns are ignored.
    """
    if window <= ANCHOR:
        raise ValueError(f"window must be over {ANCHOR}")
    id_type = docs.schema[doc_id].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            counts, removed, kept = [], [], []
            for value, spans in zip(batch.column("text"), batch.column("spans")):
                words = value.as_py().encode().split()
                counts.append(len(words))
                if spans.is_valid:
                    keep = np.ones(len(words), bool)
                    for first, end in spans.as_py():
                        keep[first:end] = False
                    words = list(compress(words, keep.tolist()))
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            columns = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_removed", "kept_text"])

    spans = repeated_spans(docs, text, window).select("text_key", F.transform("spans", lambda s: F.array(s["first"], s["end"])).alias("spans"))
    rows = docs.select(docs[doc_id].alias("doc_id"), text_of(docs, text).alias("text"))
    rows = rows.withColumn("text_key", text_key(F.col("text"))).join(spans, "text_key", "left")
    return rows.select("doc_id", "text", "spans").mapInArrow(cut, f"doc_id {id_type}, n_words long, n_removed long, kept_text string")
