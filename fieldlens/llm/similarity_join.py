"""N-gram Jaccard join: all texts whose four-word shingles mostly agree, found exactly.

Two sets can only be similar enough if they share one of their rarest shingles. Those that do
are partitioned into groups of similar sets, and the union of its members' shingles is stored for
each group. A set that shares too little with a group's union can't be similar to any member. So
only groups that may hold a new link are looked at, and only those that pass the bound are opened.

What is asked for are connected groups of texts. Hence equal sets count as one throughout, each
group first compares its own members, and later only sets and groups meet that no link has joined
yet. No similar pair is left out, unless its texts are known to be connected already.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.components import connected_components
from fieldlens.llm.tables import stored, text_key, text_of
from fieldlens.llm.word_arrays import Words, mixed, span_hashes, text_slices

SHINGLE = 4
# Shingles are counted in so many buckets. The counts only decide which ones are taken as rare.
BUCKET_BITS, SLICES = 18, 16
# A set has to share one in so many of its shingles, among its rarest ones.
RARE_PART = 20
# Shingles of a group's members together. Larger groups are dealt into parts.
GROUP_SHINGLES = 1 << 17
# Sets that one task compares with a group.
TASK_QUERIES = 4096


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles."""
    words = Words(texts, lower=True)
    windows = words.windows(SHINGLE)
    for begin, end in zip(words.first[:-1], words.first[1:]):
        if end - begin >= SHINGLE:
            yield np.unique(windows[begin : end - SHINGLE + 1])
        elif end > begin:
            yield span_hashes(words.hashes, np.array([begin]), np.array([end]))
        else:
            yield np.zeros(0, np.uint64)


def _fingerprint(shingles: np.ndarray) -> int:
    both = np.array([shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(shingles * shingles)], np.uint64)
    return int(mixed(mixed(both[:1]) + both[1:]).astype(np.int64)[0])


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def least_shared(size: int) -> int:
    """How many of its rarest shingles a set of this size must share to be looked at."""
    return size // RARE_PART + 1


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """As many of the rarest shingles as it takes to have ``least_shared`` in common with any
    similar set, which may lack all others."""
    n = len(shingles)
    order = np.argsort(counts[_buckets(shingles)], kind="stable")
    return shingles[order[: n - (percent * n + 99) // 100 + least_shared(n)]]


class TokenGroup:
    """Sets of one group, by shingle: which members have it."""

    def __init__(self, sets: list[np.ndarray]):
        tokens = np.concatenate(sets)
        order = np.argsort(tokens, kind="stable")
        self.sizes = np.array([len(s) for s in sets])
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.union, self.starts = np.unique(tokens[order], return_index=True)
        self.ends = np.append(self.starts[1:], len(tokens))

    def similar(self, query: np.ndarray, percent: int) -> np.ndarray:
        """The members that share ``percent`` of their union with the query, or more."""
        at = common_places(self.union, query)
        lengths = self.ends[at] - self.starts[at]
        places = np.repeat(self.starts[at] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(self.owners[places], minlength=len(self.sizes))
        return np.flatnonzero(100 * common >= percent * (len(query) + self.sizes - common))


def common_places(union: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Where values of the query are in the sorted union."""
    query = query[query <= union[-1]]
    at = np.searchsorted(union, query)
    return at[union[at] == query]


def _signed(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Per document its set's fingerprint and size, and the counts of all shingles by bucket."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "text_key", "node", "size", "slice", "counts"]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        ids = pa.null()
        for batch in text_slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text")))
            counts += np.bincount(_buckets(np.concatenate(sets)), minlength=len(counts))
            ids = batch.column("doc_id").type
            nodes = pa.array([_fingerprint(s) if len(s) else None for s in sets], pa.int64())
            nothing = [pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), nodes, pa.array([len(s) for s in sets], pa.int64()), *nothing], names)
        if counts.any():
            slices = pa.array([part.tobytes() for part in np.split(counts, SLICES)], pa.binary())
            nothing = [pa.nulls(SLICES, kind) for kind in (ids, pa.int64(), pa.int64(), pa.int64())]
            yield pa.RecordBatch.from_arrays([*nothing, pa.array(range(SLICES), pa.int32()), slices], names)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["slice", "counts"])

    rows = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    signed = stored(rows.mapInArrow(sign, f"doc_id {id_type}, text_key long, node long, size long, slice int, counts binary"), "shingled")
    parts = signed.where("slice is not null").select("slice", "counts").repartition("slice").mapInArrow(add, "slice int, counts binary")
    counts = np.zeros((SLICES, (1 << BUCKET_BITS) // SLICES), np.int64)
    for part in parts.collect():
        counts[part["slice"]] = np.frombuffer(part["counts"], np.int64)
    return signed.where("slice is null").drop("slice", "counts"), counts.ravel()


def _shared_tokens(docs: DataFrame, sets: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """``token, node, lead`` for rare shingles that different sets share; ``lead`` is one of them.

    Only sets (columns ``node, size``) that share enough of their rarest shingles are left.
    """
    # As large as there are buckets, whatever the input.
    known = docs.sparkSession.sparkContext.broadcast(counts)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [s for s in shingle_sets(batch.column("text")) if len(s)]
            tokens = [rarest(s, known.value, percent) for s in found]
            nodes = np.repeat(np.array([_fingerprint(s) for s in found], np.int64), [len(t) for t in tokens])
            flat = np.concatenate(tokens).astype(np.int64) if tokens else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(flat), pa.array(nodes)], ["token", "node"])

    def shared(places: DataFrame) -> DataFrame:
        leads = places.groupBy("token").agg(F.min("node").alias("lead"), F.max("node").alias("last")).where("lead != last")
        return places.select("token", "node").join(leads.drop("last"), "token")

    tokens = stored(docs.select("text").mapInArrow(rare, "token long, node long"), "rare-shingles")
    # Most shingles occur once. They go first, by a count that needs no node.
    repeated = stored(tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token"), "repeated-shingles")
    places = stored(tokens.join(repeated.hint("merge"), "token").distinct(), "token-places")
    places = stored(shared(places), "shared-places")
    enough = places.groupBy("node").agg(F.count("*").alias("n")).join(sets, "node").where(F.col("n") > F.floor(F.col("size") / RARE_PART))
    return stored(shared(places.join(stored(enough.select("node"), "likely-sets"), "node")), "likely-places")


def _sets_of(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, part, shingles`` for the given nodes (columns ``node, text_key, part``), from the texts."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [s.tobytes() for s in shingle_sets(batch.column("text"))]
            columns = [batch.column("node"), batch.column("part"), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "part", "shingles"])

    # Joins that fetch texts or sets are shuffled ones, so that plan and memory are the same at every size.
    texts = docs.select("text", text_key(F.col("text")).alias("text_key")).join(nodes.hint("merge"), "text_key")
    return texts.groupBy("node", "part").agg(F.first("text").alias("text")).mapInArrow(sets, "node long, part long, shingles binary")


def _in_groups(rows: DataFrame, visit: Callable[[Iterator[tuple]], Iterator[tuple[int, int]]]) -> DataFrame:
    """Pairs that ``visit`` yields for each group's rows ``member, node, label, shingles``, members
    first. Only ``visit`` decides what is held in memory."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def all_rows() -> Iterator[tuple]:
            for batch in batches:
                columns = [batch.column(i).to_pylist() for i in range(5)]
                yield from zip(*columns, (np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column(5)))

        found: list[tuple[int, int]] = []

        def batch_of() -> pa.RecordBatch:
            arrays = [pa.array([pair[i] for pair in found], pa.int64()) for i in (0, 1)]
            found.clear()
            return pa.RecordBatch.from_arrays(arrays, ["a", "b"])

        for _, group in groupby(all_rows(), key=lambda row: row[:2]):
            for pair in visit(row[2:] for row in group):
                found.append(pair)
                if len(found) == 10_000:
                    yield batch_of()
        yield batch_of()

    ordered = rows.select("part", "turn", "member", "node", "label", "shingles").repartition("part", "turn")
    return ordered.sortWithinPartitions("part", "turn", F.desc("member"), "node").mapInArrow(walk, "a long, b long")


def _open(percent: int, among_members: bool) -> Callable[[Iterator[tuple]], Iterator[tuple[int, int]]]:
    """Compare queries with all members of a group, or the members with each other. Of the links
    found, those are enough that join sets with different labels."""

    def visit(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        roots: dict[int, int] = {}

        def root(label: int) -> int:
            while (above := roots.setdefault(label, label)) != label:
                roots[label] = roots[above]
                label = above
            return label

        nodes, labels, sets, group = [], [], [], None

        def links(node: int, label: int, shingles: np.ndarray) -> Iterator[tuple[int, int]]:
            for i in group.similar(shingles, percent):
                ours, theirs = root(label), root(labels[i])
                if ours != theirs:
                    roots[ours] = theirs
                    yield node, nodes[i]

        for member, node, label, shingles in rows:
            if member:
                nodes.append(node)
                labels.append(label)
                sets.append(shingles)
                continue
            group = group or TokenGroup(sets)
            yield from links(node, label, shingles)
        if among_members and len(sets) > 1:
            group = TokenGroup(sets)
            for query in zip(nodes, labels, sets):
                yield from links(*query)

    return visit


def _bounded(percent: int) -> Callable[[Iterator[tuple]], Iterator[tuple[int, int]]]:
    """Queries that share enough with a group's union, which is the first row, to be similar to a
    member: their node and the group's number."""

    def visit(rows: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        _, part, _, union = next(rows)
        for _, node, _, shingles in rows:
            if 100 * len(common_places(union, shingles)) >= percent * len(shingles):
                yield node, part

    return visit


def _unions(members: DataFrame) -> DataFrame:
    """``part, shingles``: the union of all shingles of each group."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((part, s) for batch in batches for part, s in zip(batch.column(0).to_pylist(), batch.column(1)))
        for part, group in groupby(rows, key=lambda row: row[0]):
            union = np.unique(np.concatenate([np.frombuffer(s.as_buffer(), np.uint64) for _, s in group]))
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([union.tobytes()], pa.binary())], ["part", "shingles"])

    return members.select("part", "shingles").repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part long, shingles binary")


def _met(members: DataFrame, queries: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows for :func:`_in_groups`: each group with the queries (columns ``node, label, part``)
    that are to be compared with it, in several turns where they are many."""
    turns = F.ceil(F.count("*") / TASK_QUERIES).cast("int")
    asked = queries.groupBy("part").agg(turns.alias("turns"))
    groups = members.join(asked, "part").withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
    dealt = queries.join(asked, "part").join(sets.hint("merge"), "node").withColumn("turn", F.pmod(F.xxhash64("node"), "turns").cast("int"))
    columns = ("part", "turn", "node", "label", "shingles")
    return groups.select(F.lit(1).alias("member"), *columns).union(dealt.select(F.lit(0).alias("member"), *columns))


def similar_sets(docs: DataFrame, signed: DataFrame, counts: np.ndarray, percent: int) -> DataFrame:
    """``node, label`` for sets with links; sets that are connected have the same label."""
    known = signed.where("size > 0").groupBy("node").agg(F.min("text_key").alias("text_key"), F.first("size").alias("size"))
    known = stored(known, "distinct-sets")
    places = _shared_tokens(docs, known.select("node", "size"), counts, percent)
    # The group of a set is the lead with which it shares most.
    leads = places.groupBy("node", "lead").agg(F.count("*").alias("n")).groupBy("node").agg(F.max_by("lead", F.struct("n", "lead")).alias("lead"))
    nodes = stored(leads.join(known, "node"), "grouped-sets")
    parts = nodes.groupBy("lead").agg(F.ceil(F.sum("size") / GROUP_SHINGLES).alias("parts"))
    part = F.xxhash64("lead", F.pmod(F.xxhash64("node"), F.col("parts")))
    groups = stored(nodes.join(parts, "lead").select("node", "text_key", part.alias("part")), "groups")
    grouped_sets = stored(_sets_of(docs, groups), "shingle-sets")
    sets = grouped_sets.drop("part")

    alone = grouped_sets.select("part", F.lit(0).alias("turn"), F.lit(1).alias("member"), "node", F.col("node").alias("label"), "shingles")
    links = stored(_in_groups(alone, _open(percent, among_members=True)), "links")
    labels = connected_components(links)

    sizes = groups.groupBy("part").agg(F.count("*").alias("n_members"))
    groups = groups.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"), "part")
    groups = stored(groups.join(sizes, "part"), "labelled-groups")
    named = stored(places.select("token", "node").join(groups, "node"), "labelled-places")
    # Of two groups, the members of the smaller one are compared with the other.
    others = named.groupBy("token", F.struct("n_members", "part").alias("group")).agg(F.min("label").alias("least"), F.max("label").alias("most"))
    smaller = F.struct("n_members", "part") < F.col("group")
    new = (F.col("least") != F.col("label")) | (F.col("most") != F.col("label"))
    queries = named.join(others, "token").where(smaller & new).select("node", "label", F.col("group.part").alias("part")).distinct()
    queries = stored(queries, "queries")
    if queries.isEmpty():
        return labels
    asked = groups.join(queries.select("part").distinct(), "part", "left_semi").select("part", "node", "label")
    asked = asked.join(sets.hint("merge"), "node")
    unions = stored(_unions(asked), "token-groups").select("part", F.col("part").alias("node"), F.lit(None).cast("long").alias("label"), "shingles")
    likely = _in_groups(_met(unions, queries, sets), _bounded(percent))
    likely = stored(queries.join(likely.select(F.col("a").alias("node"), F.col("b").alias("part")), ["node", "part"]), "open-groups")
    more = stored(_in_groups(_met(asked, likely, sets), _open(percent, among_members=False)), "links")
    return labels if more.isEmpty() else connected_components(links.union(more))


def group_similar_texts(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents are linked if their sets of distinct shingles of four words, without regard to the
    case of A to Z, share ``percent`` of their union or more. ``component_id`` is the smallest id
    that can be reached by links. A text with fewer than four words is one shingle; a text
    without words, or null, is linked with nothing.

    Repeated rows are linked like other equal texts. Rows without an id link texts as others do,
    and have the smallest id of their group, or null if there is none. Other columns are ignored.
    """
    texts = docs.select(docs[doc_id].alias("doc_id"), text_of(docs, text).alias("text"))
    signed, counts = _signed(texts)
    labels = similar_sets(texts, signed, counts, percent)
    # One row per set, so that no copy of a frequent text takes part in the joins on labels.
    least = signed.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("least_id"), F.count("*").alias("copies"))
    grouped = least.join(labels, "node", "left").where("label is not null or copies > 1")
    grouped = stored(grouped.withColumn("label", F.coalesce("label", "node")), "similar-sets")
    smallest = grouped.groupBy("label").agg(F.min("least_id").alias("component_id"))
    verdicts = stored(grouped.join(smallest, "label").select("node", "component_id", F.lit(True).alias("grouped")), "verdicts")
    component = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.join(verdicts, "node", "left").select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))
