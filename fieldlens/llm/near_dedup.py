"""MinHash near-dedup: groups of documents whose five-word shingles mostly agree.

A signature of minimal hashes is cut into bands, and documents that agree in a whole band are
candidates. Candidates are compared in batches of signature positions. After each batch the
posterior distribution of their similarity, given the matches so far, tells whether it may
still reach the threshold; if that has become less likely than the chosen miss probability,
the pair is dropped. Survivors are confirmed on their full shingle sets.

Documents with the same set are one node throughout. In a band that many documents share, each
is first confirmed with its smallest partner, which is nearly the same one in all bands. Further
pairs are only looked at between documents that the confirmed links have not yet joined. So large
groups of copies take few confirmations, and no link that could join two groups is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.components import connected_components
from fieldlens.llm.tables import stored, text_key, text_of
from fieldlens.llm.word_arrays import Words, mixed, span_hashes, text_slices

SHINGLE = 5
BANDS, ROWS = 24, 6
# Signature positions after which the posterior is looked at. Those of the bands come first.
CHECKPOINTS = (24, 48, 96, 144, 256, 512)
MISS = 1e-4
# Members of a band compared in one group. A larger band is dealt into blocks, and its groups
# are pairs of blocks, so a task's memory stays bounded.
GROUP = 2000
# Pairs of a group that the first round confirms besides those with smallest partners.
FIRST_PAIRS = 16
# Pairs per member that the second round confirms; each further round takes eight times as many.
NEXT_PAIRS = 2

_random = np.random.default_rng(5)
_FACTORS = _random.integers(0, 2**31, (CHECKPOINTS[-1], 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, (CHECKPOINTS[-1], 1), dtype=np.uint32)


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


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimal hash of the set under each of the fixed random orders."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(CHECKPOINTS[-1], 2**32 - 1, np.uint32)
    for begin in range(0, len(low), 1024):
        np.minimum(least, (low[begin : begin + 1024] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """For each row of minimal hashes, a 64-bit key of each band's hashes and its number."""
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signatures), 1))
    for place in range(ROWS):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + signatures[:, place : BANDS * ROWS : ROWS])
    return keys


@cache
def least_matches(threshold: float, miss: float = MISS) -> tuple[int, ...]:
    """At each checkpoint, the matches that a pair needs to stay.

    With a uniform prior, the similarity after m matches of n has a beta posterior, and the
    chance that it is above t equals that of at most m successes in n + 1 trials of chance t.
    """
    needed = []
    for n in CHECKPOINTS:
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return tuple(needed)


def likely_pairs(signatures: np.ndarray, sizes: np.ndarray, earlier: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Positions of all pairs that survive every batch, and how many of them lead.

    Those between a member and the smallest one that seems to reach the threshold with it come
    first, then the others, likeliest first. ``signatures`` has the low byte of each minimal
    hash, and ``earlier`` the full keys of all bands before the group's own. A pair that shares
    one of those is left to that band. The smaller set must be large enough for the threshold.
    """
    n, left, right, matches = len(sizes), [], [], []
    partner = np.full(n, n)
    step = max(1, 100_000 // n)
    for begin in range(0, n - 1, step):
        a, b = np.triu_indices(min(step, n - begin), 1, n - begin)
        a, b = a + begin, b + begin
        keep = np.minimum(sizes[a], sizes[b]) >= threshold * np.maximum(sizes[a], sizes[b])
        a, b = a[keep], b[keep]
        count = np.zeros(len(a), np.int32)
        for before, end, needed in zip((0, *CHECKPOINTS), CHECKPOINTS, least_matches(threshold)):
            at = slice(before, end)
            count += (signatures[a, at] == signatures[b, at]).sum(axis=1, dtype=np.int32)
            keep = count >= needed
            a, b, count = a[keep], b[keep], count[keep]
        alike = count >= threshold * CHECKPOINTS[-1]
        np.minimum.at(partner, b[alike], a[alike])
        np.minimum.at(partner, a[alike], b[alike])
        first = ~(earlier[a] == earlier[b]).any(axis=1)
        left.append(a[first])
        right.append(b[first])
        matches.append(count[first])
    if not left:
        return np.zeros(0, int), np.zeros(0, int), 0
    a, b = np.concatenate(left), np.concatenate(right)
    leading = (partner[a] == b) | (partner[b] == a)
    order = np.lexsort((b, a, -np.concatenate(matches), ~leading))
    return a[order], b[order], int(leading.sum())


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with equal first two columns, which may span batches."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([np.asarray(batch.column(0)), np.asarray(batch.column(1))])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            key = tuple(keys[:, begin])
            if waiting and key != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(begin, end - begin))
            last = key
    if waiting:
        yield pa.Table.from_batches(waiting)


def _pairs_of_round(members: DataFrame, threshold: float, round_: int) -> DataFrame:
    """Compare within groups. Rows: ``key, a, b`` for pairs to confirm now, and ``key, a`` with
    ``b`` null for members with pairs left for a later round."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            key, a, b, later = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(key), pa.array(a), pa.array(b, mask=later.astype(bool))], ["key", "a", "b"])

        for group in _groups(batches):
            if group.num_rows < 2:
                continue
            nodes, labels, sizes = (np.asarray(group.column(c)) for c in ("node", "label", "size"))
            signatures = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint8).reshape(-1, CHECKPOINTS[-1])
            earlier = np.array(group.column("earlier").to_pylist(), np.int64).reshape(len(nodes), -1)
            a, b, leading = likely_pairs(signatures, sizes, earlier, threshold)
            ends = [leading + FIRST_PAIRS + NEXT_PAIRS * len(nodes) * (8**r - 1) // 7 for r in (round_ - 1, round_) if r >= 0]
            begin, end = ends if round_ else (0, *ends)
            apart = labels[a] != labels[b]
            key = group.column("key")[0].as_py()
            now = np.flatnonzero(apart[begin:end]) + begin
            rest = np.flatnonzero(apart[end:]) + end
            later = np.unique(np.concatenate([nodes[a[rest]], nodes[b[rest]]]))
            for x, y, flag in ((nodes[a[now]], nodes[b[now]], 0), (later, later, 1)):
                if len(x):
                    found.append(np.stack([np.full(len(x), key), np.minimum(x, y), np.maximum(x, y), np.full(len(x), flag)]))
            if len(found) > 1000:
                yield rows()
        yield rows()

    grouped = members.repartition("key", "block").sortWithinPartitions("key", "block", "node")
    return grouped.mapInArrow(compare, "key long, a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets share ``percent`` of their union or more."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(confirm, "a long, b long")


def _signed(docs: DataFrame) -> DataFrame:
    """Per document: its set's fingerprint as ``node``, the set's size, and the signature."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text")))
            sizes = np.array([len(s) for s in sets])
            empty = sizes == 0
            least = np.stack([signature(s) for s in sets])
            sums = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64)
            mixes = np.array([np.bitwise_xor.reduce(s * s) for s in sets], np.uint64)
            nodes = mixed(mixed(sums) + mixes).astype(np.int64)
            bands = pa.FixedSizeListArray.from_arrays(pa.array(band_keys(least).astype(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
            low = pa.array([row.tobytes() for row in (least & 255).astype(np.uint8)], pa.binary())
            columns = [pa.array(nodes, mask=empty), pa.array(sizes), bands, low]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), *columns], ["doc_id", "text_key", "node", "size", "bands", "signature"])

    rows = docs.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    return rows.mapInArrow(sign, f"doc_id {id_type}, text_key long, node long, size long, bands array<long>, signature binary")


def _full_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, shingles`` for the given nodes (columns ``node, text_key``), from the texts."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [s.tobytes() for s in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())], ["node", "shingles"])

    # Always a shuffled join, so that plan and memory are the same at every size.
    texts = docs.select("text", text_key(F.col("text")).alias("text_key")).join(nodes.hint("merge"), "text_key")
    return texts.groupBy("node").agg(F.first("text").alias("text")).mapInArrow(sets, "node long, shingles binary")


def _verdicts(docs: DataFrame, doc_id: str, text: str, percent: int) -> DataFrame:
    """The rows of :func:`group_near_duplicates`, each with the ``text_key`` of its text."""
    texts = docs.select(docs[doc_id].alias("doc_id"), text_of(docs, text).alias("text"))
    signed = stored(_signed(texts), "signatures")
    nodes = stored(
        signed.where("size > 0").groupBy("node").agg(
            F.min("doc_id").alias("least_id"), F.count("*").alias("copies"), F.min("text_key").alias("text_key"),
            F.first("size").alias("size"), F.first("bands").alias("bands"), F.first("signature").alias("signature"),
        ),
        "distinct-sets",
    )
    in_bands = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = stored(in_bands.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "shared-bands")
    # Signatures are wide, so they are joined to the few rows in shared bands only.
    placed = stored(in_bands.join(shared, "key"), "band-places")
    wide = nodes.select("node", "size", "signature", "bands")
    members = stored(placed.join(wide, "node").withColumn("earlier", F.slice("bands", F.lit(1), F.col("band"))).drop("bands"), "band-members")

    links, labels, sets, round_ = None, None, None, 0
    while True:
        if labels is None:
            current = members.withColumn("label", F.col("node"))
        else:
            named = members.join(labels.withColumnRenamed("label", "known"), "node", "left")
            current = named.withColumn("label", F.coalesce("known", "node")).drop("known")
        blocks = F.ceil(F.col("members") * 2 / GROUP).cast("int")
        own = F.pmod(F.xxhash64("node"), blocks).cast("int")
        pairs_of_blocks = F.transform(
            F.sequence(F.lit(0), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other)
        )
        dealt = F.when(F.col("members") <= GROUP, F.array(F.lit(0))).otherwise(pairs_of_blocks)
        current = current.select("key", F.explode(dealt).alias("block"), "node", "label", "size", "earlier", "signature")
        found = stored(_pairs_of_round(current, percent / 100, round_), "candidates")
        if sets is None:
            involved = found.select(F.explode(F.array("a", "b")).alias("node")).where("node is not null").distinct()
            sets = stored(_full_sets(texts, stored(nodes.join(involved, "node").select("node", "text_key"), "involved")), "full-sets")
        new = stored(_confirmed(found.where("b is not null").select("a", "b").distinct(), sets, percent), "links")
        if links is None or not new.isEmpty():
            links = new if links is None else links.union(new)
            labels = connected_components(links)
        open_keys = found.where("b is null").select("key").distinct()
        if open_keys.isEmpty():
            break
        members = stored(members.join(open_keys, "key", "left_semi"), "band-members")
        round_ += 1

    grouped = nodes.join(labels, "node", "left").select("node", "least_id", F.coalesce("label", "node").alias("label"), "copies", F.col("label").isNotNull().alias("linked"))
    grouped = stored(grouped.where("linked or copies > 1"), "groups")
    smallest = stored(grouped.groupBy("label").agg(F.min("least_id").alias("component_id")), "group-ids")
    verdicts = stored(grouped.join(smallest, "label").select("node", "component_id", F.lit(True).alias("grouped")), "verdicts")
    component = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.select("doc_id", "text_key", "node", "size").join(verdicts, "node", "left").select(
        "doc_id",
        "text_key",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def group_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", percent: int = 85) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked if their sets of distinct shingles of five lower-case words share
    ``percent`` of their union or more, and grouped by links. ``component_id`` is the smallest
    id in the group, and that document is ``kept``. A text with fewer than five words is one
    shingle. A text without words, or null, is linked with nothing.

    Rows without an id join groups, but represent none unless all of the group lack one; then
    all are kept. Rows that repeat an id share its verdict if their texts agree.
    """
    return _verdicts(docs, doc_id, text, percent).drop("text_key")


def drop_near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """The documents without those that a smaller id of the same group stands for; all columns
    are kept.

    Rows without an id stay. Where an id is reused for another text, each text has its own
    verdict. Of rows that repeat both id and text, one stays, whatever their other columns hold.
    """
    verdicts = stored(_verdicts(docs, doc_id, text, percent).where("doc_id is not null").select("doc_id", "text_key", "kept"), "kept")
    listed = verdicts.groupBy(F.col("doc_id").alias("listed_id"), F.col("text_key").alias("listed_key")).agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    listed = stored(listed.where("not kept or rows > 1"), "dropped")
    same = (docs[doc_id] == listed["listed_id"]) & (text_key(text_of(docs, text)) == listed["listed_key"])
    others = docs.join(listed, same, "left_anti")
    repeated = listed.where("kept")
    if repeated.isEmpty():
        return others
    again = docs.join(repeated, same, "left_semi").withColumn("text_key_", text_key(text_of(docs, text)))
    return others.unionByName(again.dropDuplicates([doc_id, "text_key_"]).drop("text_key_"))
