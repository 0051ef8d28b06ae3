"""Merkle manifest of a dataset: one hash that vouches for every row, and a proof for each.

Rows are leaves. In each group, such as a language, every eight neighbouring nodes get a parent
that hashes their hashes, until one node remains; the groups' roots then form a tree of the same
kind. The built levels are stored as rows that name their parent.

To check a copy of the data, a recursive query climbs from each row of the copy to the root. In
every step it joins the parent, notes the hashes of the siblings, and folds them with its own.
Only an unchanged row arrives at the root's hash, and who knows that hash needs nothing but the
row and the siblings to see it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldlens.llm.tables import numbered, stored

FAN_BITS = 3
FAN = 1 << FAN_BITS
# A node's number is its level in the upper bits, and the position of its first leaf below. The
# tree of the groups' roots has levels of its own.
LEVEL_BITS = 50
TOP = 40
# Near the root, one node is the parent of very many. It is joined once for each block of
# 2 ** BLOCK_BITS leaves, so that no task has to take all rows below a node.
BLOCK_BITS = 12

ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# Leaves of one run have all siblings in common but the first ones. So only one of them, which
# leads, notes those for its run.
CLIMB = """
WITH RECURSIVE climb AS (
  SELECT position, run, leads, block, parent, place, hash AS folded, 0 AS step,
         CAST(NULL AS BINARY) AS siblings, CAST(NULL AS BINARY) AS subroot
  FROM {leaves}
  UNION ALL
  SELECT /*+ MERGE(n) */ c.position, c.run, c.leads, c.block, n.parent, n.place,
         unhex(sha2(array_join(transform(n.children, (h, i) -> lower(hex(IF(i = c.place, c.folded, h)))), ''), 256)),
         c.step + 1,
         IF(c.leads OR c.step = 0, unhex(array_join(transform(filter(n.children, (h, i) -> i != c.place), h -> hex(h)), '')), NULL),
         IF(n.joins_groups, n.children[c.place], NULL)
  FROM climb c JOIN {nodes} n ON c.parent = n.node AND c.block = n.block
)
SELECT position, run, step, folded, siblings, subroot FROM climb
"""


def digest_of(values: Sequence[Column]) -> Column:
    """SHA-256 of the values in order: ``-`` for null, else length in bytes, colon and value."""
    texts = [v.cast("string") for v in values]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _with_parent(nodes: DataFrame, level: int, n_groups: int) -> DataFrame:
    """Add ``parent`` and ``place`` below it to nodes ``at`` of ``level`` in their group."""
    size = FAN**level
    last = F.col("group_size") <= size
    own = F.lit((level + 1) << LEVEL_BITS) + F.col("group_start") + F.shiftleft(F.shiftright("at", FAN_BITS), FAN_BITS * (level + 1))
    above = F.lit((TOP + 1) << LEVEL_BITS) + F.shiftleft(F.shiftright("group_at", FAN_BITS), FAN_BITS)
    return nodes.withColumns({
        "parent": F.when(~last, own).when(F.lit(n_groups > 1), above),
        "place": F.when(last, F.col("group_at")).otherwise(F.col("at")).bitwiseAND(FAN - 1).cast("int"),
    })


def _parents(nodes: DataFrame, *kept: str) -> DataFrame:
    """The parents of all given nodes, with the range of leaves below them."""
    return nodes.groupBy(F.col("parent").alias("node")).agg(
        F.sort_array(F.collect_list(F.struct("place", "hash"))).alias("run"),
        F.min("since").alias("since"), F.max("until").alias("until"),
        *(F.min(c).alias(c) for c in kept),
    ).withColumn("children", F.col("run.hash")).drop("run").withColumn("hash", F.unhex(F.sha2(F.array_join(F.transform("children", _hex), ""), 256)))


def _levels(leaves: DataFrame, largest: int, n_groups: int) -> Iterator[DataFrame]:
    """All nodes above the leaves, level by level: first those of the groups, then the top ones."""
    of_group = ("group_start", "group_size", "group_at")
    first_top = (TOP + 1) << LEVEL_BITS
    current, level, subroots = leaves, 0, []
    while True:
        subroots.append(current.where(F.col("parent") >= first_top).select("parent", "place", "hash", "since", "until"))
        if FAN**level >= largest:
            break
        level += 1
        above = _parents(current.where(F.col("parent") < first_top), *of_group)
        position = F.col("node").bitwiseAND((1 << LEVEL_BITS) - 1) - F.col("group_start")
        current = stored(_with_parent(above.withColumn("at", F.shiftright(position, FAN_BITS * level)), level, n_groups), "tree-level")
        yield current
    if n_groups < 2:
        return
    current = subroots[0]
    for more in subroots[1:]:
        current = current.union(more)
    width, level = n_groups, 0
    while width > 1:
        level, width = level + 1, -(-width // FAN)
        at = F.shiftright(F.col("node").bitwiseAND((1 << LEVEL_BITS) - 1), FAN_BITS * level)
        parent = F.lit((TOP + level + 1) << LEVEL_BITS) + F.shiftleft(F.shiftright(at, FAN_BITS), FAN_BITS * (level + 1))
        current = stored(
            _parents(current).withColumns({"parent": F.when(F.lit(width > 1), parent), "place": at.bitwiseAND(FAN - 1).cast("int")}),
            "tree-level",
        )
        yield current


@contextmanager
def _any_number_of_rows(spark: SparkSession) -> Iterator[None]:
    """Let recursive queries return more rows than the session's limit, which is a million."""
    before = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        yield
    finally:
        spark.conf.set(ROW_LIMIT, before)


def prove_rows(
    docs: DataFrame,
    received: str,
    *,
    text: str = "text",
    doc_id: str = "doc_id",
    group: str = "lang",
    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
) -> DataFrame:
    """Hash ``docs`` into a tree and check the copy whose texts are in the column ``received``.

    One row per document: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.
    ``leaf``, the group's ``subroot`` and ``root`` describe the original; ``proof_sha256`` is the
    digest of all siblings from the leaf's up to those of its group. ``folded_root`` is what the
    received row leads to.

    ``fields`` are hashed as they are, null included. Leaves are ordered by ``doc_id``, null
    first, and by hash where it repeats; repeated rows are leaves of their own. Null is a group
    like others and comes first. A single row is its own root and has an empty proof. No rows
    give no rows. Other columns are ignored.
    """
    values = [docs[c] for c in fields]
    leaf = digest_of(values)
    found = digest_of([docs[received] if c == text else docs[c] for c in fields])
    hashed = stored(
        docs.select(
            docs[doc_id].alias("doc_id"),
            docs[group].cast("string").alias("group"),
            leaf.alias("leaf"),
            F.when(~docs[text].eqNullSafe(docs[received]), found).alias("found"),
        ),
        "leaves",
    )
    ordered = numbered(hashed, "group", "doc_id", "leaf")
    groups = ordered.groupBy("group").agg(F.min("position").alias("group_start"), F.count("*").alias("group_size"))
    groups = stored(numbered(groups, "group_start").withColumnRenamed("position", "group_at").withColumnRenamed("group", "name"), "groups")
    n_groups, largest = groups.agg(F.count("*"), F.max("group_size")).first()

    leaves = ordered.join(groups, ordered["group"].eqNullSafe(groups["name"])).withColumns({
        "at": F.col("position") - F.col("group_start"),
        "hash": F.col("leaf"),
        "since": F.col("position"),
        "until": F.col("position"),
    })
    leaves = stored(_with_parent(leaves, 0, n_groups).drop("group", "name", "leaf"), "linked-leaves")
    nodes, root = None, leaves
    for root in _levels(leaves, largest or 0, n_groups):
        rows = root.select("node", "parent", "place", "children", "since", "until")
        nodes = rows if nodes is None else nodes.union(rows)
    top = root.where("parent is null").select("hash").first()
    whole = F.lit(bytes(top["hash"]) if top else None).cast("binary")

    # A group's only row has no run of its own.
    alone = F.col("group_size") == 1
    run = F.when(alone, -1 - F.col("position")).otherwise(F.col("parent")).alias("run")
    claims = leaves.select("position", run, (alone | (F.col("place") == 0)).alias("leads"), F.shiftright("position", BLOCK_BITS).alias("block"), "parent", "place", F.coalesce("found", "hash").alias("hash"))
    if nodes is None:
        nothing = F.lit(None).cast("binary")
        steps = claims.select("position", "run", F.lit(0).alias("step"), F.col("hash").alias("folded"), nothing.alias("siblings"), nothing.alias("subroot"))
    else:
        blocks = F.sequence(F.shiftright("since", BLOCK_BITS), F.shiftright("until", BLOCK_BITS))
        joins_groups = F.shiftright("node", LEVEL_BITS) == TOP + 1
        nodes = nodes.select("node", "parent", "place", "children", joins_groups.alias("joins_groups"), F.explode(blocks).alias("block"))
        steps = docs.sparkSession.sql(CLIMB, leaves=claims, nodes=stored(nodes, "tree"))

    ids = leaves.select("position", run, "doc_id", F.col("hash").alias("leaf"))
    # A run has eight rows at most, so both steps can follow one exchange.
    proofs = steps.unionByName(ids, allowMissingColumns=True).repartition("run").groupBy("run", "position").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("leaf").alias("leaf"),
        F.coalesce(F.max("subroot"), whole).alias("subroot"),
        F.max_by("folded", "step").alias("folded"),
        F.max(F.when(F.col("step") == 1, F.col("siblings"))).alias("first"),
        F.sort_array(F.collect_list(F.when((F.col("step") > 1) & F.col("siblings").isNotNull(), F.struct("step", "siblings")))).alias("further"),
    )
    above = F.max(F.array_join(F.transform("further.siblings", _hex), "")).over(Window.partitionBy("run"))
    proof = F.unhex(F.sha2(F.concat(F.coalesce(_hex(F.col("first")), F.lit("")), above), 256))
    with _any_number_of_rows(docs.sparkSession):
        proofs = stored(proofs.select("doc_id", "leaf", "subroot", "folded", proof.alias("proof")), "proofs")
    return proofs.select(
        "doc_id",
        _hex(F.col("leaf")).alias("leaf"),
        _hex(F.col("subroot")).alias("subroot"),
        _hex(whole).alias("root"),
        _hex(F.col("proof")).alias("proof_sha256"),
        _hex(F.col("folded")).alias("folded_root"),
        (F.col("folded") == whole).alias("verified"),
    )
