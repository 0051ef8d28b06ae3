"""Dataset manifests compared with a plain tree of hashes."""

import pytest
from pyspark.sql import functions as F

from fieldlens.llm import manifest
from tests.llm import brute

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf int"


def rows_of(sizes):
    rows, at = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            rows.append((at * 7 % 1009, f"Text {at} é", lang, "a" if at % 3 else None, at, 0))
            at += 1
    return rows


@pytest.mark.parametrize(
    "sizes",
    [{"en": 1}, {"en": 8}, {None: 1, "": 2}, {"en": 73, "é": 9, None: 64, "z": 1}, {f"l{i}": 1 + i % 3 for i in range(11)}, {"en": 600}],
    ids=["one row", "one run", "small groups", "uneven groups", "many groups", "three levels"],
)
def test_proofs_equal_a_plain_tree(spark, sizes, monkeypatch):
    monkeypatch.setattr(manifest, "BLOCK_BITS", 4)
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, SCHEMA)
    received = docs.withColumn("received", F.when(F.col("n_chars") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    found = manifest.prove_rows(received, "received").collect()
    want = brute.manifest([dict(zip(docs.columns, r)) for r in rows])
    assert sorted(tuple(r)[:5] for r in found) == sorted(want)
    changed = {r[0] for r in rows if r[4] % 5 == 0}
    for row in found:
        assert row.verified == (row.folded_root == row.root) == (row.doc_id not in changed)


def test_nulls_and_repeated_rows(spark):
    rows = [(None, None, None, None, None, 1), (3, "A", "en", "s", 1, 1), (3, "A", "en", "s", 1, 1), (None, "A", "en", "s", 1, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest.prove_rows(docs.withColumn("received", F.col("text")), "received").collect()
    want = brute.manifest([dict(zip(docs.columns, r)) for r in rows])
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(want, key=str)
    assert all(r.verified for r in found)


def test_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA + ", received string")
    assert manifest.prove_rows(docs, "received").collect() == []


def test_row_limit_of_the_session_stays(spark):
    before = spark.conf.get(manifest.ROW_LIMIT)
    docs = spark.createDataFrame(rows_of({"en": 9}), SCHEMA)
    manifest.prove_rows(docs.withColumn("received", F.col("text")), "received")
    assert spark.conf.get(manifest.ROW_LIMIT) == before
