"""The similarity join compared with all pairs, on tables and on texts made up for the test."""

import random

import numpy as np
import pytest

from fieldlens.llm import similarity_join
from tests.llm import brute

SCHEMA = "doc_id long, text string, node string, label int"


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, "n", 0) for i, t in texts.items()], SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.group_similar_texts(docs).collect()}
    assert found == brute.components(texts, size=4)
    return found


def edited(base, share, rng):
    return " ".join(f"w{rng.random()}" if rng.random() < share else word for word in base)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_tables_equal_all_pairs(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    check(spark, {r.doc_id: r.text for r in rows})


def test_families_of_copies(spark, monkeypatch):
    """Copies at all distances, groups dealt into parts, and a passage that many texts share."""
    monkeypatch.setattr(similarity_join, "GROUP_SHINGLES", 600)
    monkeypatch.setattr(similarity_join, "TASK_QUERIES", 5)
    rng = random.Random(3)
    common = [f"common{i}" for i in range(30)]
    texts = []
    for family in range(6):
        base = [f"f{family}w{i}" for i in range(60 + 20 * family)]
        texts += [edited(base, share, rng) for share in (0, 0, 0.01, 0.01, 0.02, 0.02, 0.03, 0.04, 0.05) for _ in range(4)]
    texts += [" ".join([*common, *(f"t{i}x{j}" for j in range(rng.randrange(3, 40)))]) for i in range(60)]
    rng.shuffle(texts)
    found = check(spark, dict(enumerate(texts)))
    sizes = [list(c for _, c in found.values()).count(i) for i in found]
    assert max(sizes) > 8 and 1 in sizes


def test_odd_texts(spark):
    texts = [None, "", " \n", "a", "A", "a b c", "A b\tC", "a b c d", "É b c d", "é b c d", "x " * 5000, "X x x x"]
    check(spark, dict(enumerate(texts)))
    assert similarity_join.group_similar_texts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_rows_without_or_with_equal_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e", "", 0), (None, "A b c d e", "", 0), (5, "q r", "", 0), (5, "q r", "", 0), (None, "q r", "", 0)], SCHEMA)
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in similarity_join.group_similar_texts(docs).collect())
    assert found == [(0, 0), (0, 0), (0, 5), (5, 5), (5, 5)]


def test_group_finds_similar_members():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 60, 40).astype(np.uint64)) for _ in range(30)]
    group = similarity_join.TokenGroup(sets)
    for query in sets + [np.array([1000], np.uint64)]:
        want = [i for i, s in enumerate(sets) if 100 * len(set(s) & set(query)) >= 50 * len(set(s) | set(query))]
        assert group.similar(query, 50).tolist() == want
