"""Near copies are dropped text by text, also where ids repeat."""

from fieldlens.llm.near_dedup import drop_near_duplicates


def test_each_text_of_a_reused_id_has_its_own_verdict(spark):
    long, other, third = (" ".join(f"{name}{i}" for i in range(60)) for name in ("a", "b", "c"))
    near = long + " end"
    rows = [(1, long, "x"), (2, near, "x"), (2, other, "y"), (3, third, "z"), (3, third, "z"), (None, long, "n"), (4, None, "e"), (4, None, "f"), (5, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = sorted((r.doc_id or 0, r.text or "") for r in kept.collect())
    assert found == sorted([(0, long), (1, long), (2, other), (3, third), (4, ""), (5, "")])
    assert drop_near_duplicates(docs.limit(0)).count() == 0
