from pyspark.ml.feature import StringIndexer

from fieldlens.operators.indexing import apply_label_dictionary, fit_label_dictionary, index_labels

LABELS = [("No",), ("No",), ("No",), ("Yes",), ("NA",), (None,)]


def test_dictionary_order(spark):
    df = spark.createDataFrame(LABELS, "rain string")
    got = {r["label"]: (r["label_index"], r["label_count"]) for r in fit_label_dictionary(df, ["rain"]).collect()}
    assert got == {"No": (0.0, 3), "NA": (1.0, 1), "Yes": (2.0, 1)}


def test_apply_keeps_nulls_and_unseen(spark):
    df = spark.createDataFrame(LABELS, "rain string")
    later = spark.createDataFrame([("Maybe",), (None,), ("Yes",), (" Yes",)], "rain string")
    got = [r["rainIndex"] for r in index_labels(later, ["rain"], fit_on=df).collect()]
    assert got == [3.0, 3.0, 2.0, 3.0]


def test_matches_spark_ml_string_indexer(spark):
    rows = [("b",), ("a",), ("c",), ("b",), ("a",), (None,), ("d",), ("yes",), ("Yes",)]
    df = spark.createDataFrame(rows, "s string")
    ours = [r["sIndex"] for r in index_labels(df, ["s"]).collect()]
    model = StringIndexer(inputCol="s", outputCol="sIndex", handleInvalid="keep", stringOrderType="frequencyDesc").fit(df)
    theirs = [r["sIndex"] for r in model.transform(df).collect()]
    assert ours == theirs


def test_join_path_for_large_dictionaries(spark, monkeypatch):
    import fieldlens.operators.indexing as indexing

    monkeypatch.setattr(indexing, "INLINE_LABEL_LIMIT", 1)
    df = spark.createDataFrame(LABELS, "rain string")
    dictionary = fit_label_dictionary(df, ["rain"])
    got = sorted((r["rain"] or "", r["rainIndex"]) for r in apply_label_dictionary(df, dictionary, ["rain"]).collect())
    assert got == [("", 3.0), ("NA", 1.0), ("No", 0.0), ("No", 0.0), ("No", 0.0), ("Yes", 2.0)]


def test_sorted_numbering_path_matches_window(spark, monkeypatch):
    import random

    import fieldlens.operators.ranks as ranks

    rng = random.Random(4)
    rows = [(rng.choice(["a", "b", "c"]), f"L{rng.randint(0, 60)}") for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, lab string").repartition(5)
    by_window = sorted(tuple(r) for r in fit_label_dictionary(df, ["g", "lab"]).collect())
    monkeypatch.setattr(ranks, "SINGLE_TASK_ROWS", 0)
    by_sort = sorted(tuple(r) for r in fit_label_dictionary(df, ["g", "lab"]).collect())
    assert by_window == by_sort


def test_dictionary_drift_against_brute_force(spark):
    from collections import Counter

    from fieldlens.operators.indexing import dictionary_drift

    before_rows = ["No", "No", "Yes", "NA", "NA", "NA", None]
    after_rows = ["No", "No", "No", "Yes", "Yes", "yes"]

    def ranks(values):
        counts = Counter(v for v in values if v is not None)
        ordered = sorted(counts, key=lambda v: (-counts[v], v))
        return {v: (float(i), counts[v]) for i, v in enumerate(ordered)}

    rb, ra = ranks(before_rows), ranks(after_rows)
    before = fit_label_dictionary(spark.createDataFrame([(v,) for v in before_rows], "rain string"), ["rain"])
    after = fit_label_dictionary(spark.createDataFrame([(v,) for v in after_rows], "rain string"), ["rain"])
    got = {r["label"]: r for r in dictionary_drift(before, after).collect()}
    assert set(got) == set(rb) | set(ra)
    for label, r in got.items():
        b, a = rb.get(label), ra.get(label)
        assert (r["before_index"], r["before_count"]) == (b if b else (None, None))
        assert (r["after_index"], r["after_count"]) == (a if a else (None, None))
        want = "new" if b is None else "vanished" if a is None else "moved" if a[0] != b[0] else "same"
        assert r["status"] == want, label
