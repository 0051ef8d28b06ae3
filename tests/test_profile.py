import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldlens.operators import profile as profile_module
from fieldlens.operators import ranks
from fieldlens.operators.profile import STATISTICS, profile, profile_pair_counts
from tests.helpers import close, rows_close

GOLDEN_ROWS = [(1.0, 0.0), (2.0, 0.0), (3.0, 1.0), (0.0, 1.0), (2.0, 0.0), (1.0, 1.0)]
GOLDEN = {
    "max": 3.0, "min": 0.0, "mean": 1.5, "std": 1.048, "quantile_10": 0.0, "median": 1.0,
    "quantile_90": 3.0, "quantile_99": 3.0, "distinct": 4.0, "cor_pearson": -0.174, "cor_spearman": -0.2011,
}


@pytest.mark.parametrize("exact", [False, True])
def test_golden_profile(spark, exact):
    df = spark.createDataFrame(GOLDEN_ROWS, "Data double, target double")
    (row,) = profile(df, ["Data"], "target", exact=exact).collect()
    assert row["column_name"] == "Data"
    for key, want in GOLDEN.items():
        assert abs(row[key] - want) < 0.001, key


EDGE_CASES = {
    "nulls": ([(-2.0, 0.0), (None, 1.0), (1.0, None), (3.0, 1.0), (4.0, 0.0), (None, 0.0)],
              (4, -2, 1.5, 2.645751, -2, 1, 4, 4, 4, 0.359211, 0.105021)),
    "constant": ([(5.0, 0.0), (5.0, 1.0), (5.0, 0.0)], (5, 5, 5, 0, 5, 5, 5, 5, 1, None, None)),
    "one_row": ([(7.0, 1.0)], (7, 7, 7, None, 7, 7, 7, 7, 1, None, None)),
    "all_null": ([(None, 0.0), (None, 1.0)], (None,) * 8 + (0, None, None)),
    "empty": ([], (None,) * 8 + (0, None, None)),
}


@pytest.mark.parametrize("case", sorted(EDGE_CASES))
@pytest.mark.parametrize("exact", [False, True])
def test_edge_cases(spark, case, exact):
    rows, want = EDGE_CASES[case]
    df = spark.createDataFrame(rows, "x double, y double")
    (row,) = profile(df, ["x"], "y", exact=exact).collect()
    for key, w in zip(STATISTICS, want):
        assert close(row[key], None if w is None else float(w), 1e-6), (case, key, row[key], w)


def test_nan_values(spark):
    df = spark.createDataFrame([(1.0, 0.0), (float("nan"), 1.0), (3.0, 1.0)], "x double, y double")
    (row,) = profile(df, ["x"], "y", exact=True).collect()
    assert math.isnan(row["max"]) and row["min"] == 1.0 and math.isnan(row["mean"]) and math.isnan(row["std"])
    # NaN sorts above every number: ranks 1, 2, 3 are 1, 3, NaN.
    assert row["quantile_10"] == 1.0 and row["median"] == 3.0 and math.isnan(row["quantile_90"])
    assert row["distinct"] == 3.0 and math.isnan(row["cor_pearson"]) and row["cor_spearman"] == 0.0


def test_spearman_drop_mode(spark):
    df = spark.createDataFrame(EDGE_CASES["nulls"][0], "x double, y double")
    (row,) = profile(df, ["x"], "y", spearman_nulls="DROP", statistics=["cor_spearman"]).collect()
    assert abs(row["cor_spearman"]) < 1e-12


def test_monotone_relation(spark):
    df = spark.createDataFrame([(float(i), float(i) ** 3) for i in range(1, 40)], "x double, y double")
    (row,) = profile(df, ["x"], "y", statistics=["cor_pearson", "cor_spearman"]).collect()
    assert abs(row["cor_spearman"] - 1.0) < 1e-12 and row["cor_pearson"] < 0.95


def test_integer_decimal_and_odd_names(spark):
    from decimal import Decimal

    df = spark.createDataFrame(
        [(1, Decimal("2.5"), 1.0), (2, Decimal("3.5"), 0.0), (2, None, 1.0), (5, Decimal("1.5"), 0.0)],
        "`a b` int, `c.d` decimal(6,1), `t``x` double",
    )
    rows = {r["column_name"]: r for r in profile(df, ["a b", "c.d"], "t`x", exact=True).collect()}
    assert rows["a b"]["max"] == 5.0 and rows["a b"]["distinct"] == 3.0 and rows["a b"]["median"] == 2.0
    assert rows["c.d"]["min"] == 1.5 and rows["c.d"]["quantile_99"] == 3.5


def test_non_numeric_rejected(spark):
    df = spark.createDataFrame([(True, "2020-01-01")], "b boolean, d string").withColumn("d", F.to_date("d"))
    with pytest.raises(TypeError):
        profile(df, ["d"], "b")


def brute_force(x, y, mode="zero"):
    """Reference statistics computed with pandas and numpy."""
    s = pd.Series(x, dtype="float64")
    v = s.dropna()
    n = len(v)
    out = {"max": None, "min": None, "mean": None, "std": None, "distinct": float(v.nunique())}
    if n:
        ordered = np.sort(v.to_numpy())
        out.update(max=float(ordered[-1]), min=float(ordered[0]), mean=float(v.mean()))
        out["std"] = float(v.std(ddof=1)) if n > 1 else None
        for name, p in (("quantile_10", 0.1), ("median", 0.5), ("quantile_90", 0.9), ("quantile_99", 0.99)):
            out[name] = float(ordered[math.ceil(round(p * n, 9)) - 1])
    ys = pd.Series(y, dtype="float64")
    both = s.notna() & ys.notna()
    xs, yb = s[both], ys[both]
    out["cor_pearson"] = None
    if len(xs) >= 2 and xs.nunique() > 1 and yb.nunique() > 1:
        out["cor_pearson"] = float(np.corrcoef(xs, yb)[0, 1])
    if mode == "zero":
        xr, yr = s.fillna(0.0), ys.fillna(0.0)
    else:
        xr, yr = s[both], ys[both]
    out["cor_spearman"] = None
    if len(xr) >= 2 and xr.nunique() > 1 and yr.nunique() > 1:
        out["cor_spearman"] = float(np.corrcoef(xr.rank(), yr.rank())[0, 1])
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("mode", ["zero", "drop"])
def test_against_brute_force(spark, seed, mode):
    rng = random.Random(seed)
    rows = []
    for _ in range(300):
        x = rng.choice([None, rng.randint(-20, 20) / 2.0, rng.random() * 100, 0.0, -0.0])
        y = rng.choice([None, float(rng.randint(0, 3)), float(rng.randint(0, 3))])
        rows.append((x, y))
    df = spark.createDataFrame(rows, "x double, y double").repartition(5)
    (got,) = profile(df, ["x"], "y", exact=True, spearman_nulls=mode).collect()
    want = brute_force([r[0] for r in rows], [r[1] for r in rows], mode)
    for key, w in want.items():
        assert close(got[key], w, 1e-9), (key, got[key], w)


def test_many_distinct_target_uses_join_path(spark):
    rng = random.Random(7)
    rows = [(rng.random(), rng.random() if rng.random() > 0.1 else None) for _ in range(2000)]
    df = spark.createDataFrame(rows, "x double, y double")
    (got,) = profile(df, ["x"], "y", statistics=["cor_spearman"]).collect()
    want = brute_force([r[0] for r in rows], [r[1] for r in rows])["cor_spearman"]
    assert close(got["cor_spearman"], want, 1e-9)


def test_result_does_not_depend_on_partitioning(spark):
    rng = random.Random(11)
    rows = [(rng.randint(0, 50) * 1.0, rng.randint(0, 2) * 1.0, rng.choice(["a", "b", "c"])) for _ in range(500)]
    df = spark.createDataFrame(rows, "x double, y double, g string")
    one = profile(df.coalesce(1), ["x"], "y", exact=True).collect()
    many = profile(df.repartition(7), ["x"], "y", exact=True).collect()
    assert not rows_close(one, many)


def test_grouped_profile_equals_per_group(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), rng.randint(0, 9) * 1.0, rng.randint(0, 1) * 1.0) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    grouped = {r["g"]: r for r in profile(df, ["x"], "y", group_by=["g"], exact=True).collect()}
    for g in ("a", "b", None):
        part = df.where(F.col("g").eqNullSafe(F.lit(g)))
        (single,) = profile(part, ["x"], "y", exact=True).collect()
        for s in STATISTICS:
            assert close(grouped[g][s], single[s]), (g, s)


def test_quantile_order_and_bounds(spark):
    rng = random.Random(3)
    df = spark.createDataFrame([(rng.gauss(0, 1), 0.0) for _ in range(3000)], "x double, y double")
    for exact in (False, True):
        (r,) = profile(df, ["x"], "y", exact=exact).collect()
        assert r["min"] <= r["quantile_10"] <= r["median"] <= r["quantile_90"] <= r["quantile_99"] <= r["max"]


def test_target_correlates_with_itself(spark):
    df = spark.createDataFrame([(float(i % 7), float(i % 7)) for i in range(50)], "x double, y double")
    (r,) = profile(df, ["x"], "y", statistics=["cor_pearson", "cor_spearman"]).collect()
    assert close(r["cor_pearson"], 1.0) and close(r["cor_spearman"], 1.0)


def test_profile_of_counts_equals_profile_of_rows(spark):
    rng = random.Random(9)
    rows = [(rng.choice([None, float(rng.randint(0, 30))]), float(rng.randint(0, 2))) for _ in range(600)]
    df = spark.createDataFrame(rows, "x double, y double")
    counts = df.groupBy("x", "y").count().withColumn("column_name", F.lit("x"))
    from_counts = profile_pair_counts(counts, ["x"]).collect()
    from_rows = profile(df, ["x"], "y", exact=True).collect()
    assert not rows_close(from_rows, from_counts)


@pytest.mark.parametrize("mode", ["zero", "drop"])
def test_value_range_path_against_brute_force(spark, monkeypatch, mode):
    import fieldlens.operators.ranks as ranks

    monkeypatch.setattr(ranks, "SINGLE_TASK_ROWS", 0)
    rng = random.Random(21)
    rows = [(rng.choice([None, float("nan"), rng.randint(-50, 50) / 4.0, rng.random()]), float(rng.randint(0, 2)))
            for _ in range(800)]
    rows = [(x if not (isinstance(x, float) and math.isnan(x)) else None, y) for x, y in rows]
    df = spark.createDataFrame(rows, "x double, y double").repartition(6)
    (got,) = profile(df, ["x"], "y", exact=True, spearman_nulls=mode).collect()
    want = brute_force([r[0] for r in rows], [r[1] for r in rows], mode)
    for key, w in want.items():
        assert close(got[key], w, 1e-9), (key, got[key], w)
    (grouped,) = profile(df.withColumn("g", F.lit("a")), ["x"], "y", group_by=["g"], exact=True,
                         spearman_nulls=mode).drop("g").collect()
    for key, w in want.items():
        assert close(grouped[key], w, 1e-9), (key, grouped[key], w)


@pytest.mark.parametrize("mode", ["zero", "drop"])
@pytest.mark.parametrize("seed", [5, 6])
def test_spearman_with_nan_and_infinity_against_brute_force(spark, mode, seed):
    rng = random.Random(seed)
    pool = [None, float("nan"), float("inf"), float("-inf"), 0.0, -0.0, -1.5, 2.0, 3.25]
    rows = [(rng.choice(pool + [rng.randint(-5, 5) / 2.0]), rng.choice([None, float("nan"), 0.0, 1.0, 2.0, -1.0]))
            for _ in range(400)]
    df = spark.createDataFrame(rows, "x double, y double").repartition(3)
    (got,) = profile(df, ["x"], "y", spearman_nulls=mode, statistics=["cor_spearman"]).collect()
    xs = pd.Series([r[0] for r in rows], dtype="float64")
    ys = pd.Series([r[1] for r in rows], dtype="float64")
    if mode == "zero":
        xr, yr = xs.fillna(0.0), ys.fillna(0.0)
    else:
        keep = xs.notna() & ys.notna()
        xr, yr = xs[keep], ys[keep]
    want = float(np.corrcoef(xr.rank(), yr.rank())[0, 1])
    assert close(got["cor_spearman"], want, 1e-9)


@pytest.mark.parametrize("single_task_rows", [1_000_000, 0])
def test_nan_comes_before_a_constant_side(spark, monkeypatch, single_task_rows):
    monkeypatch.setattr(ranks, "SINGLE_TASK_ROWS", single_task_rows)
    odd = [(math.nan, math.inf, 1.0, 7.0), (2.0, 2.0, 2.0, 7.0), (3.0, 3.0, 3.0, 7.0)]
    df = spark.createDataFrame(odd, "a double, b double, c double, y double")
    for statistics in (STATISTICS, ["cor_pearson"]):
        rows = {r.column_name: r.cor_pearson for r in profile(df, ["a", "b", "c"], "y", statistics=statistics).collect()}
        assert math.isnan(rows["a"]) and math.isnan(rows["b"]) and rows["c"] is None


def test_many_pair_counts_are_ranked_in_bounded_parts(spark, monkeypatch):
    df = spark.range(400).selectExpr("id % 40 as g", "cast(id % 97 as double) as x", "cast(id % 3 as double) as y")
    expected = {r.g: r for r in profile(df, ["x"], "y", group_by=["g"], exact=True).collect()}
    monkeypatch.setattr(profile_module, "TASK_ROWS", 20)
    parts = []
    window_stats = profile_module._series_window_stats

    def watched(pairs, *rest):
        parts.append(pairs.rdd.getNumPartitions())
        return window_stats(pairs, *rest)

    monkeypatch.setattr(profile_module, "_series_window_stats", watched)
    assert {r.g: r for r in profile(df, ["x"], "y", group_by=["g"], exact=True).collect()} == expected
    assert parts == [400 // 20]
