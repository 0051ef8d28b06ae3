"""Jobs checked against the reference profile or their stated bounds."""

import math
import os

import duckdb
import pytest

from fieldlens.plans import annotation, column_stats, history, models
from fieldlens.plans import reference_sql as R
from tests.helpers import close, rows_close

PREPARED = ["MinTemp", "MaxTemp", "Rainfall", "WindGustSpeed", "RainTodayIndex", "RainTomorrowIndex"]


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def duck(tables):
    con = duckdb.connect()
    for t in ("observations", "stations"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t)}.parquet')")
    return con


@pytest.fixture(scope="module")
def reference(duck):
    return {r[0]: r for r in duck.sql(R.ALL_COLUMNS_PROFILE_SQL).fetchall()}


@pytest.mark.parametrize(
    "job", [column_stats.prepare_and_profile, annotation.read_profile, models.fit_and_save_profiler],
    ids=["prepare_and_profile", "read_profile", "fit_and_save_profiler"],
)
def test_prepared_profiles_equal_reference(spark, tables, reference, job):
    rows = job(spark, tables).collect()
    assert sorted(r["column_name"] for r in rows) == sorted(PREPARED)
    assert not rows_close([reference[c] for c in PREPARED], rows)


def test_profile_column_equals_reference(spark, tables, reference):
    assert not rows_close([reference["Humidity3pm"]], column_stats.profile_column(spark, tables).collect())


def test_json_round_trip_is_exact(spark, tables):
    exact = {r["column_name"]: r for r in column_stats.profile_all_columns_exact(spark, tables).collect()}
    back = {r["column_name"]: r for r in history.profile_json_roundtrip(spark, tables).collect()}
    assert exact.keys() == back.keys()
    for c, row in exact.items():
        for a, b in zip(row, back[c]):
            assert a == b or (isinstance(a, float) and math.isnan(a) and math.isnan(b))


def test_feature_ranking_follows_reference(spark, tables, reference):
    rows = column_stats.feature_ranking_by_correlation(spark, tables).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, 18))
    for r in rows:
        assert close(r["cor_spearman"], reference[r["column_name"]][11])
        assert close(r["cor_pearson"], reference[r["column_name"]][10])

    def strength(r):
        v = r["cor_spearman"]
        return (1, 0.0, r["column_name"]) if v is None or math.isnan(v) else (0, -abs(v), r["column_name"])

    assert [r["column_name"] for r in sorted(rows, key=lambda r: r["rank"])] == [
        r["column_name"] for r in sorted(rows, key=strength)
    ]


def test_spearman_complete_rows_matches_reference(spark, tables, duck):
    expected = duck.sql(R.MEASURE_SPEARMAN_COMPLETE_ROWS_SQL).fetchall()
    assert not rows_close(expected, column_stats.corr_spearman_drop_nulls(spark, tables).collect())


def test_sketches_within_their_bounds(spark, tables, duck):
    exact_distinct = {r[0]: r[1] for r in duck.sql(R.MEASURE_DISTINCT_COUNTS_SQL).fetchall()}
    for r in column_stats.stat_distinct(spark, tables).collect():
        assert abs(r["distinct"] - exact_distinct[r["column_name"]]) <= 0.15 * exact_distinct[r["column_name"]]
    values = {}
    for name, x in duck.sql(R._MIXED_VALUES + " SELECT column_name, x FROM t").fetchall():
        values.setdefault(name, []).append(x)
    for r in column_stats.stat_quantiles(spark, tables).collect():
        ordered = sorted(values[r["column_name"]], key=lambda v: (math.isnan(v), v))
        n = len(ordered)
        for q, p in (("quantile_10", 0.1), ("median", 0.5), ("quantile_90", 0.9), ("quantile_99", 0.99)):
            v = r[q]
            positions = [i + 1 for i, x in enumerate(ordered) if x == v or (math.isnan(x) and math.isnan(v))]
            target = math.ceil(round(p * n, 9))
            assert positions and min(abs(i - target) for i in positions) <= n / 10000 + 1e-9, (r["column_name"], q)
