"""Jobs that keep tables between runs, on small tables made up for the test."""

import math

import pytest

from fieldlens.operators.profile import profile
from fieldlens.plans import history, preparation
from fieldlens.sources.feed_csv import FEED_COLUMNS, read_feed_inferred, read_feed_text


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return f"{data_root}/sf0.001"


def test_history_ids_stay_unique(spark, tables, tmp_path):
    runs = [history.append_profile_history(spark, tables, str(tmp_path / "history")).collect() for _ in range(2)]
    old = spark.read.parquet(f"{tables}/profile_history.parquet").collect()
    ids = [r.profile_id for r in [*old, *runs[0], *runs[1]]]
    assert len(ids) == len(set(ids))
    assert len({r.run_id for r in [*runs[0], *runs[1]]} - {r.run_id for r in old}) == 2


def test_failed_cells_are_written(spark, tables, tmp_path):
    runs = [preparation.cast_failures(spark, tables, str(tmp_path / "failed")) for _ in range(2)]
    assert runs[0].count() == runs[1].count() > 0
    assert spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "failed")).count() == 2 * runs[0].count()


def test_infinite_column_has_no_deviation(spark):
    rows = spark.createDataFrame([(math.inf, 1.0), (math.inf, 2.0), (math.inf, 4.0)], "x double, y double")
    for exact in (True, False):
        assert math.isnan(profile(rows, ["x"], "y", exact=exact).first()["std"])


def test_feed_files_are_read_as_written(spark, tmp_path):
    whole = ["7", "S0001", "2020-01-02", *(str(n) for n in range(22))]
    lines = [",".join(FEED_COLUMNS), ",".join(whole), "8,S0002,2020-01-03,1.5", ",".join(['9,"S,3"', *whole[2:]]), ",".join([*whole, "extra"])]
    (tmp_path / "feed.csv").write_text("\n".join(lines) + "\n")
    rows = [tuple(r) for r in read_feed_text(spark, str(tmp_path)).collect()]
    assert sorted(rows, key=str) == sorted([tuple(whole), ("8", "S0002", "2020-01-03", "1.5", *[None] * 21), ("9", "S,3", *whole[2:]), tuple(whole)], key=str)
    inferred = read_feed_inferred(spark, str(tmp_path))
    assert dict(inferred.dtypes)["obs_id"] == "int" and dict(inferred.dtypes)["MinTemp"] == "double"
    assert sorted(r.MinTemp for r in inferred.collect()) == [0.0, 0.0, 0.0, 1.5]
