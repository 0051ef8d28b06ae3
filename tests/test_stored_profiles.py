"""Stored profiles: compaction, and checks of deliveries against them. All rows are invented."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fieldlens.operators.history import compacted_history, latest_profiles
from fieldlens.plans.deliveries import check_deliveries, check_deliveries_against_profile
from fieldlens.plans.history import profile_history_compaction
from fieldlens.plans.weather import MEASURES

HISTORY = "profile_id long, computed_at timestamp, dataset string, column_name string, target_col string, profile_json string"


def day(text):
    return dt.datetime.fromisoformat(text)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compaction_keeps_its_laws(spark, data_root, folder, tmp_path):
    tables = f"{data_root}/{folder}"
    whole = spark.read.parquet(f"{tables}/profile_history.parquet")

    def rows(df):
        return sorted(str(tuple(row)) for row in df.collect())

    done = profile_history_compaction(spark, tables, str(tmp_path / "compacted"))
    assert done.columns == whole.columns and 0 < done.count() < whole.count()
    assert rows(done.exceptAll(whole)) == []
    assert rows(compacted_history(done)) == rows(done) == rows(compacted_history(whole.orderBy(F.rand(1))))
    assert rows(latest_profiles(done)) == rows(latest_profiles(whole))
    early = F.col("profile_id") % 3 > 0
    assert rows(compacted_history(compacted_history(whole.where(early)).union(whole.where(~early)))) == rows(done)


def test_each_delivery_meets_the_profile_before_it(spark):
    history = [
        (1, day("2020-01-01 23:59:59"), "observations", " mintemp", "y", '{"min": 0, "max": 10}'),
        (2, day("2020-01-03 00:00:00"), "observations", "MinTemp", "z", '{"min": "NaN", "max": 5}'),
        (3, day("2020-01-03 00:00:00"), "observations", "MinTemp", "y", '{"max": 5}'),
        (4, day("2020-01-04 12:00:00"), "observations", "MinTemp", "y", "broken"),
        (5, day("2020-01-02 12:00:00"), "observations", "Unknown", "y", '{"min": 0}'),
    ]
    cells = [("2020-01-01", 50.0), ("2020-01-02", -1.0), ("2020-01-02", math.inf), ("2020-01-02", math.nan), ("2020-01-02", None), ("2020-01-03", 10.0), ("2020-01-04", 6.0), ("2020-01-04", -9.0), ("2020-01-09", None)]
    reports = spark.createDataFrame([(day(f"{d} 00:00:00"), x, x) for d, x in cells], "received_at timestamp, MinTemp double, Rainfall double")
    found = check_deliveries(reports, spark.createDataFrame(history, HISTORY), ["MinTemp", "Rainfall"]).collect()
    want = [("2020-01-02", 1, 2, 1, 1), ("2020-01-03", 1, 1, 0, 0), ("2020-01-04", 3, 2, 0, 1), ("2020-01-09", 3, 0, 0, 0)]
    assert sorted((str(r.delivered_on), r.profile_id, r.cells, r.below_min, r.above_max) for r in found) == want
    assert {r.column_name for r in found} == {"MinTemp"}


def test_all_deliveries_are_checked(spark, data_root):
    found = check_deliveries_against_profile(spark, f"{data_root}/sf0.01")
    assert found.groupBy("delivered_on", "column_name").count().where("count > 1").isEmpty()
    assert len({r.column_name for r in found.select("column_name").distinct().collect()} & set(MEASURES)) > 5
    sums = found.agg(F.sum("cells"), F.sum("below_min"), F.sum("above_max")).first()
    assert sums[0] > sums[1] + sums[2] and min(sums) > 0
