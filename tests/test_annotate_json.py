import math

import pytest
from pyspark.sql import functions as F

from fieldlens.operators.annotate import append_profile_columns, attach_profile, read_profile
from fieldlens.operators.history import export_profiles, import_profiles, latest_profiles
from fieldlens.operators.profile import PROFILE_SCHEMA, STATISTICS, profile
from tests.helpers import rows_close

ODD_PROFILE = ("x", float("nan"), float("-inf"), float("inf"), None, 1.0e-7, 12345678.9, -0.0, 5e300, 3.0, 0.1, None)


def test_attach_keeps_rows_and_existing_keys(spark, tmp_path):
    df = spark.createDataFrame([(1.0, "a"), (2.0, "b")], "x double, s string")
    df = df.select(F.col("x").alias("x", metadata={"ml_attr": {"name": "x"}}), "s")
    stats = spark.createDataFrame([ODD_PROFILE], PROFILE_SCHEMA)
    annotated = attach_profile(df, stats)
    assert annotated.collect() == df.collect()
    meta = annotated.schema["x"].metadata
    assert meta["ml_attr"] == {"name": "x"} and meta["max"] == "NaN" and meta["min"] == "-Infinity"
    path = str(tmp_path / "annotated")
    annotated.write.parquet(path)
    table, rejected = read_profile(spark.read.parquet(path))
    assert rejected == []
    assert not rows_close([ODD_PROFILE], table.collect(), tol=0)


def test_read_profile_reports_incomplete_and_non_numeric(spark):
    df = spark.createDataFrame([(1.0, "a")], "x double, s string")
    df = df.select(F.col("x").alias("x", metadata={"max": 1.0}), F.col("s").alias("s", metadata={s: 1.0 for s in STATISTICS}))
    table, rejected = read_profile(df)
    assert table.count() == 0 and sorted(name for name, _ in rejected) == ["s", "x"]


def test_append_profile_columns(spark):
    df = spark.createDataFrame([(1, 5.0, 1.0), (2, None, 2.0), (3, 7.0, 3.0)], "id long, e double, lat double")
    out = append_profile_columns(df.drop("lat"), profile(df, ["e"], "lat"))
    rows = out.collect()
    assert len(rows) == 3 and all(r["max"] == 7.0 and r["min"] == 5.0 for r in rows)


def test_json_round_trip_is_bit_exact(spark):
    stats = spark.createDataFrame([ODD_PROFILE], PROFILE_SCHEMA)
    back, bad = import_profiles(export_profiles(stats), keys=("column_name",))
    assert bad.count() == 0
    (row,) = back.collect()
    for got, want in zip(row, ODD_PROFILE):
        if isinstance(want, float):
            assert (math.isnan(got) and math.isnan(want)) or (got == want and math.copysign(1, got) == math.copysign(1, want))
        else:
            assert got == want


# Stored profile texts made up for the test, with the dirt stored profiles carry.
STORED = [
    (1, ' {"max": 1.017600E+03, "min": "NaN", "mean": null, "std": "1.5", "ml_attr": {"a": 1}, "distinct": 5}\n'),
    (2, '{"max": 1.0'),
    (3, None),
    (4, "[1, 2]"),
    (5, '{"max": "-Infinity", "quantile_99": "Infinity"}'),
    (6, '{"max": 1, "min": -0.0, "max": 2, "ml_attr": {"a": 1, "a": 2}}'),
    (7, "{'max': 1}"),
    (8, '{"max": NaN}'),
    (9, "[]"),
    (10, " "),
    (11, "7"),
    (12, "{}"),
    (13, '{"max":1} xyz'),
    (14, '{"max":1}{"max":2}'),
    (15, '{"max":1}}'),
    (16, '{"max":1}]'),
    (17, '{"max":1},{"max":2}'),
    (18, '{"max":1},"min":2'),
]


def test_import_parses_and_quarantines(spark):
    df = spark.createDataFrame(STORED, "profile_id long, profile_json string").withColumn("column_name", F.lit("c"))
    good, bad = import_profiles(df)
    assert sorted(r["profile_id"] for r in bad.collect()) == [2, 3, 4, 7, 8, 9, 10, 11, *range(13, 19)]
    rows = {r["profile_id"]: r for r in good.collect()}
    assert rows[1]["max"] == 1017.6 and math.isnan(rows[1]["min"]) and rows[1]["mean"] is None
    assert rows[1]["std"] is None and rows[1]["distinct"] == 5.0 and rows[1]["median"] is None
    assert rows[5]["max"] == float("-inf") and rows[5]["quantile_99"] == float("inf")
    assert rows[6]["max"] == 2.0 and math.copysign(1, rows[6]["min"]) == -1
    assert rows[12]["profile_id"] == 12 and rows[12]["max"] is None


def test_latest_profile_ties_go_to_larger_id(spark):
    rows = [
        (1, "obs", " MinTemp", "y", "2024-01-01 00:00:00", '{"max": 1}'),
        (2, "obs", "mintemp", "y", "2024-01-01 00:00:00", '{"max": 2}'),
        (3, "obs", "MinTemp", "y", "2023-01-01 00:00:00", '{"max": 3}'),
        (4, "obs", "MinTemp", "y", "2025-01-01 00:00:00", "not json"),
    ]
    df = spark.createDataFrame(rows, "profile_id long, dataset string, column_name string, target_col string, computed_at string, profile_json string")
    df = df.withColumn("computed_at", F.to_timestamp("computed_at"))
    (r,) = latest_profiles(df).collect()
    assert r["column_key"] == "mintemp" and r["profile_id"] == 2 and r["max"] == 2.0
