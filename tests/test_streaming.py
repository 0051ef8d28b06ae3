"""Streaming jobs over files that arrive in two steps, with a restart."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from fieldlens.streaming import reports
from tests.helpers import close

T0 = dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = "obs_id long, station_id long, obs_ts timestamp, received_at timestamp, MinTemp double, Rainfall string"


def _rows():
    # Reports made up for the test, with deliberately malformed measurement text.
    # Two deliveries; report 2 is re-sent in the second one, report 4 has no station.
    first = [
        (1, 10, T0, T0 + dt.timedelta(hours=1), 3.5, "0.2"),
        (2, 11, T0, T0 + dt.timedelta(hours=2), None, "NA"),
        (3, 10, T0, T0 + dt.timedelta(hours=3), float("nan"), "1,5"),
    ]
    second = [
        (2, 11, T0, T0 + dt.timedelta(days=1), None, "NA"),
        (4, None, T0, T0 + dt.timedelta(days=1, hours=1), -2.0, " 4.0 "),
        (5, 12, T0, T0 + dt.timedelta(days=1, hours=2), 7.25, "TRACE"),
    ]
    return first, second


def _deliver(spark, rows, folder, name):
    staging = f"{folder}_{name}"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(staging)
    (part,) = [f for f in os.listdir(staging) if f.endswith(".parquet")]
    os.makedirs(folder, exist_ok=True)
    shutil.copyfile(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def _run_twice(spark, tmp_path, start):
    incoming = str(tmp_path / "incoming")
    first, second = _rows()
    _deliver(spark, first, incoming, "a")
    schema = spark.createDataFrame([], SCHEMA).schema
    start(reports.report_stream(spark, incoming, schema)).awaitTermination()
    _deliver(spark, second, incoming, "b")
    start(reports.report_stream(spark, incoming, schema)).awaitTermination()
    return spark.createDataFrame(first + second, SCHEMA)


def test_running_moments_survive_restart(spark, tmp_path):
    out, ckpt = str(tmp_path / "moments"), str(tmp_path / "ckpt")
    rows = _run_twice(spark, tmp_path, lambda s: reports.start_moments(s, ["MinTemp", "Rainfall"], out, ckpt))
    got = {r["column_name"]: r for r in reports.read_snapshot(spark, out).collect()}
    assert got["MinTemp"]["value_count"] == 4 and got["Rainfall"]["value_count"] == 2
    assert got["Rainfall"]["max"] == 4.0 and close(got["Rainfall"]["mean"], 2.1)
    assert got["MinTemp"]["min"] == -2.0 and str(got["MinTemp"]["max"]) == "nan"
    assert rows.count() == 6


def test_dedupe_emits_each_report_once(spark, tmp_path):
    out, ckpt = str(tmp_path / "deduped"), str(tmp_path / "ckpt")
    _run_twice(
        spark, tmp_path,
        lambda s: reports.start_dedupe(s, "obs_id", "received_at", ["station_id", "obs_ts"], out, ckpt),
    )
    got = reports.read_batches(spark, out).orderBy("obs_id").collect()
    assert [r["obs_id"] for r in got] == [1, 2, 3, 4, 5]
    first_two = [r for r in got if r["obs_id"] == 2][0]
    assert first_two["received_at"].replace(tzinfo=dt.timezone.utc) == T0 + dt.timedelta(hours=2)


def test_dedupe_reads_and_keeps_recent_reports_only(spark, tmp_path):
    # Reports made up for the test: one every two days, each sent again a day later.
    incoming, out, ckpt = (str(tmp_path / name) for name in ("incoming", "deduped", "ckpt"))
    schema = spark.createDataFrame([], SCHEMA).schema
    for n in range(5):
        sent = [(i, 10, T0, T0 + dt.timedelta(days=2 * i + late), 1.0, "0") for i, late in ((n, 0), (n - 1, 1)) if i >= 0]
        _deliver(spark, sent, incoming, f"d{n}")
        if n == 4:
            shutil.rmtree(os.path.join(out, "batch=000000000000"))
        stream = reports.report_stream(spark, incoming, schema)
        reports.start_dedupe(stream, "obs_id", "received_at", ["station_id"], out, ckpt).awaitTermination()
    assert sorted(r["obs_id"] for r in reports.read_batches(spark, out).collect()) == [1, 2, 3, 4]
    last = spark.read.parquet(os.path.join(ckpt, "recent_reports", "batch=000000000004"))
    assert sorted(r["obs_id"] for r in last.collect()) == [2, 3, 4]


def test_cast_quarantine_survives_restart(spark, tmp_path):
    main, bad, ckpt = str(tmp_path / "main"), str(tmp_path / "bad"), str(tmp_path / "ckpt")
    _run_twice(
        spark, tmp_path,
        lambda s: reports.start_cast_quarantine(s, ["obs_id"], ["MinTemp", "Rainfall"], ["Rainfall"], main, bad, ckpt),
    )
    assert reports.read_batches(spark, main).count() == 6
    failed = sorted((r["obs_id"], r["raw_text"]) for r in reports.read_batches(spark, bad).collect())
    assert failed == [(3, "1,5"), (5, "TRACE")]
    converted = {r["obs_id"]: r["Rainfall"] for r in reports.read_batches(spark, main).where(F.col("obs_id") == 4).collect()}
    assert converted == {4: 4.0}
