import datetime as dt

from fieldlens.operators.curate import curate_reports, dedupe_reports, merge_fixes

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def _reports(spark):
    # Reports and fixes in these tests are made up for the test.
    rows = [
        (1, 10, T0, T0 + dt.timedelta(hours=3), "1.5", "Yes"),
        (1, 10, T0, T0 + dt.timedelta(hours=1), "1.5", "Yes"),
        (1, 10, T0, T0 + dt.timedelta(hours=1), "1.5", "Yes"),
        (2, 11, T0, T0 + dt.timedelta(hours=2), "NA", None),
        (3, 12, T0, T0 + dt.timedelta(hours=2), "2", "No"),
    ]
    return spark.createDataFrame(rows, "obs_id long, station_id long, obs_ts timestamp, received_at timestamp, Rainfall string, RainToday string")


def _utc(value):
    # Collected timestamps are naive, in the session time zone (UTC here).
    return value.replace(tzinfo=dt.timezone.utc)


def test_dedupe(spark):
    got = {r["obs_id"]: r for r in dedupe_reports(_reports(spark)).collect()}
    assert got[1]["copies"] == 3 and _utc(got[1]["first_received_at"]) == T0 + dt.timedelta(hours=1)
    assert _utc(got[1]["last_received_at"]) == T0 + dt.timedelta(hours=3)


def test_curate_and_merge(spark):
    curated = curate_reports(_reports(spark), ["Rainfall"], ["RainToday"])
    assert curated.count() == 3
    fixes = [
        (1, 1, "set", " rainfall ", "7.5", T0 + dt.timedelta(days=1)),
        (1, 1, "set", " rainfall ", "7.5", T0 + dt.timedelta(days=1)),
        (2, 1, "set", "Rainfall", "9", T0 + dt.timedelta(days=1)),
        (3, 1, "set", "RainToday", None, T0 + dt.timedelta(days=2)),
        (4, 2, "void", None, None, T0),
        (5, 99, "set", "Rainfall", "1", T0),
        (6, 3, "set", "Nonsense", "1", T0),
    ]
    fx = spark.createDataFrame(fixes, "fix_id long, obs_id long, action string, column_name string, new_value string, fixed_at timestamp")
    merged, rejected = merge_fixes(curated, fx, ["Rainfall"], ["RainToday"])
    got = {r["obs_id"]: r for r in merged.collect()}
    assert set(got) == {1, 3}
    assert got[1]["Rainfall"] == 9.0 and got[1]["RainToday"] is None and got[3]["Rainfall"] == 2.0
    assert sorted(r["fix_id"] for r in rejected.collect()) == [5, 6]
    again, _ = merge_fixes(merged, fx, ["Rainfall"], ["RainToday"])
    assert sorted(again.collect()) == sorted(merged.collect())


def test_merging_reads_the_reports_once(spark, tmp_path):
    # Reports and fixes are made up for the test.
    curate_reports(_reports(spark), ["Rainfall"], ["RainToday"]).write.parquet(f"{tmp_path}/curated")
    fixes = [
        (1, 1, "set", "Rainfall", "9", T0),
        (2, 1, "set", "Nonsense", "1", T0 + dt.timedelta(days=1)),
        (3, 2, None, "Rainfall", "8", T0),
        (4, None, "void", None, None, T0),
        (5, 3, "set", None, "1", T0),
        (6, 99, "void", None, None, T0),
    ]
    fx = spark.createDataFrame(fixes, "fix_id long, obs_id long, action string, column_name string, new_value string, fixed_at timestamp")
    merged, rejected = merge_fixes(spark.read.parquet(f"{tmp_path}/curated"), fx, ["Rainfall"], ["RainToday"])
    assert merged._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert {r["obs_id"]: r["Rainfall"] for r in merged.collect()} == {1: 9.0, 2: None, 3: 2.0}
    assert {r["fix_id"]: r["reason"] for r in rejected.collect()} == {
        2: "unknown column", 4: "unknown report", 5: "unknown column", 6: "unknown report"
    }


def test_fixes_join_curated_reports_without_moving_them_again(spark, tmp_path):
    # Reports and fixes are made up for the test.
    fixes = [(1, 1, "set", "Rainfall", None, T0), (2, 1, "set", "raintoday", "No", T0), (3, 2, "void", None, None, T0), (4, 99, "void", None, None, T0)]
    fx = spark.createDataFrame(fixes, "fix_id long, obs_id long, action string, column_name string, new_value string, fixed_at timestamp")
    plans = []

    def store(reports):
        plans.append(reports._jdf.queryExecution().executedPlan().toString())
        reports.write.parquet(f"{tmp_path}/reports")
        return spark.read.parquet(f"{tmp_path}/reports")

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged, rejected = merge_fixes(curate_reports(_reports(spark), ["Rainfall"], ["RainToday"]), fx, ["Rainfall"], ["RainToday"], store=store)
        # The copies of the reports, the copies of the fixes, and the fixes by report.
        assert plans[0].count("Exchange hashpartitioning") == 3
        plan = merged._jdf.queryExecution().executedPlan().toString()
        # Nothing moves, and no text is converted to a number.
        assert "Exchange" not in plan and "translate" not in plan
        assert {r["obs_id"]: (r["Rainfall"], r["RainToday"]) for r in merged.collect()} == {1: (None, "No"), 3: (2.0, "No")}
        assert [r["fix_id"] for r in rejected.collect()] == [4]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    stored = {r["obs_id"]: (r["Rainfall"], r["withdrawn"], r["corrections"]) for r in spark.read.parquet(f"{tmp_path}/reports").collect()}
    assert stored == {1: (1.5, False, ((None,), ("No",))), 2: (None, True, (None, None)), 3: (2.0, None, None)}
