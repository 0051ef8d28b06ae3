"""Plan shape: profiles stay JVM-side and never window over a whole series."""

import re

from fieldlens.operators.indexing import index_labels
from fieldlens.operators.profile import profile


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan_has_no_python_and_no_global_window(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    df = profile(index_labels(obs, ["RainTomorrow"]), ["MinTemp", "Rainfall"], "RainTomorrowIndex", exact=True)
    plan = _plan(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for spec in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert spec.strip(), "a window without partition keys sends all rows to one task"


def test_scan_reads_only_needed_columns(spark, sf001):
    obs = spark.read.parquet(f"{sf001}/observations.parquet")
    df = profile(obs, ["MinTemp"], None, statistics=["max"])
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", df._jdf.queryExecution().executedPlan().toString())
    assert scans and all(s == "MinTemp:double" for s in scans)
