import math

from pyspark.sql import functions as F

from fieldlens.functions.numeric_text import cell_class, text_to_double, zero_filled


def test_text_rule(spark):
    # Measurement texts made up for the test, many deliberately malformed.
    cases = {
        " 1.5 ": 1.5, "1e3": 1000.0, "3.2e0": 3.2, "-0.5": -0.5, ".5": 0.5, "3.": 3.0, "+2": 2.0,
        "NA": None, "": None, "1,5": None, "-": None, "?": None, "TRACE": None, "n/a": None,
        "1d": None, "0x1p3": None, "inf": None,
        "NaN": "nan", "-nan": "nan", "Infinity": math.inf, "+INFINITY": math.inf, "-infinity": -math.inf,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r["s"]: r["v"] for r in df.select("s", text_to_double("s").alias("v")).collect()}
    assert got[None] is None
    for text, want in cases.items():
        if want == "nan":
            assert math.isnan(got[text]), text
        else:
            assert got[text] == want, text


def test_cell_classes(spark):
    df = spark.createDataFrame([(None,), ("NA",), (" NA ",), ("",), ("1,5",), ("NaN",), ("2.5",)], "s string")
    got = [r[0] for r in df.select(cell_class("s")).collect()]
    assert got == ["null", "missing", "missing", "missing", "failed", "parsed", "parsed"]


def test_zero_fill_keeps_infinity(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),), (-2.0,)], "x double")
    assert [r[0] for r in df.select(zero_filled("x")).collect()] == [0.0, 0.0, math.inf, -2.0]
