"""Encodings, rank correlations, lagged correlations and date ranges against plain versions."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from fieldlens.operators.rank_matrix import rank_correlations
from fieldlens.plans import date_ranges, encoding


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def reports(spark, tables):
    return spark.read.parquet(f"{tables}/observations.parquet")


def test_codes_without_other_folds_are_null(spark):
    rows = spark.createDataFrame([(0, "a", 1.0), (0, "a", None), (-1 % 5, None, None)], "fold int, value string, target double")
    found = encoding.encode_out_of_fold(rows, ["value"], "target", "fold").collect()
    assert sorted((r.fold, r.value_code) for r in found if r.fold) == [(4, pytest.approx(1.0))]
    assert {r.value_code for r in found if not r.fold} == {None}


def test_rank_correlations_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    table = pd.DataFrame({"a": rng.integers(-3, 9, 400) * 1.0, "b": rng.normal(size=400), "c": 4.0})
    table["d"] = table.a + table.b
    table.loc[::7, "a"] = None
    table.loc[3, "b"] = -0.0
    got = rank_correlations(spark.createDataFrame([tuple(None if v != v else v for v in r) for r in table.itertuples(index=False)], "a double, b double, c double, d double"), list(table.columns))
    want = table.fillna(0.0).rank().corr().to_numpy()
    assert np.allclose(got, want, equal_nan=True)


def test_range_without_values(spark):
    none = spark.createDataFrame([(dt.datetime(2020, 5, 3), None), (dt.datetime(2020, 5, 4), None)], "obs_ts timestamp, MinTemp double")
    month = date_ranges.merge_summaries(date_ranges.summarise_days(none, ["MinTemp"]), "column_name")
    assert tuple(month.select(*date_ranges.profile_from_summary()).first()) == (None,) * 8 + (0.0,)
