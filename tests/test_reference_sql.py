"""Jobs compared with the reference SQL run in DuckDB over the same tables."""

import os

import duckdb
import pytest

from fieldlens.plans import column_stats, labels, lineitem, preparation
from fieldlens.plans import reference_sql as R
from tests.helpers import rows_close

TABLES = ("observations", "stations", "lineitem")

GROUPED = [
    ("profile_per_station", R.PER_STATION_PROFILE_SQL, column_stats.profile_per_station, 2),
    ("profile_per_region_month", R.PER_REGION_MONTH_PROFILE_SQL, column_stats.profile_per_region_month, 3),
]


def _duck(tables_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,job,keys", GROUPED, ids=[c[0] for c in GROUPED])
def test_grouped_job_matches_reference_sql(spark, data_root, folder, name, sql, job, keys):
    tables_dir = os.path.join(data_root, folder)
    expected = _duck(tables_dir).sql(sql).fetchall()
    actual = job(spark, tables_dir).collect()
    assert len(expected) == len(actual)
    assert not rows_close(expected, actual, key=-keys, tol=1e-9), name


ROW_CASES = [
    ("cast_to_double", R.MEASURES_AS_DOUBLE_SQL, preparation.cast_to_double),
    ("fill_null_zero", R.ZERO_FILLED_SQL, preparation.fill_null_zero),
    ("string_index_apply", R.RAIN_INDEXES_SQL, labels.string_index_apply),
    ("cast_failures", R.FAILED_CELLS_SQL, preparation.cast_failures),
]


def _canonical(rows):
    out = []
    for r in rows:
        values = []
        for v in r:
            v = _naive(v)
            if isinstance(v, float) and v != v:
                v = "nan"
            values.append(repr(v))
        out.append(tuple(values))
    return sorted(out)


def _naive(v):
    import datetime

    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,job", ROW_CASES, ids=[c[0] for c in ROW_CASES])
def test_row_job_matches_reference_sql(spark, data_root, folder, name, sql, job):
    tables_dir = os.path.join(data_root, folder)
    expected = _canonical(_duck(tables_dir).sql(sql).fetchall())
    actual = _canonical(job(spark, tables_dir).collect())
    assert expected == actual, name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_label_dictionary_matches_reference_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    expected = sorted(_duck(tables_dir).sql(R.RAIN_LABEL_DICTIONARY_SQL).fetchall())
    actual = sorted(tuple(r) for r in labels.string_index_fit(spark, tables_dir).collect())
    assert expected == actual
