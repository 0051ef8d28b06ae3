"""Completed reports, training rows and feed checks against plain Python versions."""

import datetime as dt
import math

import pytest
from fieldlens.plans.feed import check_feed
from fieldlens.plans.weather import MEASURES
from fieldlens.sources.feed_csv import FEED_TEXT_SCHEMA, type_feed


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(data_root, request):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def stations(spark, tables):
    return {r.station_id: r for r in spark.read.parquet(f"{tables}/stations.parquet").collect()}


def distance(a, b):
    lat, lat2 = math.radians(a.latitude), math.radians(b.latitude)
    half = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin(math.radians(b.longitude - a.longitude) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(half))


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def test_feed_cells_are_confirmed_contradicted_or_unchecked(spark):
    day = dt.datetime(2020, 5, 1, 23)
    other = {c: None for c in MEASURES if c not in ("MinTemp", "Rainfall", "Sunshine")}
    schema = "obs_id long, station_id long, obs_ts timestamp, received_at timestamp, MinTemp double, Rainfall string, Sunshine string, " + ", ".join(f"{c} double" for c in other)
    sent = [(1, 7, day, day, 3.0, " 1.5", "NA"), (1, 7, day, day + dt.timedelta(1), 9.0, "9", "9"), (2, 7, day, day, 4.0, "NaN", None), (3, None, day, day, 5.0, "2", "3")]
    observations = spark.createDataFrame([(*r, *other.values()) for r in sent], schema)
    stations = spark.createDataFrame([(7, "S7"), (8, "S8")], "station_id long, station_code string")
    lines = [("10", "S7", "2020-05-01", "4", "1.5e0", "6"), ("11", "S7", "2020-05-01", "9", "NaN", None), ("12", "s7", "2020-05-01", "4", "1", None), ("13", "S7", "2020-05-02", "NA", "1", None), ("14", None, None, None, None, None)]
    places = [FEED_TEXT_SCHEMA.names.index(c) for c in ("obs_id", "station_code", "obs_date", "MinTemp", "Rainfall", "Sunshine")]
    text = [[dict(zip(places, line)).get(i) for i in range(len(FEED_TEXT_SCHEMA))] for line in lines]
    found = check_feed(type_feed(spark.createDataFrame(text, FEED_TEXT_SCHEMA)), observations, stations).collect()
    assert sorted(map(tuple, found)) == [(10, 2, 2, 0, 1), (11, 2, 0, 1, 0), (12, 0, 0, 0, 2), (13, 0, 0, 0, 1), (14, 0, 0, 0, 0)]


def test_only_reports_of_the_feeds_days_are_combined(spark):
    # Made up for the test: copies that disagree on station or day, a report without an id, and a station listed twice.
    day, later = dt.datetime(2020, 5, 1, 23), dt.datetime(2020, 5, 2, 1)
    schema = "obs_id long, station_id long, obs_ts timestamp, received_at timestamp, " + ", ".join(f"{c} double" for c in MEASURES)
    sent = [(1, 7, day, day, 3.0), (1, 7, later, later, 4.0), (2, 7, later, day, 5.0), (2, 7, day, later, 6.0), (None, 7, day, day, 7.0), (3, 8, day, day, 8.0), (4, 9, day, day, 9.0), (5, 8, None, day, 9.0)]
    observations = spark.createDataFrame([(*r, *[None] * (len(MEASURES) - 1)) for r in sent], schema)
    stations = spark.createDataFrame([(7, "S7"), (8, "S8"), (8, "S8"), (9, None)], "station_id long, station_code string")
    places = [FEED_TEXT_SCHEMA.names.index(c) for c in ("obs_id", "station_code", "obs_date", MEASURES[0])]
    lines = [("10", "S7", "2020-05-01", "3"), ("11", "S7", "2020-05-01", "6"), ("12", "S7", "2020-05-01", "7"), ("13", "S8", "2020-05-01", "8"), ("14", None, "2020-05-01", "9")]
    text = [[dict(zip(places, line)).get(i) for i in range(len(FEED_TEXT_SCHEMA))] for line in lines]
    found = check_feed(type_feed(spark.createDataFrame(text, FEED_TEXT_SCHEMA)), observations, stations)
    assert sorted(map(tuple, found.collect())) == [(10, 2, 1, 0, 0), (11, 2, 0, 1, 0), (12, 2, 1, 0, 0), (13, 2, 1, 0, 0), (14, 0, 0, 0, 1)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("collect_set") < plan.index("LeftSemi")
