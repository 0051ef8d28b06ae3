"""Value ranges and change points against plain versions, and on planted cases."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from fieldlens.operators import ranks
from fieldlens.operators.change_points import change_points
from fieldlens.operators.entropy_bins import entropy_bins


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def entropy(labels):
    return -sum(c / len(labels) * math.log2(c / len(labels)) for c in Counter(labels).values())


def plain_bins(rows):
    """``rows`` are sorted pairs of value and label."""
    labels = [label for _, label in rows]
    n, whole, k = len(rows), entropy(labels), len(set(labels))
    cuts = [i for i in range(1, n) if rows[i - 1][0] < rows[i][0]]
    scores = {i: (i * entropy(labels[:i]) + (n - i) * entropy(labels[i:])) / n for i in cuts}
    if cuts:
        at = min(i for i in cuts if scores[i] <= min(scores.values()) + 1e-12)
        price = math.log2(n - 1) + math.log2(3**k - 2) - k * whole
        price += sum(len(set(part)) * entropy(part) for part in (labels[:at], labels[at:]))
        if whole - scores[at] > price / n:
            return plain_bins(rows[:at]) + plain_bins(rows[at:])
    return [(rows[0][0], rows[-1][0], n, sum(labels))]


def binned(df):
    return sorted(tuple(r) for r in df.collect())


def test_value_ranges_of_odd_columns(spark, monkeypatch):
    # Three clear ranges, a constant, and a column without values.
    rows = [(float(x), 1.0, None, 50 <= x < 90) for x in range(200)] + [(float("nan"), None, None, True), (3.0, 1.0, None, None)]
    df = spark.createDataFrame(rows, "`a.b` double, same double, empty double, hits boolean")
    want = [("a.b", 1, 0.0, 49.0, 50, 0), ("a.b", 2, 50.0, 89.0, 40, 40), ("a.b", 3, 90.0, 199.0, 110, 0), ("same", 1, 1.0, 1.0, 200, 40)]
    columns = ["a.b", "same", "empty"]
    assert binned(entropy_bins(df, columns, "hits")) == want
    monkeypatch.setattr(ranks, "SINGLE_TASK_ROWS", 10)
    assert binned(entropy_bins(df, columns, "hits")) == want
    assert binned(entropy_bins(df.limit(0), columns, "hits")) == []


def plain_changes(rows):
    """``rows`` are pairs of month number and value; all months count, also of missing values."""
    first, last = min(m for m, _ in rows), max(m for m, _ in rows)
    found = {}
    for at in range(first + 12, last - 10):
        sides = [np.sort([v for m, v in rows if low <= m < low + 12 and v is not None and v == v]) for low in (at - 12, at)]
        if all(map(len, sides)):
            points = np.concatenate(sides)
            shares = [np.searchsorted(s, points, "right") / len(s) for s in sides]
            found[at] = (np.abs(shares[0] - shares[1]).max(), 2.7 * math.sqrt(sum(1 / len(s) for s in sides)))
        else:
            found[at] = (None, None)
    near = {at: [(-d, m) for m, (d, _) in found.items() if d is not None and abs(m - at) < 12] for at in found}
    return {at: (d, d is not None and d > limit and min(near[at])[1] == at) for at, (d, limit) in found.items()}


def test_planted_change_is_found(spark):
    # A seasonal measure whose sensor reads higher from a day on, one that never changes, and one with a gap of years.
    rng = np.random.default_rng(5)
    days = [dt.date(2015, 1, 1) + dt.timedelta(n) for n in range(6 * 365)]
    season = [10 * math.sin(d.timetuple().tm_yday / 58) for d in days]
    noise = rng.normal(size=(2, len(days)))
    rows = [(d, float(s + a + 6 * (d >= dt.date(2018, 3, 1))), float(s + b), float(s) if d.year in (2015, 2020) else None) for d, s, a, b in zip(days, season, *noise)]
    df = spark.createDataFrame(rows, "day date, swapped double, steady double, gap double")
    found = change_points(df, ["swapped", "steady", "gap"], "day").collect()
    assert [(r.column_name, r.month) for r in found if r.is_break] == [("swapped", dt.date(2018, 3, 1))]
    assert {r.distance for r in found if r.column_name == "gap"} >= {None}
    assert len(found) == 3 * len({r.month for r in found})
    assert change_points(df.limit(0), ["steady"], "day").collect() == []
