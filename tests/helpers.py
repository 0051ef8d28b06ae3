import datetime
import math


def _naive_utc(value):
    # Spark returns naive timestamps in the session zone (UTC in the tests);
    # DuckDB returns aware ones.
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def close(a, b, tol=1e-9):
    """Equal, both NaN, both null, or within a relative tolerance."""
    a, b = _naive_utc(a), _naive_utc(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_close(expected, actual, key=0, tol=1e-9):
    """Compare two row lists as keyed maps; returns a list of differences."""
    def keyed(rows):
        out = {}
        for r in rows:
            r = tuple(_naive_utc(v) for v in r)
            k = r[:key] if isinstance(key, int) and key < 0 else r[key]
            out[k] = r
        return out

    if isinstance(key, int) and key < 0:
        key = -key
        e = {tuple(map(_naive_utc, r))[:key]: tuple(map(_naive_utc, r)) for r in expected}
        a = {tuple(map(_naive_utc, r))[:key]: tuple(map(_naive_utc, r)) for r in actual}
    else:
        e, a = keyed(expected), keyed(actual)
    diffs = []
    if set(e) != set(a):
        diffs.append(("keys", sorted(map(str, e)), sorted(map(str, a))))
    for k in set(e) & set(a):
        for i, (x, y) in enumerate(zip(e[k], a[k])):
            if not close(x, y, tol):
                diffs.append((k, i, x, y))
    return diffs
