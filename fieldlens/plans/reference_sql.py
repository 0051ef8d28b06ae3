"""Reference SQL (DuckDB dialect) stating what several jobs return.

The tests run these statements in DuckDB over the same Parquet tables,
registered as views under their table names, and compare them with the
Spark jobs.  They are written for clarity over small tables, not speed.
"""

from __future__ import annotations

# Measurement text to double: trimmed decimal or exponent numbers, and
# NaN / Infinity with an optional sign in any case; anything else is null.
_TEXT_TO_DOUBLE = (
    "CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
    "THEN TRY_CAST(trim({c}, ' \t\n\r') AS DOUBLE) "
    "WHEN regexp_full_match({c}, '(?i)\\s*[+-]?nan\\s*') THEN 'NaN'::DOUBLE "
    "WHEN regexp_full_match({c}, '(?i)\\s*\\+?infinity\\s*') THEN 'Infinity'::DOUBLE "
    "WHEN regexp_full_match({c}, '(?i)\\s*-infinity\\s*') THEN '-Infinity'::DOUBLE END"
)


def text_to_double(c: str) -> str:
    return _TEXT_TO_DOUBLE.format(c=c)


# The mixed-type measures as double, one row per column and report row.
_MIXED_VALUES = f"""
WITH v AS (
  SELECT CAST(MinTemp AS DOUBLE) AS MinTemp, CAST(Temp3pm AS DOUBLE) AS Temp3pm,
         CAST(Humidity3pm AS DOUBLE) AS Humidity3pm, CAST(Pressure3pm AS DOUBLE) AS Pressure3pm,
         {text_to_double("Rainfall")} AS Rainfall, {text_to_double("WindGustSpeed")} AS WindGustSpeed
  FROM observations),
t AS (UNPIVOT v ON MinTemp, Temp3pm, Humidity3pm, Pressure3pm, Rainfall, WindGustSpeed
      INTO NAME column_name VALUE x)
"""
# UNPIVOT drops nulls, which every statistic below skips anyway; columns
# with no value at all are added back by the outer join on this list.
_MIXED_NAMES = (
    "(SELECT unnest(['MinTemp','Temp3pm','Humidity3pm','Pressure3pm','Rainfall','WindGustSpeed'])"
    " AS column_name) n"
)

MEASURE_MAXIMA_SQL = _MIXED_VALUES + f"""
SELECT n.column_name, max(x) AS "max" FROM {_MIXED_NAMES} LEFT JOIN t USING (column_name) GROUP BY 1"""

MEASURE_MINIMA_SQL = _MIXED_VALUES + f"""
SELECT n.column_name, min(x) AS "min" FROM {_MIXED_NAMES} LEFT JOIN t USING (column_name) GROUP BY 1"""

MEASURE_MEANS_SQL = _MIXED_VALUES + f"""
SELECT n.column_name, avg(x) AS mean FROM {_MIXED_NAMES} LEFT JOIN t USING (column_name) GROUP BY 1"""

MEASURE_STD_SQL = _MIXED_VALUES + f"""
SELECT n.column_name,
       CASE WHEN count(x) < 2 THEN NULL
            WHEN bool_or(NOT isfinite(x)) THEN 'NaN'::DOUBLE
            ELSE stddev_samp(x) FILTER (WHERE isfinite(x)) END AS std
FROM {_MIXED_NAMES} LEFT JOIN t USING (column_name) GROUP BY 1"""

MEASURE_DISTINCT_COUNTS_SQL = _MIXED_VALUES + f"""
SELECT n.column_name, CAST(count(DISTINCT CASE WHEN x = 0 THEN 0.0 ELSE x END) AS DOUBLE) AS "distinct"
FROM {_MIXED_NAMES} LEFT JOIN t USING (column_name) GROUP BY 1"""

MEASURE_EXACT_QUANTILES_SQL = _MIXED_VALUES + f""",
r AS (SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) AS pos,
             count(*) OVER (PARTITION BY column_name) AS n FROM t)
SELECT n.column_name,
       min(x) FILTER (WHERE pos = ceil(0.1 * n)) AS quantile_10,
       min(x) FILTER (WHERE pos = ceil(0.5 * n)) AS median,
       min(x) FILTER (WHERE pos = ceil(0.9 * n)) AS quantile_90,
       min(x) FILTER (WHERE pos = ceil(0.99 * n)) AS quantile_99
FROM {_MIXED_NAMES} LEFT JOIN r USING (column_name) GROUP BY 1"""

# Rain-tomorrow index: labels as written by descending count, ties by label;
# null gets the label count.
_RAIN_TOMORROW_INDEX = """
dict AS (SELECT RainTomorrow AS label,
                CAST(row_number() OVER (ORDER BY count(*) DESC, RainTomorrow) - 1 AS DOUBLE) AS idx
         FROM observations WHERE RainTomorrow IS NOT NULL GROUP BY RainTomorrow),
base AS (SELECT o.*, coalesce(d.idx, (SELECT count(*) FROM dict)) AS y
         FROM observations o LEFT JOIN dict d ON o.RainTomorrow = d.label)
"""

_MIXED_PAIRS = f"""
WITH {_RAIN_TOMORROW_INDEX},
v AS (
  SELECT y, CAST(MinTemp AS DOUBLE) AS MinTemp, CAST(Temp3pm AS DOUBLE) AS Temp3pm,
         CAST(Humidity3pm AS DOUBLE) AS Humidity3pm, CAST(Pressure3pm AS DOUBLE) AS Pressure3pm,
         {text_to_double("Rainfall")} AS Rainfall, {text_to_double("WindGustSpeed")} AS WindGustSpeed
  FROM base),
t AS (SELECT * FROM v UNPIVOT INCLUDE NULLS
        (x FOR column_name IN (MinTemp, Temp3pm, Humidity3pm, Pressure3pm, Rainfall, WindGustSpeed)))
"""

MEASURE_PEARSON_SQL = _MIXED_PAIRS + """
SELECT column_name,
       CASE WHEN bool_or(NOT isfinite(x) OR NOT isfinite(y)) THEN 'NaN'::DOUBLE
            WHEN count(*) < 2 OR var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL
            ELSE corr(x, y) END AS cor_pearson
FROM t WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1"""

MEASURE_SPEARMAN_SQL = _MIXED_PAIRS + """,
z AS (SELECT column_name, CASE WHEN x IS NULL OR isnan(x) THEN 0.0 ELSE x END AS x,
             CASE WHEN y IS NULL OR isnan(y) THEN 0.0 ELSE y END AS y FROM t),
ranked AS (
  SELECT column_name,
         rank() OVER (PARTITION BY column_name ORDER BY x)
           + (count(*) OVER (PARTITION BY column_name, x) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY column_name ORDER BY y)
           + (count(*) OVER (PARTITION BY column_name, y) - 1) / 2.0 AS ry
  FROM z)
SELECT column_name,
       CASE WHEN count(*) < 2 OR var_pop(rx) = 0 OR var_pop(ry) = 0 THEN NULL ELSE corr(rx, ry) END
         AS cor_spearman
FROM ranked GROUP BY 1"""

RAIN_LABEL_DICTIONARY_SQL = """
WITH t AS (SELECT 'RainToday' AS column_name, RainToday AS label FROM observations
           UNION ALL SELECT 'RainTomorrow', RainTomorrow FROM observations)
SELECT column_name, label,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) - 1 AS DOUBLE)
         AS label_index,
       count(*) AS label_count
FROM t WHERE label IS NOT NULL GROUP BY column_name, label"""

TEXT_CELL_OUTCOMES_SQL = """
WITH t AS (SELECT * FROM observations UNPIVOT INCLUDE NULLS
             (s FOR column_name IN (Rainfall, Evaporation, Sunshine, WindGustSpeed, WindSpeed9am,
                                    WindSpeed3pm, RISK_MM))),
c AS (SELECT column_name, CASE
        WHEN s IS NULL THEN 'null'
        WHEN regexp_replace(s, '^\\s+|\\s+$', '', 'g') IN ('NA', '') THEN 'missing'
        WHEN (""" + text_to_double("s") + """) IS NULL THEN 'failed'
        ELSE 'parsed' END AS k FROM t)
SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE k = 'null') AS null_cells,
       count(*) FILTER (WHERE k = 'missing') AS missing_cells,
       count(*) FILTER (WHERE k = 'failed') AS failed_cells,
       count(*) FILTER (WHERE k = 'parsed') AS parsed_cells
FROM c GROUP BY 1"""

# Exact profile of four order line measures against the indexed return flag.
LINE_PROFILE_SQL = """
WITH dict AS (
  SELECT l_returnflag,
         CAST(row_number() OVER (ORDER BY count(*) DESC, l_returnflag) - 1 AS DOUBLE) AS y
  FROM lineitem WHERE l_returnflag IS NOT NULL GROUP BY l_returnflag),
base AS (
  SELECT CAST(l_quantity AS DOUBLE) AS l_quantity, CAST(l_extendedprice AS DOUBLE) AS l_extendedprice,
         CAST(l_discount AS DOUBLE) AS l_discount, CAST(l_tax AS DOUBLE) AS l_tax,
         coalesce(y, (SELECT count(*) FROM dict)) AS y
  FROM lineitem LEFT JOIN dict USING (l_returnflag)),
tall AS (
  SELECT * FROM base UNPIVOT INCLUDE NULLS
    (x FOR column_name IN (l_quantity, l_extendedprice, l_discount, l_tax))),
ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY column_name ORDER BY coalesce(x, 0))
      + (count(*) OVER (PARTITION BY column_name, coalesce(x, 0)) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY column_name ORDER BY coalesce(y, 0))
      + (count(*) OVER (PARTITION BY column_name, coalesce(y, 0)) - 1) / 2.0 AS ry,
    row_number() OVER (PARTITION BY column_name ORDER BY x NULLS LAST) AS pos,
    count(x) OVER (PARTITION BY column_name) AS n
  FROM tall)
SELECT column_name, max(x) AS "max", min(x) AS "min", avg(x) AS mean, stddev_samp(x) AS std,
       min(x) FILTER (WHERE pos = ceil(0.1 * n)) AS quantile_10,
       min(x) FILTER (WHERE pos = ceil(0.5 * n)) AS median,
       min(x) FILTER (WHERE pos = ceil(0.9 * n)) AS quantile_90,
       min(x) FILTER (WHERE pos = ceil(0.99 * n)) AS quantile_99,
       CAST(count(DISTINCT x) AS DOUBLE) AS "distinct",
       CASE WHEN var_pop(x) = 0 OR var_pop(y) = 0 THEN NULL ELSE corr(x, y) END AS cor_pearson,
       CASE WHEN var_pop(rx) = 0 OR var_pop(ry) = 0 THEN NULL ELSE corr(rx, ry) END AS cor_spearman
FROM ranked GROUP BY column_name"""


def _profile_sql(base: str, columns: list[str], groups: list[str] = ()) -> str:
    """Eleven-statistic profile of ``columns`` against ``y`` from a CTE
    ``base`` holding the group columns, y and the columns as doubles."""
    g = list(groups)
    gsel = "".join(f"{c}, " for c in g)
    part = ", ".join(g + ["column_name"])
    names = ", ".join(columns)
    return f"""
WITH {base},
tall AS (SELECT * FROM base UNPIVOT INCLUDE NULLS (x FOR column_name IN ({names}))),
z AS (SELECT *, CASE WHEN x IS NULL OR isnan(x) THEN 0.0 ELSE x END AS zx,
             CASE WHEN y IS NULL OR isnan(y) THEN 0.0 ELSE y END AS zy FROM tall),
ranked AS (
  SELECT *,
    rank() OVER (PARTITION BY {part} ORDER BY zx) + (count(*) OVER (PARTITION BY {part}, zx) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY {part} ORDER BY zy) + (count(*) OVER (PARTITION BY {part}, zy) - 1) / 2.0 AS ry,
    row_number() OVER (PARTITION BY {part} ORDER BY x NULLS LAST) AS pos,
    count(x) OVER (PARTITION BY {part}) AS n
  FROM z)
SELECT {gsel}column_name, max(x) AS "max", min(x) AS "min", avg(x) AS mean,
       CASE WHEN count(x) < 2 THEN NULL WHEN bool_or(NOT isfinite(x)) THEN 'NaN'::DOUBLE
            ELSE stddev_samp(x) FILTER (WHERE isfinite(x)) END AS std,
       min(x) FILTER (WHERE pos = ceil(0.1 * n)) AS quantile_10,
       min(x) FILTER (WHERE pos = ceil(0.5 * n)) AS median,
       min(x) FILTER (WHERE pos = ceil(0.9 * n)) AS quantile_90,
       min(x) FILTER (WHERE pos = ceil(0.99 * n)) AS quantile_99,
       CAST(count(DISTINCT CASE WHEN x = 0 THEN 0.0 ELSE x END) AS DOUBLE) AS "distinct",
       CASE WHEN bool_or(x IS NOT NULL AND y IS NOT NULL AND (NOT isfinite(x) OR NOT isfinite(y)))
              THEN 'NaN'::DOUBLE
            WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) < 2
              OR var_pop(x) FILTER (WHERE y IS NOT NULL) = 0
              OR var_pop(y) FILTER (WHERE x IS NOT NULL) = 0 THEN NULL
            ELSE corr(x, y) END AS cor_pearson,
       CASE WHEN count(*) < 2 OR var_pop(rx) = 0 OR var_pop(ry) = 0 THEN NULL ELSE corr(rx, ry) END
         AS cor_spearman
FROM ranked GROUP BY {gsel}column_name"""


def _label_index(label: str, alias: str) -> str:
    # Index of a label column: descending count, ties by label; null gets the label count.
    return f"""
{alias}_dict AS (SELECT {label} AS label,
                 CAST(row_number() OVER (ORDER BY count(*) DESC, {label}) - 1 AS DOUBLE) AS idx
                 FROM observations WHERE {label} IS NOT NULL GROUP BY {label}),
{alias}_n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM {alias}_dict)"""


def _indexed(label: str, alias: str) -> str:
    return f"coalesce((SELECT idx FROM {alias}_dict d WHERE d.label = o.{label}), (SELECT n FROM {alias}_n))"


_ALL_MEASURES = ["MinTemp", "MaxTemp", "Rainfall", "Evaporation", "Sunshine", "WindGustSpeed", "WindSpeed9am",
                 "WindSpeed3pm", "Humidity9am", "Humidity3pm", "Pressure9am", "Pressure3pm", "Cloud9am", "Cloud3pm",
                 "Temp9am", "Temp3pm", "RISK_MM"]
_TEXT = {"Rainfall", "Evaporation", "Sunshine", "WindGustSpeed", "WindSpeed9am", "WindSpeed3pm", "RISK_MM"}


def _measure(c: str) -> str:
    return text_to_double(f"o.{c}") if c in _TEXT else f"CAST(o.{c} AS DOUBLE)"


# Exact profile of all measures and both rain indexes against the rain-tomorrow index.
ALL_COLUMNS_PROFILE_SQL = _profile_sql(
    _label_index("RainToday", "today") + "," + _label_index("RainTomorrow", "tomorrow") + ",\nbase AS (SELECT "
    + _indexed("RainTomorrow", "tomorrow") + " AS y, "
    + ", ".join(f"{_measure(c)} AS {c}" for c in _ALL_MEASURES)
    + f", {_indexed('RainToday', 'today')} AS RainTodayIndex, {_indexed('RainTomorrow', 'tomorrow')} AS RainTomorrowIndex"
    + " FROM observations o)",
    _ALL_MEASURES + ["RainTodayIndex", "RainTomorrowIndex"],
)

_JOB = ["MinTemp", "MaxTemp", "Rainfall", "WindGustSpeed"]

# The prepared columns against next-day rainfall as the target.
NUMERIC_TARGET_PROFILE_SQL = _profile_sql(
    _label_index("RainToday", "today") + "," + _label_index("RainTomorrow", "tomorrow") + ",\nbase AS (SELECT "
    + _measure("RISK_MM") + " AS y, " + ", ".join(f"{_measure(c)} AS {c}" for c in _JOB)
    + f", {_indexed('RainToday', 'today')} AS RainTodayIndex, {_indexed('RainTomorrow', 'tomorrow')} AS RainTomorrowIndex"
    + " FROM observations o)",
    _JOB + ["RainTodayIndex", "RainTomorrowIndex"],
)

# Station attributes of each report against the rain-tomorrow index.
STATION_ATTRIBUTES_PROFILE_SQL = _profile_sql(
    _label_index("RainTomorrow", "tomorrow") + ",\nbase AS (SELECT " + _indexed("RainTomorrow", "tomorrow")
    + " AS y, s.latitude, s.longitude, s.elevation_m FROM observations o LEFT JOIN stations s USING (station_id))",
    ["latitude", "longitude", "elevation_m"],
)

# The four main measures per station (exact values satisfy every sketch bound).
PER_STATION_PROFILE_SQL = _profile_sql(
    _label_index("RainTomorrow", "tomorrow") + ",\nbase AS (SELECT o.station_id, " + _indexed("RainTomorrow", "tomorrow")
    + " AS y, " + ", ".join(f"{_measure(c)} AS {c}" for c in _JOB)
    + " FROM observations o WHERE o.station_id IS NOT NULL)",
    _JOB,
    ["station_id"],
)

# The four main measures per station region and UTC calendar month.
PER_REGION_MONTH_PROFILE_SQL = _profile_sql(
    _label_index("RainTomorrow", "tomorrow") + ",\nbase AS (SELECT s.region, "
    + "CAST(date_trunc('month', make_timestamp(epoch_us(o.obs_ts))) AS DATE) AS month, "
    + _indexed("RainTomorrow", "tomorrow") + " AS y, " + ", ".join(f"{_measure(c)} AS {c}" for c in _JOB)
    + " FROM observations o JOIN stations s USING (station_id))",
    _JOB,
    ["region", "month"],
)

# One row per report id with its first and last arrival and number of copies.
REPORT_COPIES_SQL = """
SELECT obs_id, arg_min(station_id, received_at) AS station_id, arg_min(obs_ts, received_at) AS obs_ts,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at, count(*) AS copies
FROM observations GROUP BY obs_id"""

_CAST = ["MinTemp", "MaxTemp", "Rainfall", "WindGustSpeed", "WindSpeed9am", "WindSpeed3pm", "Humidity9am",
         "Humidity3pm", "Pressure9am", "Pressure3pm", "Cloud9am", "Cloud3pm", "Temp9am", "Temp3pm", "RISK_MM"]

# Every report with the fifteen measures as double.
MEASURES_AS_DOUBLE_SQL = "SELECT obs_id, received_at, " + ", ".join(
    f"{_measure(c)} AS {c}" for c in _CAST
) + " FROM observations o"

# Temperatures and rainfall with null and NaN as 0.0.
ZERO_FILLED_SQL = "SELECT obs_id, received_at, " + ", ".join(
    f"CASE WHEN {e} IS NULL OR isnan({e}) THEN 0.0 ELSE {e} END AS {c}"
    for c, e in [("MinTemp", "o.MinTemp"), ("MaxTemp", "o.MaxTemp"), ("Temp9am", "o.Temp9am"),
                 ("Temp3pm", "o.Temp3pm"), ("Rainfall", "(" + _measure("Rainfall") + ")")]
) + " FROM observations o"

# Every report with both rain labels indexed over the whole table.
RAIN_INDEXES_SQL = (
    "WITH " + _label_index("RainToday", "today") + "," + _label_index("RainTomorrow", "tomorrow")
    + "\nSELECT obs_id, received_at, RainToday, RainTomorrow, "
    + _indexed("RainToday", "today") + " AS RainTodayIndex, "
    + _indexed("RainTomorrow", "tomorrow") + " AS RainTomorrowIndex FROM observations o"
)

# Text measure cells that are neither numbers nor missing markers.
FAILED_CELLS_SQL = """
WITH t AS (SELECT * FROM observations UNPIVOT INCLUDE NULLS
             (raw_text FOR column_name IN (Rainfall, Evaporation, Sunshine, WindGustSpeed, WindSpeed9am,
                                           WindSpeed3pm, RISK_MM)))
SELECT obs_id, received_at, column_name, raw_text FROM t
WHERE raw_text IS NOT NULL AND regexp_replace(raw_text, '^\\s+|\\s+$', '', 'g') NOT IN ('NA', '')
  AND (""" + text_to_double("raw_text") + ") IS NULL"

# Spearman's rho with the rain-tomorrow index over rows where both sides are present.
MEASURE_SPEARMAN_COMPLETE_ROWS_SQL = _MIXED_PAIRS + """,
z AS (SELECT column_name, x, y FROM t
      WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)),
ranked AS (
  SELECT column_name,
         rank() OVER (PARTITION BY column_name ORDER BY x)
           + (count(*) OVER (PARTITION BY column_name, x) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY column_name ORDER BY y)
           + (count(*) OVER (PARTITION BY column_name, y) - 1) / 2.0 AS ry
  FROM z)
SELECT n.column_name,
       CASE WHEN count(rx) < 2 OR var_pop(rx) = 0 OR var_pop(ry) = 0 THEN NULL ELSE corr(rx, ry) END
         AS cor_spearman
FROM (SELECT unnest(['MinTemp','Temp3pm','Humidity3pm','Pressure3pm','Rainfall','WindGustSpeed'])
      AS column_name) n LEFT JOIN ranked USING (column_name) GROUP BY 1"""
