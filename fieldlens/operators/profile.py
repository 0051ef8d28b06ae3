"""Target-aware column profiles.

``profile`` computes, for every listed numeric column ``x`` and a numeric
target ``y``, eleven statistics, optionally per group:

=============  ==========================================================
max, min       largest and smallest non-null value (NaN sorts above all)
mean, std      arithmetic mean and sample standard deviation (n - 1)
quantile_10,   values present in the column at p = 0.1, 0.5, 0.9, 0.99:
median,        the smallest value with at least p * n values <= it
quantile_90,   (exact mode), or Spark's quantile sketch with the given
quantile_99    accuracy (sketch mode); never interpolated
distinct       number of distinct non-null values as a double (exact, or
               HyperLogLog++ with relative standard deviation ``rsd``)
cor_pearson    Pearson's r over rows where both sides are non-null
cor_spearman   Pearson's r of average ranks; by default null and NaN count
               as 0.0 on both sides, with ``spearman_nulls="drop"`` only
               rows with both sides present and not NaN count
=============  ==========================================================

A statistic that is undefined (no values, one value, a constant side) is
null rather than an error, so one degenerate column never fails a whole
table.

Plan shape (``G`` = group columns, ``m`` = profiled columns):

* one wide aggregate grouped by ``G`` gives the moments, Pearson and the
  sketches for all columns in a single scan with map-side combining;
* one unpivot of ``(x, y)`` pairs, aggregated to counts per
  ``(G, column, x, y)``, feeds both the exact statistics and Spearman;
  heavy ties and hot groups collapse into counts before any shuffle;
* ranks come from ``running_counts`` over value ranges, and Spearman's
  sums use per-value totals of target ranks, so ranks are never joined
  back to individual rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldlens.functions.numeric_text import as_double, normalized_zero, zero_filled
from fieldlens.operators import ranks
from fieldlens.operators.ranks import running_counts
from fieldlens.operators.util import join_on, quoted
from fieldlens.session import checkpoint_root

STATISTICS = (
    "max",
    "min",
    "mean",
    "std",
    "quantile_10",
    "median",
    "quantile_90",
    "quantile_99",
    "distinct",
    "cor_pearson",
    "cor_spearman",
)

# Quantile statistics with their probability in ten-thousandths, so that the
# rank threshold ceil(p * n) is computed in exact integer arithmetic.
QUANTILE_POINTS = (("quantile_10", 1000), ("median", 5000), ("quantile_90", 9000), ("quantile_99", 9900))

PROFILE_SCHEMA = T.StructType(
    [T.StructField("column_name", T.StringType())] + [T.StructField(s, T.DoubleType()) for s in STATISTICS]
)

SPEARMAN_NULL_MODES = ("zero", "drop")


def _is_constant(highest: str, lowest: str) -> Column:
    """One finite value throughout; infinite values have no deviation that could be 0."""
    return (F.col(highest) == F.col(lowest)) & ~F.isnan(highest) & (F.abs(F.col(highest)) != float("inf"))


def _not_finite(highest: str, lowest: str) -> Column:
    """Whether a side has a NaN, which is above all numbers, or an infinite value."""
    return F.isnan(highest) | (F.abs(F.col(highest)) == float("inf")) | (F.abs(F.col(lowest)) == float("inf"))


def _pearson_of_sums() -> Column:
    """Pearson's r from centred sums: null for fewer than two pairs, NaN where a NaN or infinity
    takes part, null for a constant side."""
    not_finite = _not_finite("_pxmax", "_pxmin") | _not_finite("_pymax", "_pymin")
    constant = _is_constant("_pxmax", "_pxmin") | _is_constant("_pymax", "_pymin")
    return (
        F.when(F.coalesce(F.col("_np"), F.lit(0)) < 2, F.lit(None))
        .when(not_finite, F.lit(float("nan")))
        .when(constant, F.lit(None))
        .otherwise(F.try_divide(F.col("_sxy"), F.sqrt("_sxx") * F.sqrt("_syy")))
    )


def spearman_null_mode(value: str | None) -> str:
    """Normalise a ``spearman_nulls`` setting; null means ``zero``."""
    mode = "zero" if value is None else str(value).strip().lower()
    if mode not in SPEARMAN_NULL_MODES:
        raise ValueError(f"spearman_nulls must be one of {SPEARMAN_NULL_MODES}, got {value!r}")
    return mode


def pearson(x: Column, y: Column) -> Column:
    """Pearson's r over rows where both sides are non-null.

    Null for fewer than two such rows or a constant side (where ``corr``
    would divide by zero); NaN when a NaN or infinity takes part.
    """
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x)) * F.sqrt(F.regr_syy(y, x)))


def _quantile_threshold(per_ten_thousand: int) -> Column:
    # ceil(p * n) with p = per_ten_thousand / 10000, in integer arithmetic.
    return F.expr(f"(_n * {per_ten_thousand} + 9999) div 10000")


_MOMENT_STATS = ("max", "min", "mean", "std", "cor_pearson")
_VALUE_STATS = ("distinct",) + tuple(q for q, _ in QUANTILE_POINTS)


def profile(
    df: DataFrame,
    columns: Sequence[str],
    target: str | None,
    group_by: Sequence[str] = (),
    exact: bool = False,
    rsd: float = 0.05,
    accuracy: int = 10000,
    spearman_nulls: str | None = "zero",
    statistics: Sequence[str] = STATISTICS,
) -> DataFrame:
    """Profile ``columns`` of ``df`` against ``target``.

    Returns one row per group and column: the ``group_by`` columns,
    ``column_name`` and the requested ``statistics`` (all eleven by
    default) as doubles; only the work those statistics need is planned.
    Columns may be of any numeric type or hold measurement text (converted
    by ``fieldlens.functions.numeric_text.text_to_double``).  ``target`` may
    be None when no correlation is requested.
    """
    names = list(columns)
    wanted = [s for s in STATISTICS if s in set(statistics)]
    unknown = set(statistics) - set(STATISTICS)
    if not names or not wanted or unknown:
        raise ValueError(f"need columns and statistics from {STATISTICS}; got {names}, {list(statistics)}")
    mode = spearman_null_mode(spearman_nulls)
    needs_target = "cor_pearson" in wanted or "cor_spearman" in wanted
    if needs_target and target is None:
        raise ValueError("correlations need a target column")
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in names + ([target] if target is not None else []) + list(group_by):
        if c not in types:
            raise ValueError(f"column {c!r} not found in {df.columns}")
    for c in names + ([target] if needs_target else []):
        as_double(F.col(quoted(c)), types[c])  # raises early for non-numeric input

    gk = [f"_g{i}" for i in range(len(group_by))]
    small = not gk
    y = as_double(F.col(quoted(target)), types[target]) if needs_target else F.lit(None).cast("double")
    base = df.select(
        *[F.col(quoted(g)).alias(k) for g, k in zip(group_by, gk)],
        y.alias("_y"),
        *[as_double(F.col(quoted(c)), types[c]).alias(f"_x{i}") for i, c in enumerate(names)],
    )
    m = len(names)
    value_stats = [s for s in wanted if s in _VALUE_STATS]
    moment_stats = [s for s in wanted if s in _MOMENT_STATS] + ([] if exact else value_stats)
    # Statistics that need the (x, y) value counts.  When they are needed
    # anyway, sketch mode takes its distinct counts and quantiles exactly
    # from the same counts (exact values lie within every sketch bound).
    ranked_stats = (value_stats if exact else []) + [s for s in wanted if s == "cor_spearman"]

    parts = []
    if not ranked_stats:
        parts.append(_moments(base, gk, m, moment_stats, rsd, accuracy))
    else:
        # The counts per (groups, column, x, y) give every statistic: one
        # scan of the input, materialized once for all branches.
        pairs = _materialized(_pair_counts(base, gk, m))
        spearman = "cor_spearman" in wanted
        series = pairs.groupBy(*gk, "_c").agg(F.count(F.lit(1)).alias("_rows"))
        largest, total = series.agg(F.max("_rows"), F.sum("_rows")).first()
        if (largest or 0) <= ranks.SINGLE_TASK_ROWS:
            # Size check passed: every series fits one task, so one window
            # pass per series gives all statistics without joins.
            parts.append(_series_window_stats(_dealt_by_series(pairs, gk, total or 0), gk, wanted, mode))
            return _finish(df, parts, gk, group_by, names, wanted, small)
        frame = pairs.select(*gk, "_c").distinct() if gk else None
        moments_wanted = [s for s in wanted if s in _MOMENT_STATS]
        if moments_wanted:
            parts.append(_weighted_moments(pairs, gk, small).select(*gk, "_c", *moments_wanted))
        if value_stats == ["distinct"] and not spearman:
            parts.append(_exact_distinct(pairs, gk))
        else:
            target_ranks = _small_target_ranks(base, gk, m, mode) if spearman else None
            ranked = _ranked_values(pairs, gk, mode, bool(value_stats), spearman, small, target_ranks)
            if value_stats:
                quantiles_needed = any(q in value_stats for q, _ in QUANTILE_POINTS)
                parts.append(_exact_value_stats(ranked, gk, quantiles_needed))
            if spearman and target_ranks is not None:
                parts.append(_spearman_small_target(ranked, gk, target_ranks))
            elif spearman:
                parts.append(_spearman(pairs, ranked, gk, mode))
    return _finish(df, parts, gk, group_by, names, wanted, small, frame if ranked_stats else None)


def _finish(df, parts, gk, group_by, names, wanted, small, frame=None) -> DataFrame:
    """Join the statistic parts per (groups, column) and name the columns.

    ``frame`` lists the (groups, column) keys present in the data, used for
    grouped profiles whose parts may each miss some keys.
    """
    m = len(names)
    if not gk:
        # Every column gets a row, even when the table has no rows at all.
        parts.insert(0, df.sparkSession.range(m).select(F.col("id").cast("int").alias("_c")))
    elif frame is not None and len(parts) > 1:
        parts.insert(0, frame)
    stats = parts[0]
    for part in parts[1:]:
        stats = join_on(stats, F.broadcast(part) if small else part, gk + ["_c"], "left")

    name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_c") + 1)
    return stats.select(
        *[F.col(k).alias(g) for g, k in zip(group_by, gk)],
        name_of.alias("column_name"),
        *[
            (F.coalesce(F.col(s), F.lit(0.0)) if s == "distinct" else F.col(s)).cast("double").alias(s)
            for s in wanted
        ],
    )


# Pair counts that one task ranks at a time, besides those of a larger series.
TASK_ROWS = 250_000


def _dealt_by_series(pairs: DataFrame, gk: list[str], rows: int) -> DataFrame:
    """Many pair counts in so many partitions that each has about ``TASK_ROWS``.

    Partitions sized by their compressed bytes would hold many more, and a
    task keeps several sorted copies of its rows, widened by their ranks.
    """
    if rows <= TASK_ROWS:
        return pairs
    tasks = max(-(-rows // TASK_ROWS), pairs.sparkSession.sparkContext.defaultParallelism)
    return pairs.repartition(tasks, *gk, "_c")


def _series_window_stats(pairs: DataFrame, gk: list[str], wanted: list[str], mode: str) -> DataFrame:
    """All statistics of each (groups, column) series in one partitioning.

    The pair counts are distributed by series; window functions over the
    series (ordered by x, by y and by the Spearman values) give average
    ranks, running counts and means, and a final aggregate on the same
    partitioning sums them.  Only used when a size check bounds every
    series, since each series is sorted by one task.
    """
    keys = gk + ["_c"]
    k, v, w = F.col("_k"), F.col("_v"), F.col("_w")
    series = Window.partitionBy(*keys)
    both = v.isNotNull() & w.isNotNull()

    by_x = series.orderBy(v)

    def total(expr):
        # Whole-series sums over the same ordering as the running counts, so
        # they share its sort instead of needing one of their own.
        return F.sum(expr).over(by_x.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))

    def average_rank(order: Column, weight: Column) -> Column:
        spec = series.orderBy(order)
        upto = F.sum(weight).over(spec.rangeBetween(Window.unboundedPreceding, Window.currentRow))
        peers = F.sum(weight).over(spec.rangeBetween(Window.currentRow, Window.currentRow))
        return upto - peers + (peers + 1) / 2.0

    if mode == "zero":
        xs, ys, ks = zero_filled(v), zero_filled(w), k
    else:
        valid = _present("_v") & _present("_w")
        xs, ys, ks = v, w, F.when(valid, k).otherwise(F.lit(0))
    kv = F.when(v.isNotNull(), k).otherwise(F.lit(0))
    cols = {
        "_ks": ks,
        "_ns": total(ks),
        "_rx": average_rank(xs, ks),
        "_ry": average_rank(ys, ks),
        "_nv": total(kv),
        "_cum": F.sum(kv).over(by_x.rangeBetween(Window.unboundedPreceding, Window.currentRow)),
        "_new": v.isNotNull() & ~F.lag(v).over(by_x).eqNullSafe(v),
        "_mean": total(F.when(v.isNotNull(), k * v)) / total(kv),
        "_np": total(F.when(both, k)),
        "_mx": total(F.when(both, k * v)) / total(F.when(both, k)),
        "_my": total(F.when(both, k * w)) / total(F.when(both, k)),
    }
    windowed = pairs.select(*keys, "_v", "_w", "_k", *[e.alias(n) for n, e in cols.items()])
    rx = F.col("_rx") - (F.col("_ns") + 1) / 2.0
    ry = F.col("_ry") - (F.col("_ns") + 1) / 2.0
    dx, px, py = v - F.col("_mean"), v - F.col("_mx"), w - F.col("_my")
    present_x = v.isNotNull()
    aggs = {
        "max": F.max(v),
        "min": F.min(v),
        "_n": F.first("_nv"),
        "_sum": F.sum(F.when(present_x, k * v)),
        "_m2": F.sum(F.when(present_x, k * dx * dx)),
        "_np": F.first("_np"),
        "_sxy": F.sum(F.when(both, k * px * py)),
        "_sxx": F.sum(F.when(both, k * px * px)),
        "_syy": F.sum(F.when(both, k * py * py)),
        "_pxmax": F.max(F.when(both, v)),
        "_pxmin": F.min(F.when(both, v)),
        "_pymax": F.max(F.when(both, w)),
        "_pymin": F.min(F.when(both, w)),
        "_rxy": F.sum(F.col("_ks") * rx * ry),
        "_rxx": F.sum(F.col("_ks") * rx * rx),
        "_ryy": F.sum(F.col("_ks") * ry * ry),
        "distinct": F.count_if(F.col("_new")).cast("double"),
    }
    for q, p in QUANTILE_POINTS:
        threshold = F.expr(f"(_nv * {p} + 9999) div 10000")
        aggs[q] = F.min(F.when(present_x & (F.col("_cum") >= threshold), v))
    stats = windowed.groupBy(*keys).agg(*[e.alias(n) for n, e in aggs.items()])

    constant_x = _is_constant("max", "min")
    finished = {
        "mean": F.col("_sum") / F.col("_n"),
        "std": F.when(F.col("_n") < 2, F.lit(None))
        .when(constant_x, F.lit(0.0))
        .otherwise(F.sqrt(F.col("_m2") / (F.col("_n") - 1))),
        "cor_pearson": _pearson_of_sums(),
        "cor_spearman": F.try_divide(F.col("_rxy"), F.sqrt("_rxx") * F.sqrt("_ryy")),
    }
    out = [F.col(c) for c in keys]
    for s in wanted:
        out.append((finished[s] if s in finished else F.col(s)).alias(s))
    return stats.select(*out)


def _moments(base: DataFrame, gk: list[str], m: int, wanted: list[str], rsd: float, accuracy: int) -> DataFrame:
    """Moments, Pearson and sketches per (groups, column).

    The rows are unpivoted to (groups, column, x, y) and aggregated by
    (groups, column), so the aggregate has a handful of functions whatever
    the number of columns and stays inside whole-stage code generation
    (a wide aggregate with several functions per column exceeds the code
    generator's limits and falls back to interpretation).
    """
    tall = base.select(
        *gk,
        "_y",
        F.inline(F.array(*[F.struct(F.lit(i).alias("_c"), F.col(f"_x{i}").alias("_v")) for i in range(m)])),
    )
    x, y = F.col("_v"), F.col("_y")
    simple = {
        "max": F.max(x),
        "min": F.min(x),
        "mean": F.avg(x),
        "std": F.stddev_samp(x),
        "cor_pearson": pearson(x, y),
        "distinct": F.approx_count_distinct(normalized_zero(x), rsd).cast("double"),
    }
    aggs = [simple[s].alias(s) for s in wanted if s in simple]
    quantiles = [q for q, _ in QUANTILE_POINTS if q in wanted]
    if quantiles:
        ps = [p / 10000 for q, p in QUANTILE_POINTS if q in quantiles]
        aggs.append(F.percentile_approx(x, ps, accuracy).alias("_q"))
    agg = tall.groupBy(*gk, "_c").agg(*aggs)
    if quantiles:
        agg = agg.withColumns({q: F.element_at(F.col("_q"), j + 1) for j, q in enumerate(quantiles)}).drop("_q")
    return agg


def _materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and read it from there.

    The pair counts feed several branches (value statistics, both rank
    series, Spearman sums); Catalyst pushes different filters into each,
    so without this every branch would scan and unpivot the input again.
    A reliable checkpoint also means a lost executor costs a re-read of
    the counts, not a re-scan of the table.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _pair_counts(base: DataFrame, gk: list[str], m: int) -> DataFrame:
    """Rows per ``(groups, column, x, y)``; null and NaN are kept as keys."""
    tall = base.select(
        *gk,
        normalized_zero("_y").alias("_w"),
        F.inline(
            F.array(*[F.struct(F.lit(i).alias("_c"), normalized_zero(f"_x{i}").alias("_v")) for i in range(m)])
        ),
    )
    return tall.groupBy(*gk, "_c", "_v", "_w").agg(F.count(F.lit(1)).alias("_k"))


# Series ranked together by one ``running_counts`` call.
_RAW_X, _RANK_X, _RANK_Y = 0, 1, 2


def _spearman_pairs(pairs: DataFrame, gk: list[str], mode: str) -> DataFrame:
    """The ``(x, y)`` pairs Spearman ranks: zero-filled, or complete ones only."""
    if mode == "zero":
        return pairs.select(*gk, "_c", zero_filled("_v").alias("_v"), zero_filled("_w").alias("_w"), "_k")
    return pairs.where(_present("_v") & _present("_w"))


def _ranked_values(
    pairs: DataFrame,
    gk: list[str],
    mode: str,
    raw_values: bool,
    spearman: bool,
    small: bool,
    target_ranks: "_TargetRanks | None" = None,
) -> DataFrame:
    """Value counts of every series with running counts.

    Series kinds: raw non-null x (exact distinct and quantiles), x and y as
    Spearman ranks them.  Stacking them lets one ranking pass serve all.
    With ``target_ranks`` known, the y series is not ranked here; instead
    each x value carries ``_s``, the sum of the target's centred ranks over
    its rows.
    """
    parts = []
    if spearman:
        sp = _spearman_pairs(pairs, gk, mode)
        if target_ranks is not None:
            parts.append(
                sp.select(
                    *gk,
                    "_c",
                    F.lit(_RANK_X).alias("_kind"),
                    F.col("_v").alias("_val"),
                    "_k",
                    (F.col("_k") * target_ranks.rank_of()).alias("_s"),
                )
            )
        else:
            kinds = [
                F.struct(F.lit(_RANK_X).alias("_kind"), F.col("_v").alias("_val")),
                F.struct(F.lit(_RANK_Y).alias("_kind"), F.col("_w").alias("_val")),
            ]
            parts.append(sp.select(*gk, "_c", "_k", F.lit(None).cast("double").alias("_s"), F.inline(F.array(*kinds))))
    if raw_values:
        parts.append(
            pairs.where(F.col("_v").isNotNull()).select(
                *gk, "_c", "_k", F.lit(None).cast("double").alias("_s"), F.lit(_RAW_X).alias("_kind"),
                F.col("_v").alias("_val"),
            )
        )
    stacked = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    counts = _materialized(
        stacked.groupBy(*gk, "_c", "_kind", "_val").agg(F.sum("_k").alias("_k"), F.sum("_s").alias("_s"))
    )
    return running_counts(counts, gk + ["_c", "_kind"], "_val", "_k", small_keys=small)


# Target series with at most this many distinct (group, column, value)
# entries are ranked on the driver and looked up as literals.
SMALL_TARGET_LIMIT = 256


class _TargetRanks:
    """Centred average ranks of a small target, per profiled column.

    Only used for ungrouped profiles: the lookup is built from array
    literals, one map per column (or one shared map when every column sees
    the same target series), so it costs a few plan nodes, not one per entry.
    """

    def __init__(self, rows: list, m: int, shared: bool):
        self.m = m
        self.shared = shared
        self.values: dict[int, list[float]] = {}
        self.ranks: dict[int, list[float]] = {}
        self.spread: dict[tuple, float] = {}
        by_column: dict[int, list[tuple[float, int]]] = {}
        for r in rows:
            by_column.setdefault(r["_c"], []).append((r["_w"], r["_k"]))
        for c, values in by_column.items():
            n = sum(k for _, k in values)
            below, spread = 0, 0.0
            # Values arrive in Spark's ascending order (no NaN occurs here).
            for w, k in values:
                rank = below + (k + 1) / 2.0 - (n + 1) / 2.0
                self.values.setdefault(c, []).append(float(w))
                self.ranks.setdefault(c, []).append(rank)
                spread += k * rank * rank
                below += k
            self.spread[(c,)] = spread

    def _lookup(self, c: int) -> Column:
        keys, ranks = self.values.get(c, [0.0]), self.ranks.get(c, [0.0])
        return F.map_from_arrays(F.lit(keys).cast("array<double>"), F.lit(ranks).cast("array<double>"))

    def rank_of(self) -> Column:
        if self.shared:
            return F.try_element_at(self._lookup(0), F.col("_w"))
        maps = F.array(*[self._lookup(c) for c in range(self.m)])
        return F.try_element_at(F.element_at(maps, F.col("_c") + 1), F.col("_w"))


def _small_target_ranks(base: DataFrame, gk: list[str], m: int, mode: str) -> "_TargetRanks | None":
    """Rank the target on the driver when its value counts are few.

    Only for ungrouped profiles.  The counts come from one aggregate of the
    rows by target value (no unpivot): with zero filling every column sees
    the same target series; with dropping, each column counts the rows
    where its value is present.
    """
    if gk:
        return None
    y = F.col("_y")
    if mode == "zero":
        per_value = base.groupBy(zero_filled(y).alias("_w")).agg(F.count(F.lit(1)).alias("_k0"))
    else:
        per_value = base.where(_present("_y")).groupBy(y.alias("_w")).agg(
            *[F.count_if(_present(f"_x{i}")).alias(f"_k{i}") for i in range(m)]
        )
    rows = per_value.orderBy("_w").limit(SMALL_TARGET_LIMIT + 1).collect()
    if len(rows) > SMALL_TARGET_LIMIT:
        return None
    tall = []
    for i in range(m):
        for r in rows:
            k = r["_k0"] if mode == "zero" else r[f"_k{i}"]
            if k:
                tall.append({"_c": i, "_w": r["_w"], "_k": k})
    return _TargetRanks(tall, m, shared=(mode == "zero"))


def _small_target_ranks_from_pairs(pairs: DataFrame, gk: list[str], mode: str) -> "_TargetRanks | None":
    """As ``_small_target_ranks``, for ungrouped data already reduced to pair counts."""
    if gk:
        return None
    sp = _spearman_pairs(pairs, gk, mode)
    counts = sp.groupBy("_c", "_w").agg(F.sum("_k").alias("_k"))
    rows = counts.orderBy("_c", "_w").limit(SMALL_TARGET_LIMIT + 1).collect()
    if len(rows) > SMALL_TARGET_LIMIT:
        return None
    m = 1 + max((r["_c"] for r in rows), default=0)
    return _TargetRanks(rows, m, shared=False)


def _spearman_small_target(ranked: DataFrame, gk: list[str], target: _TargetRanks) -> DataFrame:
    keys = gk + ["_c"]
    rank = F.col("_below") + (F.col("_k") + 1) / 2.0 - (F.col("_n") + 1) / 2.0
    x_side = (
        ranked.where(F.col("_kind") == _RANK_X)
        .select(*keys, "_k", "_s", rank.alias("_rx"))
        .groupBy(*keys)
        .agg(
            F.sum(F.col("_rx") * F.col("_s")).alias("_sxy"),
            F.sum(F.col("_k") * F.col("_rx") * F.col("_rx")).alias("_sxx"),
        )
    )
    syy = F.element_at(
        F.lit([target.spread.get((c,)) for c in range(target.m)]).cast("array<double>"), F.col("_c") + 1
    )
    return x_side.select(
        *keys, F.try_divide(F.col("_sxy"), F.sqrt("_sxx") * F.sqrt(syy)).alias("cor_spearman")
    )


def _exact_distinct(pairs: DataFrame, gk: list[str]) -> DataFrame:
    values = pairs.where(F.col("_v").isNotNull()).select(*gk, "_c", "_v").distinct()
    return values.groupBy(*gk, "_c").agg(F.count(F.lit(1)).cast("double").alias("distinct"))


def _exact_value_stats(ranked: DataFrame, gk: list[str], quantiles: bool) -> DataFrame:
    reached = F.col("_below") + F.col("_k")
    aggs = [F.count(F.lit(1)).cast("double").alias("distinct")]
    if quantiles:
        aggs += [F.min(F.when(reached >= _quantile_threshold(p), F.col("_val"))).alias(q) for q, p in QUANTILE_POINTS]
    return ranked.where(F.col("_kind") == _RAW_X).groupBy(*gk, "_c").agg(*aggs)


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def _spearman(pairs: DataFrame, ranked: DataFrame, gk: list[str], mode: str) -> DataFrame:
    """Spearman's rho from per-value rank sums.

    With centred ranks rx, ry (mean zero): rho = sum(rx ry) / sqrt(sum(rx^2)
    sum(ry^2)).  sum(rx ry) is accumulated per distinct x as rx times the
    sum of ry over that value's rows, so ranks never return to the rows.
    """
    keys = gk + ["_c"]
    rank = F.col("_below") + (F.col("_k") + 1) / 2.0 - (F.col("_n") + 1) / 2.0
    y_ranks = ranked.where(F.col("_kind") == _RANK_Y).select(*keys, F.col("_val").alias("_w"), "_k", rank.alias("_ry"))
    x_ranks = ranked.where(F.col("_kind") == _RANK_X).select(*keys, F.col("_val").alias("_v"), "_k", rank.alias("_rx"))
    y_spread = y_ranks.groupBy(*keys).agg(F.sum(F.col("_k") * F.col("_ry") * F.col("_ry")).alias("_syy"))

    sp = _spearman_pairs(pairs, gk, mode)
    x_sums = (
        join_on(sp, y_ranks.select(*keys, "_w", "_ry"), keys + ["_w"])
        .groupBy(*keys, "_v")
        .agg(F.sum(F.col("_k") * F.col("_ry")).alias("_s"))
    )
    x_side = join_on(x_ranks, x_sums, keys + ["_v"]).groupBy(*keys).agg(
        F.sum(F.col("_rx") * F.col("_s")).alias("_sxy"),
        F.sum(F.col("_k") * F.col("_rx") * F.col("_rx")).alias("_sxx"),
    )
    return join_on(x_side, y_spread, keys).select(
        *keys,
        F.try_divide(F.col("_sxy"), F.sqrt("_sxx") * F.sqrt("_syy")).alias("cor_spearman"),
    )


def profile_pair_counts(
    counts: DataFrame,
    names: Sequence[str],
    exact: bool = True,
    spearman_nulls: str | None = "zero",
) -> DataFrame:
    """Profile pre-aggregated data: rows ``(column_name, x, y, count)``
    stand for ``count`` identical ``(x, y)`` rows of that column.

    This is the mergeable form of a profile: counts of several batches
    add up, so a stored count table can be refreshed batch by batch and
    profiled without revisiting old rows.  Moments are computed in two
    passes over the counts (sums, then sums of centred squares); a column
    whose smallest and largest values agree is treated as constant.
    Distinct counts and quantiles are always exact here.
    """
    names = list(names)
    mode = spearman_null_mode(spearman_nulls)
    index = F.element_at(
        F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[F.lit(i) for i in range(len(names))])),
        F.col("column_name"),
    )
    pairs = counts.select(
        index.alias("_c"),
        normalized_zero(F.col("x").cast("double")).alias("_v"),
        normalized_zero(F.col("y").cast("double")).alias("_w"),
        F.col("count").cast("long").alias("_k"),
    ).where(F.col("_c").isNotNull())
    pairs = _materialized(pairs.groupBy("_c", "_v", "_w").agg(F.sum("_k").alias("_k")))
    largest = pairs.groupBy("_c").agg(F.count(F.lit(1)).alias("_rows")).agg(F.max("_rows")).first()[0]
    if (largest or 0) <= ranks.SINGLE_TASK_ROWS:
        stats = _series_window_stats(pairs, [], list(STATISTICS), mode)
        return _finish(counts, [stats], [], [], names, list(STATISTICS), True)

    moments = _weighted_moments(pairs)
    target_ranks = _small_target_ranks_from_pairs(pairs, [], mode)
    ranked = _ranked_values(pairs, [], mode, True, True, True, target_ranks)
    stats = join_on(moments, F.broadcast(_exact_value_stats(ranked, [], True)), ["_c"], "left")
    spearman = (
        _spearman_small_target(ranked, [], target_ranks)
        if target_ranks is not None
        else _spearman(pairs, ranked, [], mode)
    )
    stats = join_on(stats, F.broadcast(spearman), ["_c"], "left")
    columns = counts.sparkSession.range(len(names)).select(F.col("id").cast("int").alias("_c"))
    stats = join_on(columns, F.broadcast(stats), ["_c"], "left")
    name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("_c") + 1)
    return stats.select(
        name_of.alias("column_name"),
        *[(F.coalesce(F.col(s), F.lit(0.0)) if s == "distinct" else F.col(s)).cast("double").alias(s) for s in STATISTICS],
    )


def _weighted_moments(pairs: DataFrame, gk: list[str] = (), small: bool = True) -> DataFrame:
    """Moments and Pearson from value counts, in two passes: sums first,
    then sums of centred products around the means of the first pass.

    A side whose smallest and largest values agree is constant, which
    makes the standard deviation exactly 0 and the correlation null.
    """
    gk = list(gk)
    keys = gk + ["_c"]
    k, v, w = F.col("_k"), F.col("_v"), F.col("_w")
    both = v.isNotNull() & w.isNotNull()
    first = pairs.groupBy(*keys).agg(
        F.max(v).alias("max"),
        F.min(v).alias("min"),
        F.sum(F.when(v.isNotNull(), k)).alias("_n"),
        F.sum(F.when(v.isNotNull(), k * v)).alias("_sx"),
        F.sum(F.when(both, k)).alias("_np"),
        F.sum(F.when(both, k * v)).alias("_px"),
        F.sum(F.when(both, k * w)).alias("_py"),
        F.max(F.when(both, v)).alias("_pxmax"),
        F.min(F.when(both, v)).alias("_pxmin"),
        F.max(F.when(both, w)).alias("_pymax"),
        F.min(F.when(both, w)).alias("_pymin"),
    ).withColumns(
        {
            "mean": F.col("_sx") / F.col("_n"),
            "_mx": F.col("_px") / F.col("_np"),
            "_my": F.col("_py") / F.col("_np"),
        }
    )
    means = first.select(*keys, "mean", "_mx", "_my")
    # Ungrouped, this is one row per profiled column and is broadcast; per
    # group its size follows the data and adaptive execution chooses.
    centred = join_on(pairs, F.broadcast(means) if small else means, keys)
    dx, px, py = v - F.col("mean"), v - F.col("_mx"), w - F.col("_my")
    second = centred.groupBy(*keys).agg(
        F.sum(F.when(v.isNotNull(), k * dx * dx)).alias("_m2"),
        F.sum(F.when(both, k * px * py)).alias("_sxy"),
        F.sum(F.when(both, k * px * px)).alias("_sxx"),
        F.sum(F.when(both, k * py * py)).alias("_syy"),
    )
    out = join_on(first, F.broadcast(second) if small else second, keys)
    constant_x = _is_constant("max", "min")
    std = (
        F.when(F.col("_n") < 2, F.lit(None))
        .when(constant_x, F.lit(0.0))
        .otherwise(F.sqrt(F.col("_m2") / (F.col("_n") - 1)))
    )
    return out.select(*keys, "max", "min", "mean", std.alias("std"), _pearson_of_sums().alias("cor_pearson"))
