"""Find months in which the distribution of a measure changed for good.

The year before a month is compared with the year from it on, so that seasons cancel out. The
distance of two distributions is the largest gap between their cumulative shares. It comes from
counts per value and month, in one pass over the reports, whatever the number of months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.functions.numeric_text import normalized_zero
from fieldlens.operators.ranks import running_counts
from fieldlens.operators.util import quoted
from fieldlens.session import checkpoint_root

YEAR = 12
# A break exceeds this many times sqrt(1/a + 1/b), for a and b values on its sides.
CRITICAL = 2.7


def _month_number(day: Column) -> Column:
    return F.year(day) * YEAR + F.month(day) - 1


def change_points(df: DataFrame, columns: Sequence[str], day: str) -> DataFrame:
    """One row per measure and month: ``column_name, month, distance, is_break``.

    ``columns`` are doubles and ``day`` is a date. Months have 12 months before them and 11
    after, counted from the first to the last month of ``df``; those without rows are months
    too. ``distance`` is null where a side has no values; null and NaN are none. A break has the
    largest distance of all months less than a year away, and of equal ones it is the earliest.
    """
    checkpoint_root(df.sparkSession)
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), normalized_zero(F.col(quoted(c))).alias("value")) for c in columns))
    tall = df.where(F.col(quoted(day)).isNotNull()).select(_month_number(F.col(quoted(day))).alias("month"), F.inline(cells))
    # Null stands for all rows without a value, so that their months count.
    number = F.when(~F.isnan("value"), F.col("value"))
    counts = tall.groupBy("column_name", "month", number.alias("value")).agg(F.count("*").alias("n")).checkpoint()
    first, last = counts.agg(F.min("month"), F.max("month")).first()
    months = range(0) if first is None else range(first + YEAR, last - YEAR + 2)
    grid = df.sparkSession.createDataFrame([(c, m) for c in columns for m in months], "column_name string, at int")

    # Each count takes part in the 12 months after it, and in its own and the 11 before.
    at = F.explode(F.sequence(F.col("month") - YEAR + 1, F.col("month") + YEAR)).alias("at")
    spread = counts.where("value is not null").select("column_name", "month", "value", "n", at)
    spread = spread.where(F.col("at").between(first + YEAR, last - YEAR + 1)) if months else spread.where(F.lit(False))
    is_before = F.col("month") < F.col("at")
    sides = [F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0)).alias(name) for name, side in (("before", is_before), ("after", ~is_before))]
    by_value = spread.groupBy("column_name", "at", "value").agg(*sides).checkpoint()
    totals = by_value.groupBy("column_name", "at").agg(F.sum("before").alias("a"), F.sum("after").alias("b")).where("a > 0 and b > 0")

    # Shares of a and b as whole numbers of 1/(a b), so that running sums are exact.
    def whole(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    step = (whole("before") * whole("b") - whole("after") * whole("a")).cast("decimal(38,0)")
    steps = by_value.join(totals, ["column_name", "at"]).select("column_name", "at", "value", "a", "b", step.alias("step")).checkpoint()
    gap = F.abs(F.col("_below") + F.col("step")).cast("double") / F.col("a") / F.col("b")
    distances = running_counts(steps, ["column_name", "at"], "value", "step").groupBy("column_name", "at", "a", "b").agg(F.max(gap).alias("distance"))

    near = Window.partitionBy("column_name").orderBy("at")
    earlier = F.coalesce(F.max("distance").over(near.rangeBetween(1 - YEAR, -1)), F.lit(-1.0))
    largest = F.max("distance").over(near.rangeBetween(0, YEAR - 1))
    limit = CRITICAL * F.sqrt(1 / F.col("a") + 1 / F.col("b"))
    is_break = (F.col("distance") > limit) & (F.col("distance") > earlier) & (F.col("distance") == largest)
    return grid.join(distances, ["column_name", "at"], "left").select(
        "column_name",
        F.make_date(F.floor(F.col("at") / YEAR).cast("int"), F.col("at") % YEAR + 1, F.lit(1)).alias("month"),
        "distance",
        F.coalesce(is_break, F.lit(False)).alias("is_break"),
    )
