"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name for ``F.col`` so dots, spaces and backticks are literal."""
    return "`" + name.replace("`", "``") + "`"


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two frames on same-named keys, treating null keys as equal.

    Keys of the result come from the left side (for right joins, from the
    right side).
    """
    if not keys:
        raise ValueError("join_on needs at least one key")
    r = right.select(*[F.col(quoted(c)).alias(f"__r_{c}") if c in keys else F.col(quoted(c)) for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(quoted(k)).eqNullSafe(F.col(quoted(f"__r_{k}")))
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    if how in ("right", "right_outer"):
        fixed = [F.col(quoted(f"__r_{k}")).alias(k) for k in keys]
    elif how in ("full", "full_outer", "outer"):
        fixed = [F.coalesce(F.col(quoted(k)), F.col(quoted(f"__r_{k}"))).alias(k) for k in keys]
    else:
        fixed = [F.col(quoted(k)) for k in keys]
    rest = [F.col(quoted(c)) for c in left.columns if c not in keys] + [
        F.col(quoted(c)) for c in right.columns if c not in keys
    ]
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined
    return joined.select(*fixed, *rest)
