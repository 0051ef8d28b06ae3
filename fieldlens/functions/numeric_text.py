"""Tolerant conversion of measurement text to double.

Feeds deliver measures as text with padding, missing markers and typing
slips.  The rule applied everywhere in the library:

* after trimming white space, a plain decimal (``12``, ``-0.5``, ``.5``,
  ``3.``) or exponent form (``3.2e0``) becomes that double;
* ``NaN`` and ``Infinity`` with an optional sign, in any letter case,
  become NaN and the signed infinity;
* anything else (``NA``, empty text, ``1,5``, ``-``, ``?``, ``TRACE``,
  ``n/a``, ``1d``, hex forms, ...) becomes null.

Everything is a JVM-side expression, so conversion stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that marks a missing measurement rather than a malformed one
# (compared after trimming white space).
MISSING_MARKERS = ("NA", "")

NAN_TEXT = r"^\s*[+-]?(?i:nan)\s*$"
POSITIVE_INFINITY_TEXT = r"^\s*\+?(?i:infinity)\s*$"
NEGATIVE_INFINITY_TEXT = r"^\s*-(?i:infinity)\s*$"

# Cell classes reported by ``cell_class``.
NULL_CELL, MISSING_CELL, FAILED_CELL, PARSED_CELL = "null", "missing", "failed", "parsed"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters a plain number (with surrounding white space) can consist of.
_PLAIN_CHARACTERS = "0123456789.eE+- \t\n\r\f\u000b"


def text_to_double(c) -> Column:
    """Convert measurement text to double under the rule above; never fails.

    Text made only of digits, signs, points, exponent letters and white
    space goes straight to Spark's cast (which returns null for malformed
    arrangements such as ``1.2.3`` or ``-``); only other text, a small
    share of real feeds, is matched against the NaN and Infinity patterns.
    """
    s = _col(c)
    plain = F.length(F.translate(s, _PLAIN_CHARACTERS, "")) == 0
    return (
        F.when(plain, s.try_cast(T.DoubleType()))
        .when(s.rlike(NAN_TEXT), F.lit(float("nan")))
        .when(s.rlike(POSITIVE_INFINITY_TEXT), F.lit(float("inf")))
        .when(s.rlike(NEGATIVE_INFINITY_TEXT), F.lit(float("-inf")))
    )


def as_double(c, data_type: T.DataType) -> Column:
    """Any numeric or text column as double; numbers keep their value."""
    s = _col(c)
    if isinstance(data_type, T.StringType):
        return text_to_double(s)
    if isinstance(data_type, T.DoubleType):
        return s
    if isinstance(data_type, (T.NumericType, T.BooleanType)):
        return s.cast(T.DoubleType())
    raise TypeError(f"cannot profile a column of type {data_type.simpleString()} as a number")


# White space removed by ``trimmed`` (the characters regular expressions call \s).
_WHITE_SPACE = " \t\n\r\f\u000b"


def trimmed(c) -> Column:
    """Text without leading and trailing white space."""
    return F.btrim(_col(c), F.lit(_WHITE_SPACE))


def is_missing_marker(c) -> Column:
    """True when trimmed text is one of ``MISSING_MARKERS``."""
    return trimmed(c).isin(*MISSING_MARKERS)


def cell_class(c) -> Column:
    """Classify a text cell as null, missing, failed or parsed."""
    s = _col(c)
    return (
        F.when(s.isNull(), F.lit(NULL_CELL))
        .when(is_missing_marker(s), F.lit(MISSING_CELL))
        .when(text_to_double(s).isNull(), F.lit(FAILED_CELL))
        .otherwise(F.lit(PARSED_CELL))
    )


def zero_filled(c) -> Column:
    """Null and NaN as 0.0; every other double, infinities included, unchanged."""
    s = _col(c)
    return F.coalesce(F.nanvl(s, F.lit(0.0)), F.lit(0.0))


def normalized_zero(c) -> Column:
    """Map -0.0 to 0.0 so that sketches count the two zeros as one value."""
    s = _col(c)
    return F.when(s == 0.0, F.lit(0.0)).otherwise(s)
