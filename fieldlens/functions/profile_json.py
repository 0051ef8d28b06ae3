"""Profiles as JSON text and back.

Export writes one JSON object per profile with the eleven statistic keys.
Finite values are JSON numbers, written with Java's shortest round-trip
form so parsing gives back the same double bit for bit; NaN, Infinity and
-Infinity are written as those strings; null statistics as JSON null.

Import accepts any JSON object (surrounding white space allowed): a JSON
number gives its value, exponent forms included; the strings ``NaN``,
``Infinity`` and ``-Infinity`` give those values; a missing key, null or
any other value gives null; other keys (such as an ``ml_attr`` object) are
ignored; of a repeated key the last value counts.  Text that is null, invalid or not an object is unusable and is
set aside by the callers.  Parsing uses Spark's Variant type, so it runs
inside the JVM and scales with the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlens.operators.profile import STATISTICS

# Non-finite doubles and their JSON string spellings.
NON_FINITE_TEXT = (("NaN", float("nan")), ("Infinity", float("inf")), ("-Infinity", float("-inf")))

# Quotes and numbers as JSON has them; text that isn't an object goes to its own field.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unusable",
}


def json_value(c: Column) -> Column:
    """JSON text of one double: number, quoted non-finite name, or null."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit('"NaN"'))
        .when(c == float("inf"), F.lit('"Infinity"'))
        .when(c == float("-inf"), F.lit('"-Infinity"'))
        .otherwise(c.cast("string"))
    )


def profile_to_json(statistics: Sequence[str] = STATISTICS) -> Column:
    """A JSON object holding the named double columns of the current row."""
    members = [F.concat(F.lit(f'"{s}":'), json_value(F.col(s))) for s in statistics]
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def parsed_json(text: Column, statistics: Sequence[str] = STATISTICS) -> Column:
    """The members of ``text`` named in ``statistics`` as Variants when it is
    a JSON object, else null."""
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    # Only numbers with an exponent are parsed as doubles; others lose the sign of zero.
    signed = F.regexp_replace(trimmed, r"(:\s*-0(?:\.0+)?)(?=[\s,}])", "$1E0")
    members = ", ".join([f"`{s}` variant" for s in statistics] + ["unusable string"])
    v = F.from_json(signed, members, STRICT_JSON)
    return F.when(v["unusable"].isNull() & _is_one_value(trimmed), v)


def _is_one_value(text: Column) -> Column:
    """Whether the text ends where its first JSON value does.

    The parser stops there and accepts whatever follows. So the text has to be valid as the only
    element of an array and as the only member of an object; nothing more fits both.
    """
    element = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    member = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value string, unusable string", STRICT_JSON)
    return F.coalesce((F.size(element) == 1) & member["unusable"].isNull(), F.lit(False))


def statistic_from_json(v: Column, key: str) -> Column:
    """One statistic from a parsed profile object (see module docstring)."""
    member = v[key]
    kind = F.schema_of_variant(member)
    text = F.try_variant_get(member, "$", "string")
    is_number = kind.rlike(r"^(DOUBLE|FLOAT|DECIMAL|BIGINT|INT|SMALLINT|TINYINT)")
    out = F.when(is_number, F.try_variant_get(member, "$", "double"))
    for name, value in NON_FINITE_TEXT:
        out = out.when((kind == "STRING") & (text == name), F.lit(value))
    return out.cast("double")


def statistics_from_json(v: Column, statistics: Sequence[str] = STATISTICS) -> list[Column]:
    return [statistic_from_json(v, s).alias(s) for s in statistics]
