"""PII pseudonyms: private numbers and dates replaced by others of the same format.

A keyed Feistel network permutes all values of a format among themselves. So a value has the
same pseudonym in every document and however it is spaced, different values have different
ones, and a pseudonym passes the checks that the value passed. Who has the key could undo it;
nobody else can. E-mail addresses have no numeric format and get a keyed name instead.

A number counts as private only where its form and its checksum say so. Years, amounts,
times, barcodes and other ordinary numbers stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.tables import let, text_of

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
DATE = r"(?<![0-9])(?:(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|[0-9]{2}(?:\.[0-9]{2}\.|/[0-9]{2}/)(?:19|20)[0-9]{2})(?![0-9])"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"

# International dialling codes: those of one and two digits; all others have three.
DIAL_CODE = "(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
# After the code: area and two groups, a digit and four pairs, or digits without gaps. Without
# a code: (212) 555-0100 or 212-555-0100, which belong to code 1.
PHONE = (
    rf"\+{DIAL_CODE}[\x20.-]?(?:\(?[0-9]{{2,4}}\)?[\x20.-]?[0-9]{{3,4}}[\x20.-]?[0-9]{{3,4}}|[0-9](?:[\x20.-]?[0-9]{{2}}){{4}}|[0-9]{{7,12}})(?![0-9])"
    r"|(?:\([0-9]{3}\)\x20?|(?<![0-9+-])[0-9]{3}-)[0-9]{3}-[0-9]{4}(?![0-9-])"
)

# United States social security numbers: no area 000, 666 or 900 and above, no zero groups.
NATIONAL_ID = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"

# How many characters the international bank account numbers of each country have.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = (
    r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:"
    + "|".join(f"(?:{names.replace(' ', '|')})(?:\\x20?[A-Z0-9]){{{length - 2}}}" for length, names in IBAN_LENGTHS.items())
    + ")(?![A-Za-z0-9])"
)

# First digits and lengths of payment card numbers.
CARD = (
    "4[0-9]{15}(?:[0-9]{3})?|5[0-9]{15}|2(?:22[1-9]|2[3-9][0-9]|[3-6][0-9]{2}|7[01][0-9]|720)[0-9]{12}"
    "|3[47][0-9]{13}|3[0689][0-9]{12}|35[0-9]{14}|6[0-9]{15,18}"
)
CARD_IN_ONE = r"(?<![0-9])(?<![0-9]\.)[2-6][0-9]{13,18}(?!\.?[0-9])"
CARD_IN_THREE = r"(?<![0-9])3[0-9]{3}[\x20-][0-9]{6}[\x20-][0-9]{4,5}(?![0-9])"
# Numbers of four digits in a row, any four of which may be a card. They end before a date or
# a card in three groups.
FOURS = (
    r"(?<![0-9])[2-6][0-9]{3}"
    r"(?:[\x20-][0-9]{4}(?![0-9]|-[0-9]{2}-[0-9]{2}(?![0-9])|[\x20-][0-9]{6}[\x20-][0-9]{4})){3,}+"
)
PRIVATE = "|".join((EMAIL, IBAN, DATE, ADDRESS, PHONE, NATIONAL_ID, FOURS, CARD_IN_THREE, CARD_IN_ONE))

ROUNDS = 8
FIRST_DAY = "1900-01-01"
# Dates are days from the first on, written as two digits of these bases: until April 2100.
DAY_BASES = (270, 271)


def feistel(left: Column, right: Column, bases: tuple[Column, Column], kind: Column | str, key: Column | str) -> Column:
    """Permute all pairs below ``bases``: in turn, each side is shifted by a keyed hash of the other."""

    def shift(value: Column, turn: Column, base: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), *bases, turn, value), 256)
        return F.conv(F.substring(digest, 1, 14), 16, 10).cast("long") % base

    def turn(pair: Column, n: Column) -> Column:
        new_left = F.when(n % 2 == 1, (pair["left"] + shift(pair["right"], n, bases[0])) % bases[0]).otherwise(pair["left"])
        new_right = F.when(n % 2 == 0, (pair["right"] + shift(pair["left"], n, bases[1])) % bases[1]).otherwise(pair["right"])
        return F.struct(new_left.alias("left"), new_right.alias("right"))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _padded(number: Column, length: Column | int) -> Column:
    return F.lpad(number.cast("string"), length, F.lit("0"))


def _permuted_digits(digits: Column, kind: Column | str, key: Column) -> Column:
    """Other digits of the same number, for 2 to 30 of them."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    bases = tuple(F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long") for n in (half, rest))
    pair = feistel(digits.substr(F.lit(1), half).cast("long"), digits.substr(half + 1, rest).cast("long"), bases, kind, key)
    return let(pair, lambda p: F.concat(_padded(p["left"], half), _padded(p["right"], rest)))


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _in_place(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order; other characters stay."""
    placed = F.transform(
        _characters(value),
        lambda c, i: F.when(c.rlike("[0-9]"), digits.substr(F.length(_digits(value.substr(F.lit(1), i + 1))), F.lit(1))).otherwise(c),
    )
    return F.array_join(placed, "")


def luhn_sum(digits: Column) -> Column:
    """The checksum of payment card numbers, 0 if valid."""
    values = F.transform(F.reverse(_characters(digits)), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10


def iban_remainder(text: Column) -> Column:
    """The remainder by 97 of digits and letters, A being 10; 1 for a valid account number with its head last."""
    return F.aggregate(
        _characters(text),
        F.lit(0),
        lambda rest, c: F.when(c.rlike("[0-9]"), rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97,
    )


def _is_card(value: Column) -> Column:
    return let(_digits(value), lambda digits: digits.rlike(f"^(?:{CARD})$") & (luhn_sum(digits) == 0))


def _card(value: Column, key: Column) -> Column:
    """The first four digits name the issuer and stay; the last one makes the checksum valid."""

    def renamed(digits: Column) -> Column:
        inner = _permuted_digits(digits.substr(F.lit(5), F.length(digits) - 5), "card", key)
        return let(
            F.concat(digits.substr(1, 4), inner),
            lambda new: F.concat(new, F.pmod(-luhn_sum(F.concat(new, F.lit("0"))), F.lit(10)).cast("string")),
        )

    return let(let(_digits(value), renamed), lambda new: _in_place(value, new))


def _cards_among_fours(value: Column, key: Column) -> Column:
    """Each card among numbers of four digits is replaced, from left to right; the others stay."""

    def joined(parts: Column, begin: Column, length: Column | int) -> Column:
        return F.array_join(F.slice(parts, begin + 1, F.lit(length)), "")

    def last_end(places: Column, n: Column) -> Column:
        return F.coalesce(F.get(places, n - 1) + 4, F.lit(0))

    def replaced(parts: Column) -> Column:
        cards = F.filter(F.sequence(F.lit(0), F.size(parts) - 4), lambda at: _is_card(joined(parts, at, 4)))
        apart = F.aggregate(
            cards,
            F.array().cast("array<int>"),
            lambda done, at: F.when(last_end(done, F.size(done)) <= at, F.concat(done, F.array(at))).otherwise(done),
        )
        return let(apart, lambda places: rebuilt(parts, places))

    def rebuilt(parts: Column, places: Column) -> Column:
        done = F.transform(
            places,
            lambda at, n: F.concat(joined(parts, last_end(places, n), at - last_end(places, n)), _card(joined(parts, at, 4), key)),
        )
        rest = joined(parts, last_end(places, F.size(places)), F.size(parts))
        return F.struct(F.concat(F.array_join(done, ""), rest).alias("text"), F.size(places).alias("n"))

    # Each part keeps the gap behind it.
    return let(F.split(value, r"(?<=[\x20-])"), replaced)


def _iban(value: Column, key: Column) -> Column:
    """Country and letters stay, and the check digits follow the new number; null if they were wrong."""

    def renamed(plain: Column) -> Column:
        body, country, check = plain.substr(F.lit(5), F.length(plain)), plain.substr(1, 2), plain.substr(3, 2)
        valid = (iban_remainder(F.concat(body, country, check)) == 1) & check.between("02", "98") & (F.length(_digits(body)) > 1)

        def checked(digits: Column) -> Column:
            head_last = F.concat(_in_place(body, digits), country, F.lit("00"))
            return F.concat(_padded(98 - iban_remainder(head_last), 2), digits)

        return F.when(valid, let(_permuted_digits(_digits(body), "iban", key), checked))

    return let(let(F.replace(value, F.lit(" "), F.lit("")), renamed), lambda digits: F.when(digits.isNotNull(), _in_place(value, digits)))


def _phone(value: Column, key: Column) -> Column:
    """The dialling code stays, and the rest is permuted among the numbers below it."""
    code = F.regexp_extract(value, rf"^\+{DIAL_CODE}", 0)
    kind = F.concat(F.lit("phone"), F.when(code == "", "+1").otherwise(code))
    return let(
        value.substr(F.length(code) + 1, F.length(value)),
        lambda rest: F.concat(code, let(_permuted_digits(_digits(rest), kind, key), lambda digits: _in_place(rest, digits))),
    )


def _national_id(value: Column, key: Column) -> Column:
    """Permuted among all valid numbers: 898 areas, 99 groups and 9999 serial numbers."""
    area, group, serial = (value.substr(*place).cast("long") for place in ((1, 3), (5, 2), (8, 4)))
    area = area - F.when(area > 666, 2).otherwise(1)
    bases = (F.lit(898 * 99).cast("long"), F.lit(9999).cast("long"))

    def written(pair: Column) -> Column:
        new_area = F.floor(pair["left"] / 99) + 1
        new_area = new_area + F.when(new_area >= 666, 1).otherwise(0)
        return F.concat_ws("-", _padded(new_area, 3), _padded(pair["left"] % 99 + 1, 2), _padded(pair["right"] + 1, 4))

    return let(feistel(area * 99 + group - 1, serial - 1, bases, "national", key), written)


def _address(value: Column, key: Column) -> Column:
    """Four numbers up to 255 are a network address; null for others."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    base = F.lit(65536).cast("long")
    pair = feistel(F.get(parts, 0) * 256 + F.get(parts, 1), F.get(parts, 2) * 256 + F.get(parts, 3), (base, base), "address", key)
    new = let(
        pair,
        lambda p: F.concat_ws(
            ".", *(x.cast("string") for side in ("left", "right") for x in (F.floor(p[side] / 256), p[side] % 256))
        ),
    )
    return F.when(F.forall(parts, lambda p: p <= 255), new)


def _date(value: Column, key: Column) -> Column:
    """Dates that exist become others within the same two centuries; null for others."""

    def day(pattern: str) -> Column:
        return F.try_to_timestamp(value, F.lit(pattern)).cast("date")

    def moved(old: Column, pattern: str) -> Column:
        number = F.datediff(old, F.lit(FIRST_DAY).cast("date")).cast("long")
        bases = tuple(F.lit(b).cast("long") for b in DAY_BASES)
        pair = feistel(F.floor(number / DAY_BASES[1]), number % DAY_BASES[1], bases, "date", key)
        new = let(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["left"] * DAY_BASES[1] + p["right"]).cast("int")))
        return F.when(old.isNotNull(), F.date_format(new, pattern))

    return (
        F.when(value.contains("-"), moved(day("yyyy-MM-dd"), "yyyy-MM-dd"))
        .when(value.contains("."), moved(day("dd.MM.yyyy"), "dd.MM.yyyy"))
        .otherwise(moved(F.coalesce(day("dd/MM/yyyy"), day("MM/dd/yyyy")), "dd/MM/yyyy"))
    )


def pseudonym(value: Column, key: Column) -> Column:
    """The replacement ``text`` of one match, by its format, and how many private values ``n`` it held."""
    name = F.concat(F.lit("u"), F.substring(F.sha2(F.concat(key, F.lit(":email:"), F.lower(value)), 256), 1, 16), F.lit("@example.org"))
    new = (
        F.when(value.contains("@"), name)
        .when(value.rlike("^[A-Z]"), _iban(value, key))
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
        .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
        .when(value.rlike(f"^(?:{PHONE})$"), _phone(value, key))
        .when(value.rlike(f"^(?:{NATIONAL_ID})$"), _national_id(value, key))
        .when(_is_card(value), _card(value, key))
    )
    one = let(new, lambda text: F.struct(F.coalesce(text, value).alias("text"), text.isNotNull().cast("int").alias("n")))
    return F.when(value.rlike(f"^(?:{FOURS})$"), _cards_among_fours(value, key)).otherwise(one)


def pseudonymise(docs: DataFrame, key: str, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, text, n_replaced``, with private values replaced.

    Found are e-mail and network addresses; phone numbers with a dialling code, or written like
    (212) 555-0100 or 212-555-0100; payment cards, unbroken or in their usual groups, and
    international bank accounts, both with a valid checksum; United States social security
    numbers; and dates from 1900 to 2099 in the forms 2001-12-31, 31.12.2001 and 31/12/2001. A
    date that exists only as month/day/year is replaced by one in day/month/year.

    A null text stays null. Equal rows give equal rows; other columns are ignored. The key must
    not be empty. It isn't written into the query plan, so plans and event logs don't show it.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    whole = text_of(docs, text)
    found = F.when(whole.rlike("[0-9][0-9.]|@"), F.regexp_extract_all(whole, F.lit(PRIVATE), 0)).otherwise(F.array().cast("array<string>"))
    secret = docs.sparkSession.createDataFrame([(key,)], "key string").scalar()
    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"), found.alias("found"), secret.alias("key"))
    new = rows.select("doc_id", "text", F.transform("found", lambda value: pseudonym(value, F.col("key"))).alias("new"))
    joined = F.array_join(F.zip_with(F.split("text", PRIVATE), "new", lambda part, one: F.concat(part, F.coalesce(one["text"], F.lit("")))), "")
    return new.select(
        "doc_id",
        F.when(F.size("new") > 0, joined).otherwise(F.col("text")).alias("text"),
        F.aggregate("new", F.lit(0).cast("long"), lambda n, one: n + one["n"]).alias("n_replaced"),
    )
