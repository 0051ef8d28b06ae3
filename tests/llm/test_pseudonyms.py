"""Pseudonyms against a plain version, and ordinary numbers that must stay.

All private values here are made up for the tests, or public examples of their format.
"""

import hashlib
import random
import re
from datetime import date, timedelta

import pytest

from fieldlens.llm import pseudonyms
from tests.llm.samples import documents

KEY = "made-up key"


def permuted(left, right, bases, kind):
    for turn in range(1, 9):
        value, base = (right, bases[0]) if turn % 2 else (left, bases[1])
        digest = hashlib.sha256(f"{KEY}:{kind}:{bases[0]}:{bases[1]}:{turn}:{value}".encode()).hexdigest()
        shift = int(digest[:14], 16) % base
        left, right = ((left + shift) % base, right) if turn % 2 else (left, (right + shift) % base)
    return left, right


def digits(number, kind):
    half = len(number) // 2
    rest = len(number) - half
    left, right = permuted(int(number[:half]), int(number[half:]), (10**half, 10**rest), kind)
    return f"{left:0{half}}{right:0{rest}}"


def placed(value, new):
    source = iter(new)
    return re.sub("[0-9]", lambda _: next(source), value)


def card(value):
    number = re.sub("[^0-9]", "", value)
    new = number[:4] + digits(number[4:-1], "card")
    doubled = [sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(new))]
    return placed(value, new + str(-sum(doubled) % 10))


def phone(value, code="+1"):
    rest = value.removeprefix(code)
    return value[: len(value) - len(rest)] + placed(rest, digits(re.sub("[^0-9]", "", rest), "phone" + code))


def iban(value):
    plain = value.replace(" ", "")
    body = placed(plain[4:], digits(re.sub("[^0-9]", "", plain[4:]), "iban"))
    check = 98 - int("".join(str(int(c, 36)) for c in body + plain[:2] + "00")) % 97
    return placed(value, re.sub("[^0-9]", "", f"{check:02}{body}"))


def national_id(value):
    area, group, serial = map(int, value.split("-"))
    left, right = permuted((area - 1 - (area > 666)) * 99 + group - 1, serial - 1, (898 * 99, 9999), "national")
    area = left // 99 + 1
    return f"{area + (area >= 666):03}-{left % 99 + 1:02}-{right + 1:04}"


def moved(day, form):
    left, right = permuted(*divmod((day - date(1900, 1, 1)).days, 271), (270, 271), "date")
    return (date(1900, 1, 1) + timedelta(left * 271 + right)).strftime(form)


EXPECTED = {
    **{v: card(v) for v in ("4111111111111111", "4111 1111 1111 1111", "5555-5555-5555-4444", "378282246310005", "3782 822463 10005")},
    **{v: phone(v) for v in ("+1 555 123 4567", "+15551234567", "(555) 123-4567", "555-123-4567", "+1 (017) 555-7713")},
    **{v: phone(v, "+49") for v in ("+49 30 1234567", "+49301234567")},
    **{v: phone(v, "+33") for v in ("+33 6 12 34 56 78", "+33612345678")},
    **{v: iban(v) for v in ("GB29 NWBK 6016 1331 9268 19", "DE89370400440532013000", "AT61 1904 3002 3457 3201")},
    "078-05-1120": national_id("078-05-1120"),
    "899-99-9999": national_id("899-99-9999"),
    "2001-12-31": moved(date(2001, 12, 31), "%Y-%m-%d"),
    "31.12.1980": moved(date(1980, 12, 31), "%d.%m.%Y"),
    "12/31/1980": moved(date(1980, 12, 31), "%d/%m/%Y"),
}
ORDINARY = [
    "years 1990 1991 1992 1993",
    "years 2001 2002 2003 2004 2005",
    "rows 12 15 18 22 31 44 50",
    "isbn 9780306406157",
    "at 1609459200000 ms",
    "4006381333931",
    "4111 1111 1111 1112",
    "pi 3.1415926535897932",
    "DE89370400440532013001",
    "666-12-3456",
    "000-12-3456",
    "2001-13-45",
    "999.1.1.1",
    "AT 61 AND 1904",
]


def replaced(spark, texts, key=KEY):
    rows = pseudonyms.pseudonymise(documents(spark, texts), key).orderBy("doc_id").collect()
    return [(r.text, r.n_replaced) for r in rows]


def test_equals_plain_version_on_mixed_text(spark):
    r = random.Random(3)
    mixes = [[r.choice([*EXPECTED, *ORDINARY, "words", "AND"]) for _ in range(12)] for _ in range(80)]
    got = replaced(spark, [" ; ".join(mix) for mix in mixes])
    for mix, (text, n) in zip(mixes, got):
        assert text == " ; ".join(EXPECTED.get(v, v) for v in mix)
        assert n == sum(v in EXPECTED for v in mix)


def test_links_hold_however_values_are_written(spark):
    plain = [re.sub("[^0-9]", "", EXPECTED[v]) for v in ("+1 555 123 4567", "+15551234567", "4111 1111 1111 1111", "4111111111111111")]
    assert plain[0] == plain[1] and plain[2] == plain[3]
    assert plain[0][1:] == re.sub("[^0-9]", "", EXPECTED["(555) 123-4567"])


def test_cards_among_many_numbers(spark):
    one, new = "4111 1111 1111 1111", card("4111 1111 1111 1111")
    row = " ".join(["4000"] * 3001)
    texts = [f"{one} {one} 2001", f"4223 {one} 1999-01-01", f"{row} {one} {row}", f"{one} 3782 822463 10005", f"{one} AND AT61 1904 3002 3457 3201 AND"]
    got = replaced(spark, texts)
    assert got[0] == (f"{new} {new} 2001", 2)
    assert got[1] == (f"4223 {new} {moved(date(1999, 1, 1), '%Y-%m-%d')}", 2)
    assert got[2] == (f"{row} {new} {row}", 1)
    assert got[3] == (f"{new} {EXPECTED['3782 822463 10005']}", 2)
    assert got[4] == (f"{new} AND {EXPECTED['AT61 1904 3002 3457 3201']} AND", 2)


def test_odd_rows_and_key(spark, capfd):
    assert replaced(spark, [None, "", " ", "x" * 100_000]) == [(None, 0), ("", 0), (" ", 0), ("x" * 100_000, 0)]
    docs = documents(spark, ["4111111111111111"])
    assert pseudonyms.pseudonymise(docs.limit(0), KEY).count() == 0
    assert replaced(spark, ["4111111111111111"], "another key") != replaced(spark, ["4111111111111111"])
    pseudonyms.pseudonymise(docs, KEY).explain("extended")
    assert KEY not in capfd.readouterr().out
    with pytest.raises(ValueError):
        pseudonyms.pseudonymise(docs, "")
