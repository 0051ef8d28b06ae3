"""Secret scans: credentials found by their form, and by the randomness of their characters.

Passwords and tokens that follow a telling name, access key ids and long hexadecimal runs are
found by patterns. Other secrets show as strings that are close to random: a window slides
over each long unbroken string, its character counts are kept up to date step by step, and the
Shannon entropy of the counts is compared with the threshold of the string's character class.
Known harmless forms are left out of this second search.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.llm.tables import text_of

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

WINDOW = 20
# Least bits a character in some window, by the character class of the whole string. Of random
# strings with as many characters as the window, about one in 200 stays below.
CLASSES = (
    (re.compile(r"[0-9a-fA-F]+"), 2.8),
    (re.compile(r"[A-Z2-7]+=*"), 3.28),
    (re.compile(r"[a-z0-9]+=*|[A-Z0-9]+=*"), 3.34),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.58),
)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Strings that look random but are no secrets: single-case words, words joined by capitals,
# identifiers in the 8-4-4-4-12 form, paths and joined words, and the alphabet or digits in order, as examples have them.
_PART = "([A-Za-z]{2,}|([A-Z]?[a-z]+|[A-Z]+)?[0-9]{1,4})"
ALLOWED = (
    re.compile(r"[a-z]+|[A-Z]+|[A-Z][a-z]+"),
    re.compile(r"[A-Za-z][a-z]{2,}([A-Z][a-z]{2,})*[0-9]{0,4}"),
    re.compile(r"[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}"),
    re.compile(rf"{_PART}([/_=-]+{_PART})+[/_=-]*"),
    re.compile(r".*(0123456789|abcdefghij|example).*", re.I),
)


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def highest_entropy(text: str, window: int = WINDOW) -> float:
    """The highest entropy, in bits a character, of any ``window`` neighbouring characters.

    The sum of ``n * log2(n)`` over the counts changes in two terms a step."""
    terms = [0.0] + [n * log2(n) for n in range(1, window + 1)]
    counts: dict[str, int] = {}
    total, least = 0.0, float("inf")
    for i, char in enumerate(text):
        if i >= window:
            n = counts[text[i - window]]
            counts[text[i - window]] = n - 1
            total += terms[n - 1] - terms[n]
        n = counts.get(char, 0)
        counts[char] = n + 1
        total += terms[n + 1] - terms[n]
        if i >= window - 1:
            least = min(least, total)
    return log2(window) - least / window if least < float("inf") else 0.0


def pattern_spans(text: str) -> list[Span]:
    """Secrets by form, sorted; per kind they don't overlap."""
    found = [Span(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    if ":" in text or "=" in text:
        found += [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    return sorted(found)


def random_spans(text: str, known: list[Span]) -> list[Span]:
    """Strings with a window of high entropy that are neither allowed nor part of a known span.

    One that reaches beyond a known span counts: the rest of it is secret too."""
    found = []
    for m in _CANDIDATE.finditer(text):
        string = m[0]
        if any(p.fullmatch(string) for p in ALLOWED) or any(s.start <= m.start() and m.end() <= s.end for s in known):
            continue
        limit = next(bits for chars, bits in CLASSES if chars.fullmatch(string))
        if highest_entropy(string) >= limit:
            found.append(Span(m.start(), 3, m.end()))
    return found


def redacted(text: str, spans: list[Span]) -> str:
    """The text with every stretch covered by spans replaced by ``[secret]``."""
    parts, done = [], 0
    for span in sorted(spans):
        if span.start >= done:
            parts += [text[done : span.start], "[secret]"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def scan_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: spans by kind, as counts and as a list ``kind:start:end``.

    Positions count code points, ends are exclusive. A null text is empty and has no spans.
    Repeated rows are scanned alike; other columns are ignored.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                whole = value.as_py()
                base = pattern_spans(whole)
                kinds = [s.kind for s in base]
                spans = sorted(base + random_spans(whole, base))
                digest = hashlib.sha256(_listed(base).encode()).hexdigest()
                rows.append((kinds.count(0), kinds.count(1), kinds.count(2), digest, _listed(spans), len(spans) - len(base)))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 6, types)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *columns], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"]
            )

    return docs.select(docs[doc_id].alias("doc_id"), text_of(docs, text).alias("text")).mapInArrow(
        scan,
        f"doc_id {id_type}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long",
    )


def redact_secrets(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """The documents with every secret replaced by ``[secret]``; all rows and columns stay."""

    @F.pandas_udf("string")
    def clean(texts):
        def one(whole):
            if whole is None:
                return None
            base = pattern_spans(whole)
            spans = base + random_spans(whole, base)
            return redacted(whole, spans) if spans else whole

        return texts.map(one)

    return docs.withColumn(text, clean(docs[text].cast("string")))
