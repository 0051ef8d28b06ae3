"""License scans: notices and identifier tags, and what they permit together.

One Aho-Corasick automaton finds all notice phrases in a text's words in one pass. Identifier
tags hold an expression such as ``MIT OR (Apache-2.0 AND GPL-2.0-only WITH
Classpath-exception-2.0)``, which a shunting-yard parser evaluates: of alternatives the most
permissive counts, of requirements that hold together the least permissive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from fieldlens.llm.tables import text_of

# Phrases in lower-case words, and their labels. The first group is the base set.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
MORE_PHRASES = {
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit-text",
    "creative commons attribution": "cc-by",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc0": "public-domain",
    "public domain": "public-domain",
    "all rights reserved": "reserved",
}
TAG = "spdx license identifier"

# How freely text under a licence may be used: 1 without conditions, 0 not at all.
PERMISSION = {
    "public-domain": 1.0, "mit": 0.95, "mit-text": 0.95, "bsd": 0.95, "apache": 0.9, "cc-by": 0.9,
    "mpl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.3, "agpl": 0.2, "cc-by-nc": 0.1, "reserved": 0.0,
}
UNKNOWN = 0.5
# What an exception adds to the licence that it softens.
EXCEPTION = 0.1

# Starts of identifiers in tags, longest first where one starts another, and their labels.
IDENTIFIERS = {
    "mit": "mit", "apache": "apache", "agpl": "agpl", "lgpl": "lgpl", "gpl": "gpl", "mpl": "mpl", "bsd": "bsd", "cc0": "public-domain",
    "unlicense": "public-domain", "cc-by-nc": "cc-by-nc", "cc-by-sa": "cc-by-sa", "cc-by": "cc-by",
}
_BINDING = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_TAGGED = re.compile(r"SPDX-License-Identifier:[\x20\t]*([^\r\n]*)", re.I | re.A)
# Letters in lower case, digits and all characters beyond ASCII stay; the rest parts words.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


def identifier_label(name: str) -> str:
    """The label of an identifier in a tag: a known family, or the identifier itself."""
    plain = name.lower()
    return next((label for start, label in IDENTIFIERS.items() if plain.startswith(start)), plain)


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels in a licence expression and how permissive it is; None if it isn't well formed.

    ``with`` binds tighter than ``and``, and that tighter than ``or``. What follows the
    expression on its line, such as the end of a comment, is ignored.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator = waiting.pop()
        (right, b), (left, a) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, min(1.0, a + EXCEPTION)))
        else:
            values.append((left | right, max(a, b) if operator == "or" else min(a, b)))

    operand_next = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if operand_next:
            if token == "(":
                waiting.append(token)
            elif word in _BINDING or token == ")":
                return None
            else:
                label = identifier_label(token)
                values.append(({label}, PERMISSION.get(label, UNKNOWN)))
                operand_next = False
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                break
            waiting.pop()
        elif word in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[word]:
                apply()
            waiting.append(word)
            operand_next = True
        else:
            break
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


def phrase_automaton():
    """An automaton over texts of single-spaced words; it yields label, words and base flag."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrases, base in ((MORE_PHRASES, False), (BASE_PHRASES, True)):
        for phrase, label in phrases.items():
            automaton.add_word(f" {phrase} ", (label, len(phrase), base))
    automaton.add_word(f" {TAG} ", ("", len(TAG), False))
    automaton.make_automaton()
    return automaton


def scan_text(text: str, automaton) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of one text."""
    words = text.encode("utf-8", "replace").translate(_PLAIN).split()
    joined = f" {b' '.join(words).decode('utf-8', 'replace')} "
    places, base, labels, tagged = [], set(), set(), False
    at, seen = 0, 0
    for end, (label, size, is_base) in automaton.iter(joined):
        start = end - size - 1
        if is_base:
            # Phrases arrive by their end, so a start may lie a few words back.
            at, seen = (at + joined.count(" ", seen, start), start) if start >= seen else (at - joined.count(" ", start, seen), start)
            places.append(at)
            base.add(label)
        if label:
            labels.add(label)
        else:
            tagged = True
    score = min((PERMISSION[x] for x in labels), default=1.0 if tagged else 0.0)
    for m in _TAGGED.finditer(text) if tagged else ():
        found, permitted = evaluate(m[1]) or (set(), UNKNOWN)
        labels |= found
        score = min(score, permitted)
    first, last = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


def scan_licenses(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its words, places of base phrases, labels and a score.

    ``score`` is how freely the text may be used by the least permissive of its notices, from 0
    to 1; without any notice it is 0, as nothing is granted. A null text is empty. Repeated
    rows are scanned alike; other columns are ignored.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    fields = {
        "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
        "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
    }

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = phrase_automaton()
        for batch in batches:
            rows = [scan_text(text.as_py(), automaton) for text in batch.column(1)]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(fields), fields.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *fields])

    return docs.select(docs[doc_id].alias("doc_id"), text_of(docs, text).alias("text")).mapInArrow(
        scan,
        f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )
