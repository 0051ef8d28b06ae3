"""Packing: documents cut and joined into training sequences of equal cost.

Attention within a document costs a part that grows with its tokens and one that grows with
their square, so sequences with one long document take longer than those with many short
ones. Documents are dealt in descending length, each to the cheapest sequence that has room
for it. What fits nowhere whole is cut to fill the gaps, so that sequences are full.

Each task packs its own documents, in groups of bounded size, and reads them once.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fieldlens.llm.tables import text_of

# Cost of a document of n tokens: n + n * n / EVEN. At EVEN tokens both parts are equal.
EVEN = 1024
# Tokens that are packed together; this bounds a task's memory.
GROUP_TOKENS = 1 << 21
_CACHED_WORDS = 600_000


class Piece(NamedTuple):
    """Neighbouring tokens of one document; ``ids`` is a view of 4 bytes each."""

    doc: object
    start: int
    ids: memoryview
    doc_tokens: int

    def split(self, size: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[: 4 * size]), self._replace(start=self.start + size, ids=self.ids[4 * size :])

    @property
    def size(self) -> int:
        return len(self.ids) // 4


def _byte_ranks(model: dict) -> dict[bytes, int] | None:
    """The vocabulary of a byte-level BPE model as bytes, if ids follow the order of merges.

    Such files write visible bytes as themselves and the others as characters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    as_byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocabulary = model["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    ids = [vocabulary[left + right] for left, right in merges]
    if ids != sorted(ids):
        return None
    known = {vocabulary[c]: bytes([b]) for c, b in as_byte.items()}
    known |= {i: bytes(as_byte[c] for c in left + right) for i, (left, right) in zip(ids, merges)}
    return {piece: i for i, piece in known.items()}


class _Words(dict):
    """Ids of strings that follow a space, encoded when first asked for.

    None marks strings with white space at an end, or nothing but it: next to the space, that
    may belong to one token with it."""

    def __init__(self, encode: Callable[[str], bytes]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= _CACHED_WORDS:
            self.clear()
        apart = word and not word[0].isspace() and not word[-1].isspace()
        self[word] = ids = self.encode(" " + word) if apart else None
        return ids


class Encoder:
    """Token ids of a byte-level BPE tokenizer, as bytes of little-endian 32-bit integers.

    Such a tokenizer always starts a token at a single space between other characters. So
    texts are cut there, and each string between two cuts is encoded once and remembered.
    Texts with other white space beside a space, or with a special token's string, are encoded whole.
    """

    # How byte-level BPE cuts texts before it merges bytes.
    _pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = _byte_ranks(json.loads(tokenizer_json)["model"])
        if ranks:
            # For single words this gives the same ids in a tenth of the time.
            encode = tiktoken.Encoding("words", pat_str=self._pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
            self.words = _Words(lambda word: np.array(encode(word), "<u4").tobytes())
        else:
            self.words = _Words(self._encode)

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not first[-1:].isspace() and not any(s in text for s in self.special):
            ids = list(map(self.words.__getitem__, rest))
            if None not in ids:
                return b"".join([self._encode(first), *ids])
        return self._encode(text)


def balanced(pieces: list[Piece], length: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences of ``length`` tokens with about equal cost, and the pieces left over."""
    count = sum(p.size for p in pieces) // length
    if not count:
        return [], pieces
    room, cost = np.full(count, length), np.zeros(count)
    sequences: list[list[Piece]] = [[] for _ in range(count)]

    def put(piece: Piece, at: int) -> None:
        sequences[at].append(piece)
        room[at] -= piece.size
        cost[at] += piece.size + piece.size**2 / EVEN

    to_cut = []
    for piece in sorted(pieces, key=lambda p: -p.size):
        at = int(np.where(room >= piece.size, cost, np.inf).argmin())
        if room[at] >= piece.size:
            put(piece, at)
        else:
            to_cut.append(piece)
    left = []
    gaps = iter(np.argsort(-room, kind="stable"))
    at = next(gaps)
    for piece in to_cut:
        while piece.size:
            while at is not None and not room[at]:
                at = next(gaps, None)
            if at is None:
                left.append(piece)
                break
            head, piece = piece.split(min(piece.size, int(room[at])))
            put(head, at)
    return sequences, left


def _last_sequences(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Sequences whose lengths are powers of two, longest first, so that none needs padding."""
    total = sum(p.size for p in pieces)
    rest = list(reversed(pieces))
    for bit in reversed(range(total.bit_length())):
        if total >> bit & 1:
            room, sequence = 1 << bit, []
            while room:
                head, tail = (p := rest.pop()).split(min(p.size, room))
                sequence.append(head)
                room -= head.size
                if tail.size:
                    rest.append(tail)
            yield sequence


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize documents, end each with ``end_id`` and pack them into sequences of ``length``.

    One row per piece: the document, where the piece starts in it, its length and checksum,
    the document's tokens, and its sequence and place there. Sequences are full, but for a few
    at the end of each task, whose lengths are powers of two. ``length`` is one as well.

    A null text is empty, and an empty document still has its end token. Repeated rows are
    packed each on their own, and other columns are ignored. ``tokenizer_file`` defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names; the calling process reads it.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[doc_id].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(vocabulary.value)
        end = np.array([end_id], "<u4").tobytes()
        sequence_id = TaskContext.get().partitionId() << 36

        def rows(sequences, kind: pa.DataType) -> pa.RecordBatch:
            nonlocal sequence_id
            columns: list[list] = [[] for _ in names]
            for sequence in sequences:
                offset = 0
                for p in sequence:
                    for column, value in zip(columns, (p.doc, p.start, p.size, zlib.crc32(p.ids), p.doc_tokens, sequence_id, offset)):
                        column.append(value)
                    offset += p.size
                sequence_id += 1
            return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *[pa.array(c, pa.int64()) for c in columns[1:]]], names)

        waiting: list[Piece] = []
        tokens = 0
        kind = pa.int64()
        for batch in batches:
            kind = batch.schema.field(0).type
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                full = []
                for doc, ids in zip(part.column(0).to_pylist(), map(encode, part.column(1).to_pylist())):
                    piece = Piece(doc, 0, memoryview(ids + end), len(ids) // 4 + 1)
                    for _ in range(piece.size // length):
                        head, piece = piece.split(length)
                        full.append([head])
                    if piece.size:
                        waiting.append(piece)
                        tokens += piece.size
                if full:
                    yield rows(full, kind)
                if tokens >= GROUP_TOKENS:
                    sequences, waiting = balanced(waiting, length)
                    tokens = sum(p.size for p in waiting)
                    yield rows(sequences, kind)
        sequences, waiting = balanced(waiting, length)
        yield rows([*sequences, *_last_sequences(waiting)], kind)

    return docs.select(docs[doc_id].alias("doc_id"), text_of(docs, text).alias("text")).mapInArrow(
        pack, f"doc_id {id_type}, " + ", ".join(f"{n} long" for n in names[1:])
    )
