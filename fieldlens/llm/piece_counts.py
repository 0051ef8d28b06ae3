"""Token counts: greedy word-piece lengths of texts without building the pieces.

Greedy segmentation takes the longest vocabulary piece at each place of a word. Done naively,
it reads characters again whenever a longer match fails. Here every node of the vocabulary's
trie has a failure link to the node where matching goes on after its greedy pieces are taken
off, and the number of those pieces, both computed beforehand. So each byte is read once.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from fieldlens.llm.tables import text_of

_CACHED_WORDS = 500_000


class PieceCounter:
    """Counts the greedy longest-match pieces of byte strings.

    Each single byte must be a piece, so that every string can be segmented.
    """

    def __init__(self, pieces: list[bytes]):
        nodes: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in pieces:
            at = 0
            for byte in piece:
                if byte not in nodes[at]:
                    nodes[at][byte] = len(nodes)
                    nodes.append({})
                    ends.append(False)
                at = nodes[at][byte]
            ends[at] = True
        if any(b not in nodes[0] or not ends[nodes[0][b]] for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes")
        link, popped = [0] * len(nodes), [0] * len(nodes)
        queue = deque((0, byte, child) for byte, child in nodes[0].items())
        while queue:
            parent, byte, node = queue.popleft()
            if ends[node]:
                # The whole path is one piece; matching starts anew.
                link[node], popped[node] = 0, 1
            else:
                # What the parent pops comes off first; then the byte has to fit behind the rest.
                at, count = link[parent], popped[parent]
                while byte not in nodes[at]:
                    count += popped[at]
                    at = link[at]
                link[node], popped[node] = nodes[at][byte], count
            queue.extend((node, b, child) for b, child in nodes[node].items())
        self.nodes, self.link, self.popped = nodes, link, popped

    def count(self, word: bytes) -> int:
        nodes, link, popped = self.nodes, self.link, self.popped
        at = total = 0
        for byte in word:
            while byte not in nodes[at]:
                total += popped[at]
                at = link[at]
            at = nodes[at][byte]
        while at:
            total += popped[at]
            at = link[at]
        return total


def read_ranks(content: bytes) -> list[bytes]:
    """The pieces in a file with a base64 piece and its rank on each line."""
    return [base64.b64decode(line.split()[0]) for line in content.splitlines() if line.strip()]


def count_pieces(
    docs: DataFrame, vocabulary_file: str | None = None, *, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its bytes, words and greedy pieces.

    A text is cut into words before each space between other characters, so the space belongs
    to the word after it, as byte-level vocabularies have it. A null text is empty and has no
    pieces. Repeated rows are counted alike; other columns are ignored. ``vocabulary_file``
    defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names; the calling
    process reads it.
    """
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[doc_id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(read_ranks(vocabulary.value))
        known: dict[bytes, int] = {}
        for batch in batches:
            sizes, words, pieces = [], [], []
            for value in batch.column(1):
                whole = value.as_py().encode("utf-8", "replace")
                first, *rest = whole.split(b" ")
                total = counter.count(first)
                for word in rest:
                    n = known.get(word)
                    if n is None:
                        if len(known) >= _CACHED_WORDS:
                            known.clear()
                        n = known[word] = counter.count(b" " + word)
                    total += n
                sizes.append(len(whole))
                words.append(len(rest) + bool(first))
                pieces.append(total)
            columns = [pa.array(c, pa.int64()) for c in (sizes, words, pieces)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_words", "n_pieces"])

    return docs.select(docs[doc_id].alias("doc_id"), text_of(docs, text).alias("text")).mapInArrow(
        run, f"doc_id {id_type}, n_bytes long, n_words long, n_pieces long"
    )
