"""Words of whole texts as numpy arrays, for operators that hash word windows.

Nothing here makes a Python object per word: positions and hashes come from the bytes of an
Arrow column. Hashes have 64 bits and depend on the words alone, so all tasks agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GAPS = np.zeros(256, bool)
_GAPS[[32, *range(9, 14)]] = True
_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
# Bytes of text handled at once; one longer text is handled alone.
SLICE_BYTES = 1 << 20

_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = np.multiply.accumulate(steps)
        if n > SLICE_BYTES + 1:
            return table
        _powers[base] = table
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, in constant time per pair."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values) + 1)[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece have about ``SLICE_BYTES`` bytes."""
    for batch in batches:
        sizes = np.cumsum(np.asarray(pc.binary_length(batch.column(column)).fill_null(0)), dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            before = sizes[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


class Words:
    """The words of each text of an Arrow string column without nulls.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``hashes`` has one value per word.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        gap = _GAPS[data]
        after_gap = np.ones(len(data) + 1, bool)
        after_gap[1:] = gap
        after_gap[offsets] = True
        starts = np.flatnonzero(~gap & after_gap[:-1])
        before_gap = np.ones(len(data) + 1, bool)
        before_gap[:-1] = gap
        before_gap[offsets] = True
        ends = np.flatnonzero(~gap & before_gap[1:]) + 1
        self.first = np.searchsorted(starts, offsets)
        self.hashes = span_hashes((_FOLDED if lower else _VALUES)[data], starts, ends)

    def windows(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each word on; the last ``size - 1`` are missing."""
        starts = np.arange(max(0, len(self.hashes) - size + 1))
        return span_hashes(self.hashes, starts, starts + size)
