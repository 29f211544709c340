"""Words and word-window hashes of whole texts, computed on Arrow buffers with numpy.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Words are hashed where they lie in the UTF-8 buffer, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
#: Values that are hashed at once; they fit into the processor's cache.
_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for positions 0 to n; only those of usual blocks are kept."""
    if len(_powers[0]) > n:
        return _powers[0], _powers[1]
    size = max(n + 1, 2 * _BLOCK)
    tables = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    if size == 2 * _BLOCK:
        _powers[:] = tables
    return tables[0], tables[1]


def _range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray | None = None) -> np.ndarray:
    """Hash of values[start:end] for each range, independent of where the range lies; ``codes`` stand for small values.

    Ranges are taken in blocks by their start, so the memory needed beside the result depends on the longest range, not on
    the number of values.
    """
    if len(starts) and (starts[1:] < starts[:-1]).any():
        order = np.argsort(starts, kind="stable")
        out = np.empty(len(starts), np.uint64)
        out[order] = _range_hashes(values, starts[order], ends[order], codes)
        return out
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        low = starts[a]
        b = int(np.searchsorted(starts, low + _BLOCK))
        part = values[low:ends[a:b].max()]
        part = part if codes is None else codes[part]
        up, down = _power_tables(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:len(part)], out=sums[1:])
        first = starts[a:b] - low
        out[a:b] = mix((sums[ends[a:b] - low] - sums[first]) * down[first])
        a = b
    return out


class Words:
    """The words of some texts: ``starts``/``ends`` in ``data``, hashes, and ``first[i]:first[i+1]`` of text i."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool):
        self.data = data
        inside = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[bounds] = True
        before = np.zeros(len(data) + 1, dtype=bool)
        before[1:] = inside
        after = np.zeros(len(data) + 1, dtype=bool)
        after[:-1] = inside
        self.starts = np.flatnonzero(after & (~before | edge))
        self.ends = np.flatnonzero(before & (~after | edge))
        self.hashes = _range_hashes(data, self.starts, self.ends, _LOWER_CODES if lower else _BYTE_CODES)
        self.first = np.searchsorted(self.starts, bounds)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start (word number) and hash of every window of ``length`` words that lies within one text."""
        n = len(self.hashes)
        if n < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        ok = np.ones(n + 1, dtype=bool)
        reach = np.zeros(n + 1, np.int64)
        ends = self.first[1:]
        np.add.at(reach, np.maximum(ends - length + 1, self.first[:-1]), 1)
        np.add.at(reach, ends, -1)
        ok = np.cumsum(reach)[:n] == 0
        starts = np.flatnonzero(ok)
        return starts, _range_hashes(self.hashes, starts, starts + length)


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of whole texts of about ``chunk_bytes``; a longer text is a run of its own.

    Yields (first row, end row, UTF-8 bytes, text bounds within them). A null text is empty.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + chunk_bytes, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def text_words(texts: pa.Array, lower: bool = False, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(first row, end row, words) for each run of texts of a batch."""
    for row, end, data, bounds in text_chunks(texts, chunk_bytes):
        yield row, end, Words(data, bounds, lower)


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position on, as far as they reach."""
    starts = np.arange(max(len(data) - length + 1, 0))
    return _range_hashes(data, starts, starts + length, _BYTE_CODES)


def stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for each stretch of bytes."""
    return _range_hashes(data, starts, ends, _BYTE_CODES)
