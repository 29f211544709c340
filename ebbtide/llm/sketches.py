"""Parity sketches of word-shingle sets.

A sketch has k cells. Each shingle falls into one cell, and a cell holds the XOR of its shingles' hashes. A shingle
that only one of two sets has can change one cell at most, so the number of differing cells (the Hamming distance of
the sketches) is a lower bound of the size of the symmetric difference.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ebbtide.llm.words import mix, text_words

BAND_GROWTH = 1.5
CELLS_PER_DIFFERENCE = 2
#: Places of the table that tells how frequent a cell's content is; contents share places by their hash.
FREQUENCY_BITS = 22


def size_bands(largest: int, percent: int) -> list[tuple[int, int, int]]:
    """Bands (least size, greatest size, greatest difference) that hold every pair of linked sets together.

    A band belongs to the pairs whose smaller set has ``low`` to ``low * BAND_GROWTH`` shingles. The larger set can
    have ``100 / percent`` times as many, and the symmetric difference is at most ``(100 - percent) / percent`` of
    the smaller size.
    """
    bands, low = [], 1
    while low <= largest:
        high = max(low, int(low * BAND_GROWTH) - 1)
        bands.append((low, high * 100 // percent, high * (100 - percent) // percent))
        low = high + 1
    return bands


def shingle_sets(texts: pa.Array, length: int):
    """(first row, set sizes, all sets' sorted hashes one after another) for each run of texts.

    A text with fewer words than a shingle has one shingle of all its words; one without words has an empty set.
    """
    for row, _, words in text_words(texts, lower=True):
        starts, hashes = words.windows(length)
        owner = np.searchsorted(words.first, starts, "right") - 1
        counts = np.diff(words.first)
        short = np.flatnonzero((counts > 0) & (counts < length))
        if len(short):
            whole = [np.bitwise_xor.reduce(mix(words.hashes[a:b] + np.arange(1, b - a + 1, dtype=np.uint64)))
                     for a, b in zip(words.first[short], words.first[short + 1])]
            at = np.searchsorted(owner, short)
            owner, hashes = np.insert(owner, at, short), np.insert(hashes, at, np.array(whole, np.uint64))
        bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            hashes[a:b].sort()
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield row, np.bincount(owner[new], minlength=len(counts)), hashes[new]


def _sketch_cells(sizes: np.ndarray, hashes: np.ndarray, percent: int):
    """(sets, greatest difference, owner, cell, shingles in it, key) of each band; ``owner`` counts within ``sets``.

    A key stands for band, cell and content. Empty cells come only where a set fills too few others.
    """
    ends = np.cumsum(sizes)
    for band, (low, high, most) in enumerate(size_bands(int(sizes.max(initial=0)), percent)):
        sets = np.flatnonzero((sizes >= low) & (sizes <= high))
        if not most or not len(sets):
            continue
        cells = int(np.ceil(CELLS_PER_DIFFERENCE * (most + 1)))
        n = sizes[sets]
        at = np.repeat(ends[sets] - np.cumsum(n), n) + np.arange(n.sum())
        values = hashes[at]
        # Hashes of a set are in order, and so are the cells: equal high parts of the hash share one.
        cell = np.repeat(np.arange(len(sets)), n) * cells + ((values >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(cell, prepend=-1))
        content, count, cell = np.bitwise_xor.reduceat(values, first), np.diff(first, append=len(cell)), cell[first]
        filled = np.bincount(cell // cells, minlength=len(sets))
        spare = [np.setdiff1d(np.arange(i * cells, (i + 1) * cells), cell)[:most + 1 - filled[i]] for i in np.flatnonzero(filled <= most)]
        if spare:
            empty = np.concatenate(spare)
            content, count, cell = (np.append(content, np.zeros(len(empty), np.uint64)), np.append(count, np.zeros(len(empty), np.int64)),
                                    np.append(cell, empty))
        owner, cell = np.divmod(cell, cells)
        yield sets, most, owner, cell, count, mix(content ^ mix(cell.astype(np.uint64) + np.uint64(band << 40)))


def _places(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def add_frequencies(total: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, percent: int) -> None:
    """Count the cells of some sets in ``total``, which has ``2 ** FREQUENCY_BITS`` places."""
    for *_, keys in _sketch_cells(sizes, hashes, percent):
        places, count = np.unique(_places(keys), return_counts=True)
        total[places] += count


def sketch_keys(sizes: np.ndarray, hashes: np.ndarray, percent: int, frequency: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(set number, key) such that two different linked sets always share a key.

    With at most d differing cells, any d + 1 cells of one sketch contain an equal one. Both sides take their first
    d + 1 cells in an order that depends on a cell's content alone, so the sketch whose choice reaches less far in that
    order has an equal cell that the other chose too. Any such order finds all links. This one puts rare contents first
    (by ``frequency``, a class of 0 to 127 for each place), then cells with most shingles, so that a passage
    that many texts quote brings few of them together.
    """
    owners, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for sets, most, owner, cell, count, key in _sketch_cells(sizes, hashes, percent):
        common = frequency[_places(key)].astype(np.int64) if frequency is not None else np.zeros(len(key), np.int64)
        order = np.lexsort((cell, -count, common, owner)) if len(sets) >= 1 << 14 else np.argsort(
            (owner << 49) | (common << 42) | ((1023 - np.minimum(count, 1023)) << 32) | cell, kind="stable")
        owner = owner[order]
        chosen = np.arange(len(owner)) - np.searchsorted(owner, owner) <= most
        owners.append(sets[owner[chosen]])
        keys.append(key[order[chosen]])
    return np.concatenate(owners), np.concatenate(keys)


def bit_sketches(sizes: np.ndarray, hashes: np.ndarray, percent: int) -> pa.Array:
    """For each set a row of parity bits: a shingle flips the bit that the low part of its hash names.

    The bits are a power of two, at least 64 and over twice the distance that unlike sets must exceed, so that chance
    hardly brings unlike sets close. A longer sketch folds to a shorter one by XOR of its halves.
    """
    wanted = np.maximum(64, 8 * sizes * (100 - percent) // (100 + percent))
    length = np.int64(1) << np.ceil(np.log2(wanted)).astype(np.int64)
    ends = np.cumsum(length)
    at = np.repeat(ends - length, sizes) + (hashes & np.repeat(length - 1, sizes).astype(np.uint64)).astype(np.int64)
    bits = np.packbits((np.bincount(at, minlength=length.sum()) & 1).astype(np.uint8), bitorder="little")
    offsets = np.append(0, ends // 8).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(bits.tobytes())])


def _folded(sketches: list[bytes], length: int) -> np.ndarray:
    """Sketches of ``length`` or more bytes as rows of ``length`` bytes."""
    rows = np.empty((len(sketches), length // 8), np.uint64)
    held = np.array([len(s) for s in sketches])
    for size in np.unique(held):
        of_size = np.flatnonzero(held == size)
        bits = np.frombuffer(b"".join([sketches[i] for i in of_size]), np.uint64).reshape(len(of_size), -1, length // 8)
        rows[of_size] = np.bitwise_xor.reduce(bits, axis=1)
    return rows


def _distances(bits: np.ndarray, a: np.ndarray, b: np.ndarray, words_at_once: int = 1 << 20) -> np.ndarray:
    """Hamming distances between rows ``a`` and ``b`` of ``bits``, some megabytes at a time."""
    step = max(1, words_at_once // bits.shape[1])
    out = np.empty(len(a), np.int64)
    for low in range(0, len(a), step):
        own = slice(low, low + step)
        out[own] = np.bitwise_count(bits[a[own]] ^ bits[b[own]]).sum(axis=1, dtype=np.int64)
    return out


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Components after pairs ``a``, ``b`` are joined; ``root`` names the least member of each."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    return root


def _meeting_pairs(node: np.ndarray, starts: np.ndarray, at_once: int = 1 << 17):
    """All pairs of members within each meeting, some at a time; meetings of one size are taken together."""
    sizes = np.diff(starts, append=len(node))
    for size in np.unique(sizes[sizes > 1]):
        of_size = starts[sizes == size]
        for gap in range(1, size):
            # Member i beside member i + gap.
            step = max(1, at_once // (size - gap))
            for low in range(0, len(of_size), step):
                left = (of_size[low:low + step, None] + np.arange(size - gap)).ravel()
                yield node[left], node[left + gap]


def close_components(sizes: np.ndarray, sketches: list[bytes], node: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """For each set the least set that it is joined to by pairs that may be linked.

    ``node`` holds the members of all meetings one after another, ``starts`` where each begins. A pair may be linked if
    neither its sizes nor the Hamming distance of its sketches show a similarity below ``percent`` / 100.
    """
    root = np.arange(len(sizes))
    lengths = np.array([len(s) for s in sketches])
    tables = {}
    for length in np.unique(lengths):
        # Linked sets differ so little in size that the longer sketch has few foldings.
        usable = np.flatnonzero((lengths >= length) & (lengths * percent <= 400 * length))
        place = np.full(len(sizes), -1)
        place[usable] = np.arange(len(usable))
        tables[length] = place, _folded([sketches[i] for i in usable], int(length))
    for a, b in _meeting_pairs(node, starts):
        small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
        open_pairs = (root[a] != root[b]) & (100 * small >= percent * large)
        a, b, total = a[open_pairs], b[open_pairs], (small + large)[open_pairs]
        shorter = np.minimum(lengths[a], lengths[b])
        for length in np.unique(shorter):
            these = np.flatnonzero(shorter == length)
            place, bits = tables[length]
            distance = _distances(bits, place[a[these]], place[b[these]])
            near = these[distance * (100 + percent) <= total[these] * (100 - percent)]
            root = _joined(root, a[near], b[near])
    return root
