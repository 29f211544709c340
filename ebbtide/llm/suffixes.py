"""Classes of equal byte strings, from common prefixes derived on a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

_DIRECT = 8
_END = 0xFF


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of each range, one after the other."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _leading(text: np.ndarray) -> np.ndarray:
    """The first eight bytes from each position of a circular text on, as a number."""
    around = np.concatenate([text, np.resize(text, _DIRECT - 1)]).astype(np.uint64)
    key = np.zeros(len(text), np.uint64)
    for i in range(_DIRECT):
        key = (key << np.uint64(8)) | around[i:i + len(text)]
    return key


def suffix_array(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a circular text by their next ``depth`` bytes or more, and the rank of each position."""
    key = _leading(text)
    order = np.argsort(key)
    sorted_key = key[order]
    head = np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]])
    rank = np.empty(len(text), np.int64)
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(len(text)), 0))
    known = _DIRECT
    while known < depth:
        # Only positions that share their rank are sorted further, each within its group.
        tied = np.flatnonzero(~(head & np.append(head[1:], True)))
        if not len(tied):
            break
        own = order[tied]
        key = (rank[own] << 32) | np.concatenate([rank, np.resize(rank, known)])[own + known]
        by_key = np.argsort(key)
        own, key = own[by_key], key[by_key]
        order[tied] = own
        new = np.concatenate([[True], key[1:] != key[:-1]])
        head[tied] = new
        rank[own] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        known *= 2
    return order, rank


def equal_prefix_classes(text: np.ndarray, length: int) -> np.ndarray:
    """For each position of ``text``, a number that it shares with those where the same ``length`` bytes follow.

    ``text`` holds no byte 0xFF; positions with fewer than ``length`` bytes left have no meaning.

    The transform is searched breadth first. The positions that begin with some string form an interval of the suffix
    array; putting each possible byte before the string gives the intervals one byte deeper. The right end of an interval
    that is seen for the first time has the current depth as common prefix with its neighbour. The search goes on from such
    intervals alone, and stops at ``length``: what no end has parted by then is equal.
    """
    if length < _DIRECT:
        raise ValueError("strings need at least eight bytes")
    text = np.append(text, np.uint8(_END))
    n = len(text)
    order, _ = suffix_array(text, length)
    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable")
    target = np.empty(n, np.int64)
    target[by_byte] = np.arange(n)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    following, preceding = np.full(n, n), np.full(n, -1)
    following[by_byte[:-1][same]] = by_byte[1:][same]
    preceding[by_byte[1:][same]] = by_byte[:-1][same]
    # Prefixes shorter than eight bytes are compared directly.
    lead = _leading(text)[order]
    ends = np.append(np.flatnonzero(lead[1:] != lead[:-1]) + 1, n)
    starts = np.concatenate([[0], ends[:-1]])
    parted = np.zeros(n + 1, dtype=bool)
    parted[ends] = True
    for _ in range(_DIRECT, length):
        single = ends - starts == 1
        alone = target[starts[single]]
        starts, ends = starts[~single], ends[~single]
        sizes = ends - starts
        inside = ranges(starts, sizes)
        # The intervals of one depth are disjoint, so sorted starts and ends belong together.
        first = np.sort(target[inside[preceding[inside] < np.repeat(starts, sizes)]])
        last = np.sort(target[inside[following[inside] >= np.repeat(ends, sizes)]])
        starts, ends = np.concatenate([alone, first]), np.concatenate([alone, last]) + 1
        new = ~parted[ends]
        starts, ends = starts[new], ends[new]
        if not len(ends):
            break
        parted[ends] = True
    classes = np.empty(n, np.int64)
    classes[order] = np.cumsum(parted[:n])
    return classes[:-1]
