"""Periodic runs of words, such as a phrase printed over and over, found on a grammar of the text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.storage import prepare_workers
from ebbtide.llm.words import Words, text_words

_RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
#: In a run of four periods, each window of at most this many words occurs twice.
_WINDOW = 5
#: Pairs of a nonterminal and a period that are tested at once.
_TESTS = 1 << 20


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... count - 1 for each of ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class _Equal:
    """Tests whether stretches of a sequence of word hashes are equal."""

    def __init__(self, codes: np.ndarray):
        base = 0xD1342543DE82EF95
        self.powers = np.full(len(codes) + 1, base, np.uint64)
        self.powers[0] = 1
        np.multiply.accumulate(self.powers, out=self.powers)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * self.powers[:-1], out=self.sums[1:])

    def same(self, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``left`` on equal those from ``right`` on; ``left`` lies before ``right``."""
        sums = self.sums
        return (sums[left + length] - sums[left]) * self.powers[right - left] == sums[right + length] - sums[right]

    def common(self, left: np.ndarray, right: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words agree from ``left`` and ``right`` on, or before them, up to ``limit``."""
        found = np.zeros(len(left), np.int64)
        step = 1 << max(int(limit.max(initial=0)).bit_length() - 1, 0)
        while step:
            rows = np.flatnonzero(found + step <= limit)
            shift = -found[rows] - step if back else found[rows]
            found[rows[self.same(left[rows] + shift, right[rows] + shift, step)]] += step
            step >>= 1
        return found


def repeated_zones(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Words in windows of ``size`` words that occur twice in their text, and the zone that each belongs to.

    A zone is a longest stretch of such words in one text.
    """
    starts, prints = words.windows(size)
    owner = np.searchsorted(words.first, starts, "right") - 1
    keys = prints + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    equal = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    steps = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(steps, starts[twice], 1)
    np.add.at(steps, starts[twice] + size, -1)
    inside = np.flatnonzero(np.cumsum(steps[:-1]) > 0)
    text = np.searchsorted(words.first, inside, "right") - 1
    new = (np.diff(inside, prepend=-2) > 1) | (np.diff(text, prepend=-1) != 0)
    return inside, np.cumsum(new) - 1


def pair_grammar(codes: np.ndarray, zones: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs of neighbouring symbols by new symbols until each zone is one symbol.

    Each step replaces the pairs that are at least half as frequent as the most frequent one, from left to right. Returns
    (nonterminal, start, middle, end) of every place where a nonterminal is derived; it joins ``codes[start:middle]`` and
    ``codes[middle:end]``.
    """
    _, symbols = np.unique(codes, return_inverse=True)
    symbols = symbols.astype(np.int64)
    starts, ends = np.arange(len(codes)), np.arange(1, len(codes) + 1)
    fresh, derived = len(codes), []
    while True:
        left = np.flatnonzero(zones[1:] == zones[:-1])
        if not len(left):
            break
        _, pair, count = np.unique(symbols[left] * fresh + symbols[left + 1], return_inverse=True, return_counts=True)
        often = 2 * count >= count.max()
        chosen = often[pair]
        left, pair = left[chosen], pair[chosen]
        # Of pairs that overlap in a row, every second one is replaced.
        new = np.flatnonzero(np.diff(left, prepend=-2) > 1)
        pick = _within(np.diff(new, append=len(left))) % 2 == 0
        left, pair = left[pick], pair[pick]
        names = fresh + pair
        derived.append((names, starts[left], ends[left], ends[left + 1]))
        symbols[left], ends[left] = names, ends[left + 1]
        stay = np.ones(len(symbols), dtype=bool)
        stay[left + 1] = False
        symbols, starts, ends, zones = symbols[stay], starts[stay], ends[stay], zones[stay]
        fresh += len(count)
    return tuple(np.concatenate(c) if derived else np.zeros(0, np.int64) for c in (zip(*derived) if derived else [()] * 4))


def _crossing_runs(equal: _Equal, starts: np.ndarray, middles: np.ndarray, ends: np.ndarray, least: int, power: int) -> tuple[np.ndarray, ...]:
    """(row, start, end, period) of periodic stretches that reach over the middle of codes[start:end], within it.

    A stretch of four or more periods has two of them on one side of the middle, so each period is first tested there.
    """
    out = []
    periods = (ends - starts) // power
    periods[ends - starts < least] = 0
    blocks = np.cumsum(periods) // _TESTS
    for block in np.unique(blocks[periods > 0]):
        rows = np.flatnonzero((blocks == block) & (periods > 0))
        row = np.repeat(rows, periods[rows])
        q = _within(periods[rows]) + 1
        a, m, e = starts[row], middles[row], ends[row]
        for at, fits in ((m, m + 2 * q <= e), (m - 2 * q, m - 2 * q >= a)):
            i = np.flatnonzero(fits)
            i = i[equal.same(at[i], at[i] + q[i], q[i])]
            p, period = at[i], q[i]
            first = p - equal.common(p, p + period, p - a[i], back=True)
            last = p + period + equal.common(p, p + period, e[i] - p - period)
            long = last - first >= np.maximum(least, power * period)
            out.append((row[i][long], first[long], last[long], period[long]))
    return _smallest_periods(*(np.concatenate(c) for c in zip(*out))) if out else (np.zeros(0, np.int64),) * 4


def _smallest_periods(row: np.ndarray, first: np.ndarray, last: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each stretch of a row once, with its smallest period."""
    order = np.lexsort((period, last, first, row))
    row, first, last, period = row[order], first[order], last[order], period[order]
    new = (np.diff(row, prepend=-1) != 0) | (np.diff(first, prepend=-1) != 0) | (np.diff(last, prepend=-1) != 0)
    return row[new], first[new], last[new], period[new]


def periodic_runs(words: Words, least: int, power: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, period) of all maximal periodic runs of some texts, by start, then period."""
    inside, zones = repeated_zones(words, min(least - 1, _WINDOW))
    codes = words.hashes[inside]
    names, starts, middles, ends = pair_grammar(codes, zones)
    if not len(names):
        return (np.zeros(0, np.int64),) * 3
    # Each nonterminal is looked at where it is first derived.
    _, example, number, places = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
    row, first, last, period = _crossing_runs(_Equal(codes), starts[example], middles[example], ends[example], least, power)
    by_name = np.argsort(number, kind="stable")
    begin = np.cumsum(places) - places
    copies = places[row]
    place = by_name[np.repeat(begin[row], copies) + _within(copies)]
    shift = starts[place] - np.repeat(starts[example][row], copies)
    first, last, period = np.repeat(first, copies) + shift, np.repeat(last, copies) + shift, np.repeat(period, copies)
    # Stretches of one period that share a whole period are one run.
    order = np.lexsort((first, period))
    first, last, period = first[order], last[order], period[order]
    lane = np.cumsum(np.diff(period, prepend=0) != 0) * (len(codes) + 1)
    reach = np.maximum.accumulate(last + lane)
    new = np.ones(len(first), dtype=bool)
    new[1:] = first[1:] + lane[1:] + period[1:] > reach[:-1]
    heads = np.flatnonzero(new)
    final = (reach - lane)[np.append(heads[1:], len(first)) - 1] if len(heads) else heads
    _, first, last, period = _smallest_periods(np.zeros(len(heads), np.int64), first[heads], final, period[heads])
    first, last = inside[first], inside[last - 1] + 1
    order = np.lexsort((period, first))
    return first[order], last[order], period[order]


def find_periodic_runs(docs: DataFrame, least: int = 6, power: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed_text) for every row of ``docs``.

    A run is a longest stretch of words with smallest period q, so that words q apart are identical, of at least ``least``
    words and ``power`` periods. ``runs`` holds start (word number from 0), length and period, by start, then period.
    ``collapsed_text`` keeps of each run the first q words, and all words outside runs, joined by one space.

    1. Words of a run lie in windows of five words that occur twice in the text; other words are left aside.
    2. The rest is compressed to a grammar whose rules each join two symbols, the most frequent pairs first.
    3. For each nonterminal the runs that cross its middle are found once, in its first derivation, then moved to all
       places where it is derived. There they are merged to maximal runs.

    Each text is handled whole, in memory that grows in proportion to it. A null or blank text has no runs and an empty
    ``collapsed_text``. Ids may be null, repeated or of any type; other columns are not read.
    """
    if least < 2 or power < 4:
        raise ValueError("runs need at least 2 words and 4 periods")
    prepare_workers(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, words in text_words(batch.column(1), chunk_bytes=4 << 20):
                first, last, period = periodic_runs(words, least, power)
                steps = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(steps, first + period, 1)
                np.add.at(steps, last, -1)
                kept = np.cumsum(steps[:-1]) == 0
                bounds = np.searchsorted(first, words.first)
                texts = []
                for i, text in enumerate(batch.column(1).slice(row, end - row).cast(pa.large_binary())):
                    own = (text.as_py() or b"").split()
                    if bounds[i] < bounds[i + 1]:
                        own = [own[j] for j in np.flatnonzero(kept[words.first[i]:words.first[i + 1]])]
                    texts.append(b" ".join(own))
                text_of = np.repeat(words.first[:-1], np.diff(bounds))
                runs = pa.StructArray.from_arrays(
                    [pa.array(x.astype(np.int64)) for x in (first - text_of, last - first, period)], ["start", "length", "period"])
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(row, end - row), "runs": pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), runs),
                    "collapsed_text": pa.array(texts, pa.binary()).cast(pa.string())})

    return rows.mapInArrow(find, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs {_RUNS}, collapsed_text string")
