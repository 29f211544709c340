"""Removal of byte strings that already occur earlier in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.storage import prepare_workers
from ebbtide.llm.suffixes import equal_prefix_classes, ranges
from ebbtide.llm.words import gram_hashes, mix, stretch_hashes, text_chunks

_NO_ID = np.iinfo(np.int64).max
_CHUNK = 4 << 20
_CACHED = 1 << 15
#: Bytes of text that one suffix array covers; strings with one anchor stay together.
_BLOCK = 1 << 17
#: An anchor with more places than this is split by the strings around it.
_FREQUENT = 1 << 16
_LOW = np.uint64(0xFFFFFFFF)
_ANCHORS = "part int, ids binary, marks binary, counts binary, prints binary, size int"
_STRINGS = "part int, size int, ids binary, marks binary, starts binary, lengths binary, anchors binary, bytes long, text binary"
_SPANS = "id long, mark long, start long, length long"


def _packed(values: np.ndarray) -> pa.Array:
    """One compressed binary cell."""
    return pa.array([pa.compress(values.tobytes(), "zstd", asbytes=True)], pa.binary())


def _unpacked(table: pa.Table, name: str, kind: type, sizes: list[int]) -> np.ndarray:
    """The values of all cells of a column, one after the other."""
    width = np.dtype(kind).itemsize
    cells = [np.frombuffer(pa.decompress(cell, size * width, "zstd"), kind) for cell, size in zip(table.column(name).to_pylist(), sizes) if size]
    return np.concatenate(cells) if cells else np.zeros(0, kind)


def _part(prints: np.ndarray, parts: int) -> np.ndarray:
    """Hash range of each fingerprint, from its upper half."""
    return ((prints >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` bytes, place and hash of the least hashed gram in it, the leftmost of equal ones."""
    gram = length // 3
    span = length - gram + 1
    places, hashes = np.zeros(max(len(data) - length + 1, 0), np.int64), np.zeros(max(len(data) - length + 1, 0), np.uint64)
    # Blocks that fit into the processor's cache are several times faster than whole chunks.
    for start in range(0, len(places), _CACHED):
        own = gram_hashes(data[start:start + _CACHED + length - 1], gram)
        least, width = (own & ~_LOW) | np.arange(len(own), dtype=np.uint64), 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        if span > width:
            least = np.minimum(least[:width - span], least[span - width:])
        at = (least & _LOW).astype(np.int64)
        places[start:start + len(at)] = start + at
        hashes[start:start + len(at)] = own[at]
    return places, hashes


class Strings:
    """Stretches of some texts in which all windows of ``length`` bytes share an anchor.

    The anchor of a window is the least of the hashed grams in it, the leftmost of equal ones, so equal windows have equal
    anchors wherever they are. Each window belongs to one stretch: ``starts`` is its first byte, ``ends`` the end of its last
    window, ``text`` the number of its text, ``anchors`` the hash.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int):
        at, anchors = _anchors(data, length)
        limits = np.maximum(bounds[1:] - length + 1, bounds[:-1])
        # Windows that reach over the end of their text belong to no stretch.
        new = np.zeros(len(at) + 1, dtype=bool)
        new[1:-1] = at[1:] != at[:-1]
        new[bounds[:-1][bounds[:-1] < len(at)]] = True
        new[limits[limits < len(at)]] = True
        heads = np.flatnonzero(new[:-1]) if len(at) else np.zeros(0, np.int64)
        text = np.searchsorted(bounds, heads, "right") - 1
        stops = np.append(heads[1:], len(at))
        inside = heads < limits[text]
        self.starts, self.text = heads[inside], text[inside]
        self.ends = np.minimum(stops[inside], limits[self.text]) + length - 1
        # The least hashes are small numbers, so they are spread again.
        self.anchors = mix(anchors[self.starts])


def _anchor_cells(ids: np.ndarray, marks: np.ndarray, strings: Strings, parts: int) -> Iterator[pa.RecordBatch]:
    """One row for each hash range: anchors of each text, each once, with its count in the sign of a mark."""
    part, low = _part(strings.anchors, parts), (strings.anchors & _LOW).astype(np.uint32)
    order = np.lexsort((low, strings.text, part))
    part, text, low = part[order], strings.text[order], low[order]
    bounds = np.searchsorted(part, np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(bounds)):
        a, b = bounds[p], bounds[p + 1]
        new = np.flatnonzero(np.diff(text[a:b], prepend=-1))
        own = text[a:b][new]
        yield pa.record_batch({
            "part": pa.array([p], pa.int32()), "ids": _packed(ids[own]), "marks": _packed(marks[own]),
            "counts": _packed(np.diff(new, append=b - a).astype(np.uint32)), "prints": _packed(low[a:b]), "size": pa.array([len(own)], pa.int32())})


def _shared_anchors(frequent: int):
    """Of one hash range, the anchors that occur at least twice, for each text that has them.

    The anchor is given with its hash range in the upper half; it is negative if it has more than ``frequent`` places.
    """

    def run(table: pa.Table) -> pa.Table:
        sizes = table.column("size").to_pylist()
        ids, marks = _unpacked(table, "ids", np.int64, sizes), _unpacked(table, "marks", np.int64, sizes)
        counts = _unpacked(table, "counts", np.uint32, sizes)
        held = np.add.reduceat(counts, np.cumsum([0, *sizes[:-1]])).tolist()
        prints = _unpacked(table, "prints", np.uint32, held)
        text = np.repeat(np.arange(len(ids)), counts)
        order = np.lexsort((text, prints))
        prints, text = prints[order], text[order]
        heads = np.flatnonzero(np.diff(prints.astype(np.int64), prepend=-1))
        places = np.diff(heads, append=len(prints))
        places = np.repeat(places, places)
        keep = (places > 1) & ((np.diff(prints.astype(np.int64), prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
        anchor = (table.column("part")[0].as_py() << 32) | prints[keep].astype(np.int64)
        anchor = np.where(places[keep] > frequent, -1 - anchor, anchor)
        return pa.table({"id": ids[text[keep]], "mark": marks[text[keep]], "anchor": anchor})

    return run


def _string_cells(data: np.ndarray, ids: np.ndarray, marks: np.ndarray, offsets: np.ndarray, strings: Strings, shared: np.ndarray, often: np.ndarray,
                  length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Strings with a shared anchor, dealt by it. Of equal strings only the first has its text sent along.

    A string with a very frequent anchor is cut into its windows, which are dealt by their own hash. Later copies of a string
    in these texts are surely repeats: they are dealt by their text, with length 0 as anchor.
    """
    pick = np.flatnonzero(shared & ~often)
    split = np.flatnonzero(often)
    windows = ranges(strings.starts[split], strings.ends[split] - strings.starts[split] - length + 1)
    starts = np.concatenate([strings.starts[pick], windows])
    ends = np.concatenate([strings.ends[pick], windows + length])
    text = np.searchsorted(offsets, starts, "right") - 1
    content = stretch_hashes(data, starts, ends) + (ends - starts).astype(np.uint64)
    anchors = np.concatenate([strings.anchors[pick], mix(content[len(pick):])])
    order, later = _ranked(content, ids[text], marks[text], starts - offsets[text])
    again = np.zeros(len(order), dtype=bool)
    again[order] = later
    part = np.where(again, _part(mix(marks[text].astype(np.uint64)), parts), _part(anchors, parts))
    order = np.lexsort((starts, again, part))
    bounds = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(bounds)):
        own = order[bounds[p]:bounds[p + 1]]
        sent = own[~again[own]]
        letters = data[ranges(starts[sent], ends[sent] - starts[sent])]
        yield pa.record_batch({
            "part": pa.array([p], pa.int32()), "size": pa.array([len(own)], pa.int32()), "ids": _packed(ids[text[own]]), "marks": _packed(marks[text[own]]),
            "starts": _packed(starts[own] - offsets[text[own]]), "lengths": _packed((ends - starts)[own]),
            "anchors": _packed(np.where(again[own], np.uint64(0), anchors[own] | np.uint64(1))),
            "bytes": pa.array([len(letters)], pa.int64()), "text": _packed(letters)})


def _ranked(classes: np.ndarray, ids: np.ndarray, marks: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by class and place, and which members of that order have an earlier place in their class."""
    order = np.lexsort((starts, marks, ids, classes))
    classes = classes[order]
    first = np.maximum.accumulate(np.where(np.append(True, classes[1:] != classes[:-1])[:len(order)], np.arange(len(order)), 0))
    later = np.zeros(len(order), dtype=bool)
    for place in (ids, marks, starts):
        later |= place[order] != place[order[first]]
    return order, later


def _repeats_of_block(letters: np.ndarray, lengths: np.ndarray, ids: np.ndarray, marks: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(string, first window, number of windows) of each stretch of windows that also start earlier."""
    classes = equal_prefix_classes(letters, length)
    windows = lengths - length + 1
    string = np.repeat(np.arange(len(lengths)), windows)
    offset = ranges(np.zeros(len(lengths), np.int64), windows)
    own = classes[ranges(np.cumsum(lengths) - lengths, windows)]
    order, later = _ranked(own, ids[string], marks[string], starts[string] + offset)
    found = np.sort(order[later])
    new = np.flatnonzero((np.diff(found, prepend=-2) > 1) | (np.diff(string[found], prepend=-1) != 0))
    return string[found[new]], offset[found[new]], np.diff(new, append=len(found))


def _later_windows(length: int):
    """Stretches of one hash range that are covered by windows which also start earlier."""

    def run(table: pa.Table) -> pa.Table:
        sizes = table.column("size").to_pylist()
        ids, marks, starts, lengths = (_unpacked(table, name, np.int64, sizes) for name in ("ids", "marks", "starts", "lengths"))
        anchors = _unpacked(table, "anchors", np.uint64, sizes)
        letters = _unpacked(table, "text", np.uint8, table.column("bytes").to_pylist())
        at = np.cumsum(np.where(anchors == 0, 0, lengths)) - lengths
        # Of equal strings all but the first are repeats, and so are those marked as such.
        sent = np.flatnonzero(anchors)
        order, later = _ranked(stretch_hashes(letters, at[sent], at[sent] + lengths[sent]), ids[sent], marks[sent], starts[sent])
        again = np.concatenate([np.flatnonzero(anchors == 0), sent[order[later]]])
        out = [(ids[again], marks[again], starts[again], lengths[again])]
        order = sent[order[~later]]
        # A string that is alone with its anchor has nothing to be compared with.
        order = order[np.argsort(anchors[order], kind="stable")]
        new = np.append(np.diff(anchors[order]) != 0, True)
        order = order[~(new & np.append(True, new[:-1]))[:len(order)]]
        heads = np.flatnonzero(np.diff(anchors[order], prepend=np.uint64(0)))
        # Blocks end between anchors.
        reach = np.cumsum(lengths[order])[np.append(heads[1:], len(order)) - 1] if len(heads) else heads
        cuts = np.concatenate([[0], np.flatnonzero(np.diff(reach // _BLOCK)) + 1, [len(heads)]]) if len(heads) else [0]
        heads = np.append(heads, len(order))
        for a, b in zip(cuts[:-1], cuts[1:]):
            own = order[heads[a]:heads[b]]
            string, first, count = _repeats_of_block(letters[ranges(at[own], lengths[own])], lengths[own], ids[own], marks[own], starts[own], length)
            string = own[string]
            out.append((ids[string], marks[string], starts[string] + first, count + length - 1))
        return pa.table(dict(zip(("id", "mark", "start", "length"), (np.concatenate(c) for c in zip(*out)))))

    return run


def _without(data: np.ndarray, bounds: np.ndarray, spans: list[list[dict] | None]) -> Iterator[tuple[int, int, bytes]]:
    """(removed bytes, removed runs, kept bytes) of each text."""
    for a, b, own in zip(bounds[:-1], bounds[1:], spans):
        text = data[a:b]
        if not own:
            yield 0, 0, text.tobytes()
            continue
        steps = np.zeros(b - a + 1, np.int32)
        starts, lengths = (np.array([s[name] for s in own]) for name in ("start", "length"))
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + lengths, -1)
        gone = np.cumsum(steps[:-1]) > 0
        yield int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum() + gone[0]), text[~gone].tobytes()


def remove_repeated_bytes(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``; texts are taken as UTF-8 bytes.

    A byte is removed when some ``length`` bytes that hold it also start earlier: in a document with a smaller id, or further
    left in the same one. ``kept`` holds the other bytes, which need not be valid text; ``n_spans`` counts the removed runs.

    1. Each window of ``length`` bytes has an anchor, the least hashed gram in it. Equal windows have equal anchors, so
       windows whose anchor occurs once in the corpus are no repeats.
    2. The strings around the other anchors are dealt by anchor. There a Burrows-Wheeler transform of the strings shows which
       windows are equal (see ``suffixes``), and all but the earliest are repeats.

    Only anchors, strings with shared anchors and spans are gathered, never a whole corpus; equal strings of some megabytes of
    text travel once, and very frequent anchors are split by what surrounds them.

    Ids are whole numbers. A null id comes after all others. Rows that repeat an id and text are one document and get the same
    result; different texts under one id have some fixed order. A null text is empty. Other columns are not read.
    """
    if length < 24:
        raise ValueError("repeats need at least 24 bytes")
    spark = docs.sparkSession
    prepare_workers(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    own_id = F.col(id_column).cast("long")
    # The last bit of the mark tells a null id. So both joins read the same columns, and the texts are shuffled once for both.
    mark = F.xxhash64(own_id, text_column).bitwiseAND(F.lit(-2)).bitwiseOR(own_id.isNull().cast("long"))
    texts = docs.select(F.coalesce(own_id, F.lit(int(_NO_ID))).alias("id"), mark.alias("mark"), F.col(text_column).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for row, end, data, bounds in text_chunks(batch.column(2), _CHUNK):
                yield from _anchor_cells(ids[row:end], marks[row:end], Strings(data, bounds, length), parts)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks, hits = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            for row, end, data, bounds in text_chunks(batch.column(2), _CHUNK):
                own = hits.slice(row, end - row)
                known = own.flatten().to_numpy()
                named = lambda anchor, text: mix(anchor.astype(np.uint64) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                text = np.repeat(np.arange(end - row), own.value_lengths().to_numpy())
                found = Strings(data, bounds, length)
                keys = named((_part(found.anchors, parts) << 32) | (found.anchors & _LOW).astype(np.int64), found.text)
                often = np.isin(keys, named(-1 - known[known < 0], text[known < 0]))
                shared = np.isin(keys, named(known[known >= 0], text[known >= 0]))
                yield from _string_cells(data, ids[row:end], marks[row:end], bounds, found, shared, often, length, parts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, nameless = batch.column(0).to_numpy(), batch.column(1).to_numpy() & 1 > 0
            spans = batch.column(3).to_pylist()
            for row, end, data, bounds in text_chunks(batch.column(2), _CHUNK):
                removed, runs, kept = zip(*_without(data, bounds, spans[row:end]))
                yield pa.record_batch({
                    "doc_id": pa.array(ids[row:end], pa.int64(), mask=nameless[row:end]), "n_bytes": pa.array(np.diff(bounds), pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())})

    shared = (texts.mapInArrow(anchors, _ANCHORS).groupBy("part").applyInArrow(_shared_anchors(_FREQUENT), "id long, mark long, anchor long")
              .groupBy("id", "mark").agg(F.collect_list("anchor").alias("anchors")))
    spans = (texts.join(shared, ["id", "mark"]).mapInArrow(strings, _STRINGS)
             .groupBy("part").applyInArrow(_later_windows(length), _SPANS)
             .groupBy("id", "mark").agg(F.collect_list(F.struct("start", "length")).alias("spans")))
    return texts.join(spans, ["id", "mark"], "left").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
