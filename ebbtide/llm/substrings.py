"""Removal of long word passages that occur more than once anywhere in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.storage import prepare_workers
from ebbtide.llm.words import Words, text_words

_PROBES = "part int, own long, docs binary, counts binary, prints binary, marks binary"
_PROBE_SCHEMA = pa.schema([("part", pa.int32()), ("own", pa.int64()), *((name, pa.binary()) for name in ("docs", "counts", "prints", "marks"))])
_KEPT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])
_HITS = "bucket int, part int, later boolean, docs binary, counts binary, prints binary"


def _pack(values: np.ndarray) -> pa.Array:
    """One binary cell."""
    return pa.array([values.tobytes()], pa.binary())


def _part(prints: np.ndarray, parts: int) -> np.ndarray:
    """Hash range of each fingerprint, from its upper half."""
    return ((prints >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _dealt(prints: np.ndarray, docs: np.ndarray, marks: np.ndarray, parts: int, own: int, kind: type) -> Iterator[pa.RecordBatch]:
    """One row per hash range: its fingerprints, each once per document, and a mark for what it stands for.

    Fingerprints of ``kind`` uint32 keep the lower half, which with the hash range is enough to find anchors: a false
    one costs a look at the full windows around it.

    ``marks`` is 1 where the window is a reference block, 2 where it occurs twice in one document, or both.
    """
    part, prints = _part(prints, parts), prints.astype(kind)
    order = np.lexsort((prints, docs, part))
    part, docs, prints, marks = part[order], docs[order], prints[order], marks[order]
    first = np.flatnonzero((np.diff(prints, prepend=kind(0)) != 0) | (np.diff(docs, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
    if not len(first):
        return
    marks = np.bitwise_or.reduceat(marks, first) | np.where(np.diff(first, append=len(prints)) > 1, 2, 0).astype(np.uint8)
    part, docs, prints = part[first], docs[first], prints[first]
    bounds = np.searchsorted(part, np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(bounds)):
        a, b = bounds[p], bounds[p + 1]
        new = np.flatnonzero(np.diff(docs[a:b], prepend=-1))
        yield pa.record_batch({
            "part": pa.array([p], pa.int32()), "own": pa.array([own], pa.int64()), "docs": _pack(docs[a:b][new]),
            "counts": _pack(np.diff(new, append=b - a).astype(np.uint32)), "prints": _pack(prints[a:b]), "marks": _pack(marks[a:b])})


def _by_document(docs: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents in order, how many fingerprints each has, and these fingerprints."""
    order = np.argsort(docs, kind="stable")
    docs, prints = docs[order], prints[order]
    new = np.flatnonzero(np.diff(docs, prepend=docs[0] ^ 1)) if len(docs) else np.zeros(0, np.int64)
    return docs[new], np.diff(new, append=len(docs)).astype(np.uint32), prints


def _repeated(blocks_only: bool, kind: type, buckets: int, keep_first: bool):
    """Of one hash range, the fingerprints that occur at least twice, given back to the documents that have them.

    There is one row for each of ``buckets`` buckets of documents, so the number of rows depends on neither documents nor
    hits. With ``blocks_only`` one of the occurrences must be a reference block. With ``keep_first`` the document with the
    least id gets those alone that it repeats itself, in rows marked ``later``: all but the first occurrence are meant.
    """

    def run(table: pa.Table) -> pa.Table:
        column = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])
        docs = np.repeat(column("docs", np.int64), column("counts", np.uint32))
        prints, marks = column("prints", kind), column("marks", np.uint8)
        order = np.argsort(prints, kind="stable")
        first = np.flatnonzero(np.diff(prints[order], prepend=prints[order[0]] ^ kind(1)))
        either = np.bitwise_or.reduceat(marks[order], first)
        count = np.diff(first, append=len(prints))
        found = ((count > 1) | (either & 2 > 0)) & ((either & 1 > 0) | (not blocks_only))
        hit = np.zeros(len(prints), dtype=bool)
        hit[order] = np.repeat(found, count)
        later = np.zeros(len(prints), dtype=bool)
        if keep_first:
            later[order] = docs[order] == np.repeat(np.minimum.reduceat(docs[order], first), count)
            hit &= ~later | (marks & 2 > 0)
        docs, prints, later = docs[hit], prints[hit], later[hit]
        bucket = docs % buckets
        rows = []
        for n, again in np.unique(np.stack([bucket, later]), axis=1).T:
            own = (bucket == n) & (later == again)
            rows.append((n, bool(again), *(x.tobytes() for x in _by_document(docs[own], prints[own]))))
        columns = list(zip(*rows)) if rows else [()] * 5
        return pa.table({"bucket": pa.array(columns[0], pa.int32()), "part": pa.array([table.column("part")[0].as_py()] * len(rows), pa.int32()),
                         "later": pa.array(columns[1], pa.bool_()),
                         **{name: pa.array(column, pa.binary()) for name, column in zip(("docs", "counts", "prints"), columns[2:])}})

    return run


class _Hits:
    """Fingerprints found to be repeated, for each document of a bucket."""

    def __init__(self, table: pa.Table, kind: type):
        docs, prints = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for row in table.to_pylist():
            own = np.frombuffer(row["prints"], kind).astype(np.uint64)
            docs.append(np.repeat(np.frombuffer(row["docs"], np.int64), np.frombuffer(row["counts"], np.uint32)))
            prints.append(own | (np.uint64(row["part"]) << np.uint64(32)) if kind is np.uint32 else own)
        self.kind = kind
        self.docs, counts, self.prints = _by_document(np.concatenate(docs), np.concatenate(prints))
        self.bounds = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])

    def windows(self, words: Words, length: int, docs: np.ndarray, parts: int, later: bool = False) -> np.ndarray:
        """Starts of the windows whose fingerprints are among the hits of their document; with ``later`` not the first of each."""
        starts, prints = words.windows(length)
        if self.kind is np.uint32:
            prints = (_part(prints, parts).astype(np.uint64) << np.uint64(32)) | (prints & np.uint64(0xFFFFFFFF))
        bounds = np.searchsorted(starts, words.first)
        at = np.searchsorted(self.docs, docs)
        out = [np.zeros(0, np.int64)]
        for i, doc in enumerate(docs):
            if at[i] < len(self.docs) and self.docs[at[i]] == doc:
                a, b = bounds[i], bounds[i + 1]
                found = np.flatnonzero(np.isin(prints[a:b], self.prints[self.bounds[at[i]]:self.bounds[at[i] + 1]]))
                if later:
                    found = np.delete(found, np.unique(prints[a:b][found], return_index=True)[1])
                out.append(starts[a:b][found])
        return np.concatenate(out)


def _covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of ``length`` words that begins at one of ``starts``."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + length, -1)
    return np.cumsum(steps)[:n] > 0


def remove_repeated_passages(docs: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text",
                             keep_first: bool = False) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_text) for every row of ``docs``.

    A word is removed when some ``window`` consecutive words that hold it also start at another place, in this or any
    other document. With ``keep_first`` it must start earlier, in a document with a smaller id or before in the same
    one, so that one copy of each passage stays. ``kept_text`` holds the other words, joined by one space.

    1. Every text is cut into non-overlapping reference blocks of half a window. All rolling windows of that length are
       probed against the blocks: any repeated passage of ``window`` words holds a whole block at one of its places.
    2. Hits are extended: of the full windows around them, those that occur twice are the maximal repeats.

    Fingerprints travel in packed arrays, one for each hash range and run of texts, where a passage counts once for each
    document. A null or blank text has no words and an empty ``kept_text``. Rows that repeat an id count as different
    places, and so do rows with a null id. Ids are whole numbers. Other columns are not read.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    block = (window + 1) // 2
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    doc_id = F.col(id_column).cast("long")
    # A document without an id is known by its text.
    texts = (docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.xxhash64(text_column)).alias("place"), F.col(text_column).alias("text"))
             .withColumn("bucket", F.pmod("place", F.lit(parts)).cast("int")))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column(0).to_numpy()
            for row, _, words in text_words(batch.column(1), chunk_bytes=8 << 20):
                starts, prints = words.windows(block)
                owner = np.searchsorted(words.first, starts, "right") - 1
                marks = ((starts - words.first[owner]) % block == 0).astype(np.uint8)
                yield from _dealt(prints, places[row + owner], marks, parts, int(places[row]), np.uint32)

    def extend(texts: pa.Table, found: pa.Table) -> pa.Table:
        hits, out = _Hits(found, np.uint32), []
        texts = texts.filter(pc.is_in(texts.column("place"), pa.array(hits.docs))).combine_chunks()
        for batch in texts.to_batches():
            places = batch.column("place").to_numpy()
            for row, end, words in text_words(batch.column("text"), chunk_bytes=8 << 20):
                anchors = hits.windows(words, block, places[row:end], parts)
                near = _covered(np.maximum(anchors - window + block, 0), window - block + 1, len(words.hashes) + window)
                starts, prints = words.windows(window)
                wanted = near[starts]
                starts, prints = starts[wanted], prints[wanted]
                owner = np.searchsorted(words.first, starts, "right") - 1
                out += _dealt(prints, places[row + owner], np.zeros(len(prints), np.uint8), parts, int(places[row]), np.uint64)
        return pa.Table.from_batches(out, _PROBE_SCHEMA)

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        hits, again = (_Hits(found.filter(pc.equal(found.column("later"), later)), np.uint64) for later in (False, True))
        out = []
        for batch in texts.combine_chunks().to_batches():
            places = batch.column("place").to_numpy()
            for row, end, words in text_words(batch.column("text")):
                repeats = [hits.windows(words, window, places[row:end], parts), again.windows(words, window, places[row:end], parts, later=True)]
                gone = _covered(np.concatenate(repeats), window, len(words.hashes))
                removed = np.concatenate([[0], np.cumsum(gone)])[words.first]
                kept = []
                for a, b in zip(words.first[:-1], words.first[1:]):
                    stay = np.flatnonzero(~gone[a:b]) + a
                    # Neighbouring words that one space separates are copied together.
                    split = np.flatnonzero((words.starts[stay[1:]] != words.ends[stay[:-1]] + 1) | (words.data[words.ends[stay[:-1]]] != 32)) if len(stay) else stay
                    at = words.starts[stay[np.concatenate([[0], split + 1])]] if len(stay) else ()
                    to = words.ends[stay[np.concatenate([split, [len(stay) - 1]])]] if len(stay) else ()
                    kept.append(b" ".join([words.data[x:y].tobytes() for x, y in zip(at, to)]))
                out.append(pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(row, end - row), "n_words": pa.array(np.diff(words.first), pa.int64()),
                    "n_removed": pa.array(np.diff(removed), pa.int64()), "kept_text": pa.array(kept, pa.binary()).cast(pa.string())}))
        return pa.Table.from_batches(out, _KEPT_SCHEMA)

    def with_hits(probes: DataFrame, blocks_only: bool, kind: type, use, schema: str) -> DataFrame:
        """Texts and hits meet by buckets of documents, a few megabytes of text at a time."""
        hits = probes.groupBy("part").applyInArrow(_repeated(blocks_only, kind, parts, keep_first and not blocks_only), _HITS)
        return texts.groupBy("bucket").cogroup(hits.groupBy("bucket")).applyInArrow(use, schema)

    anchored = with_hits(texts.select("place", "text").mapInArrow(probe, _PROBES), True, np.uint32, extend, _PROBES)
    return with_hits(anchored, False, np.uint64, cut, "doc_id long, n_words long, n_removed long, kept_text string")


def without_repeated_passages(docs: DataFrame, window: int = 50, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of the text, but for the first copy of each; all else stays as it is.

    The first copy is the one in the document with the least id. An id names one document: rows that repeat it are taken
    as copies.
    """
    changed = (remove_repeated_passages(docs, window, id_column, text_column, keep_first=True).where("n_removed > 0").dropDuplicates(["doc_id"])
               .select(F.col("doc_id").alias("_id"), F.col("kept_text").alias("_kept")))
    return (docs.join(changed, F.col(id_column) == F.col("_id"), "left")
            .withColumn(text_column, F.coalesce("_kept", text_column)).select(docs.columns))
