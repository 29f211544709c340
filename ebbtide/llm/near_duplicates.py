"""Groups of documents whose sets of word shingles are alike: a parity-sketch similarity join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.components import connected_components
from ebbtide.llm.membership import with_likely
from ebbtide.llm.sketches import FREQUENCY_BITS, add_frequencies, bit_sketches, close_components, shingle_sets, sketch_keys
from ebbtide.llm.storage import prepare_workers, stored
from ebbtide.llm.words import mix

#: Sets in a block; a task compares the sets of one or two blocks.
BLOCK_SETS = 256
#: Sets of one meeting whose sketches a task compares with each other, or with as many more.
MEETING_SETS = 1024
_SHINGLES_AT_ONCE = 4096
_NO_ID = 1 << 62


def _long_array(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _frequent_cells(texts: DataFrame, shingle: int, percent: int) -> np.ndarray:
    """How frequent the contents of sketch cells are, as a class (twice the binary logarithm) for each place of a table.

    Every text is counted. A task reports the places that stand out among its own, and all others have class 0. The
    table has a fixed size, however many texts there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, np.int64)
        for batch in batches:
            for _, sizes, hashes in shingle_sets(batch.column(0), shingle):
                add_frequencies(total, sizes, hashes, percent)
        places = np.flatnonzero(total > max(2, 4 * total.mean()))
        yield pa.record_batch({"place": pa.array(places.astype(np.int32)), "n": pa.array(total[places])})

    found = texts.select("text").mapInArrow(run, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    classes = np.zeros(1 << FREQUENCY_BITS, np.uint8)
    classes[found.column("place").to_numpy()] = np.minimum(np.round(2 * np.log2(found.column("n").to_numpy())), 127)
    return classes


def _set_ids(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A fingerprint of each set; equal sets have equal ones."""
    filled = np.flatnonzero(sizes)
    ids = np.zeros(len(sizes), np.uint64)
    if len(filled):
        ids[filled] = np.bitwise_xor.reduceat(hashes, (np.cumsum(sizes) - sizes)[filled])
    return mix(ids + sizes.astype(np.uint64))


def _named_sets(shingle: int, percent: int):
    """Per document its set's size, fingerprint and bit sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sizes, hashes in shingle_sets(batch.column(1), shingle):
                yield pa.record_batch({"doc_id": batch.column(0).slice(row, len(sizes)), "n_shingles": pa.array(sizes.astype(np.int64)),
                                       "set_id": _long_array(_set_ids(sizes, hashes)), "bits": bit_sketches(sizes, hashes, percent)})

    return run


def _dealt_keys(shingle: int, percent: int, frequency: Broadcast, parts: int):
    """One row for each hash range and run of texts: the sets with a join key in that range, and the keys of each.

    The range is the upper part of a key, so 48 bits of it are enough to tell keys apart there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sizes, hashes in shingle_sets(batch.column(0), shingle):
                ids = _set_ids(sizes, hashes)
                owners, keys = sketch_keys(sizes, hashes, percent, frequency.value)
                # Of equal sets one is enough.
                _, kept = np.unique(ids, return_index=True)
                own = np.isin(owners, kept)
                owners, keys = owners[own], keys[own]
                part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                order = np.lexsort((owners, part))
                owners, keys = owners[order], keys[order]
                bounds = np.searchsorted(part[order], np.arange(parts + 1))
                for p in np.flatnonzero(np.diff(bounds)):
                    a, b = bounds[p], bounds[p + 1]
                    new = np.flatnonzero(np.diff(owners[a:b], prepend=-1))
                    cells = {"sets": ids[owners[a:b][new]], "counts": np.diff(new, append=b - a).astype(np.uint32),
                             "low": keys[a:b].astype(np.uint32), "high": (keys[a:b] >> np.uint64(32)).astype(np.uint16)}
                    yield pa.record_batch({"part": pa.array([p], pa.int32()), **{n: pa.array([v.tobytes()], pa.binary()) for n, v in cells.items()}})

    return run


def _meeting_sets(table: pa.Table) -> pa.Table:
    """Of one hash range, the sets that share a key: a row for each of them, once for keys that the same sets share."""
    column = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])
    sets = np.repeat(column("sets", np.uint64), column("counts", np.uint32))
    keys = column("low", np.uint32).astype(np.uint64) | (column("high", np.uint16).astype(np.uint64) << np.uint64(32))
    order = np.lexsort((sets, keys))
    sets, keys = sets[order], keys[order]
    new = np.append(True, (keys[1:] != keys[:-1]) | (sets[1:] != sets[:-1]))
    sets, keys = sets[new], keys[new]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(heads, append=len(keys))
    names = mix(np.bitwise_xor.reduceat(mix(sets), heads) + sizes.astype(np.uint64))
    shared = np.flatnonzero(sizes > 1)
    shared = shared[np.unique(names[shared], return_index=True)[1]]
    sizes = sizes[shared]
    at = np.repeat(heads[shared] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return pa.table({"meeting": _long_array(np.repeat(names[shared], sizes)), "set_id": _long_array(sets[at]),
                     "size": pa.array(np.repeat(sizes, sizes).astype(np.int64))})


def _close_sets(percent: int):
    """Of some meetings, each set beside the least one that it is joined to by sketches close enough for a link."""

    def run(table: pa.Table) -> pa.Table:
        column = lambda name: table.column(name).to_numpy()
        order = np.lexsort((column("high"), column("low"), column("meeting")))
        meeting = np.stack([column(name)[order] for name in ("meeting", "low", "high")])
        ids, first, node = np.unique(column("set_id")[order], return_index=True, return_inverse=True)
        sketches = table.column("bits").take(pa.array(order[first])).to_pylist()
        starts = np.flatnonzero(np.append(True, (meeting[:, 1:] != meeting[:, :-1]).any(axis=0)))
        root = close_components(column("n_shingles")[order][first], sketches, node, starts, percent)
        other = root != np.arange(len(root))
        return pa.table({"a": ids[other], "b": ids[root[other]]})

    return run


def _candidate_links(meetings: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """(a, b) fingerprints of sets that meet in a key and whose bit sketches don't rule out a link.

    Sketches are compared within a meeting. One of more than ``MEETING_SETS`` sets is cut into blocks, and every two
    blocks go to a task of their own; small meetings share tasks.
    """
    tasks = 4 * int(meetings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sketches = sketched.where("n_shingles > 0").groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits"))
    blocks = F.ceil(F.col("size") / MEETING_SETS).cast("int")
    own = F.pmod(F.xxhash64("set_id"), blocks).cast("int")
    return (meetings.repartition("set_id").dropDuplicates(["set_id", "meeting"]).join(sketches, "set_id")
            .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .select("meeting", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "set_id", "n_shingles", "bits")
            .groupBy(F.pmod(F.xxhash64("meeting", "low", "high"), F.lit(tasks)).alias("task"))
            .applyInArrow(_close_sets(percent), "a long, b long"))


def _shingle_arrays(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sizes, hashes in shingle_sets(batch.column(1), shingle):
                at = np.concatenate([[0], np.cumsum(sizes)])
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(row, len(sizes)),
                    "shingles": pa.array([hashes[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())})

    return run


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set in its component, where links join sets of that similarity."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, shared = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.flatnonzero(shared > 1)
    rank = np.full(len(shared), -1)
    rank[common] = np.arange(len(common))
    column = rank[column]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both = np.zeros((len(sets), len(sets)))
    for low in range(0, len(common), _SHINGLES_AT_ONCE):
        a, b = np.searchsorted(column, [low, low + _SHINGLES_AT_ONCE])
        has = np.zeros((len(sets), min(_SHINGLES_AT_ONCE, len(common) - low)), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        both += has @ has.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    np.fill_diagonal(linked, True)
    label = np.arange(len(sets))
    while True:
        least = np.where(linked, label[None, :], len(sets)).min(axis=1)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _links(percent: int):
    def run(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        order = np.argsort(nodes, kind="stable")
        arrays = table.column("shingles").to_pylist()
        label = linked_sets([np.frombuffer(arrays[i], np.uint64) for i in order], percent)
        nodes = nodes[order]
        other = label != np.arange(len(label))
        return pa.table({"a": nodes[other], "b": nodes[label[other]]})

    return run


def _strays(members: DataFrame, found: DataFrame, at, every) -> DataFrame:
    """(component, node, low, high) that brings every set outside a group's largest found component to all its sets."""
    parts = stored(members.join(found.withColumnRenamed("component", "part"), "node", "left")
                   .select("component", "blocks", "node", F.coalesce("part", "node").alias("part")))
    sizes = parts.groupBy("component", "part").count()
    largest = (sizes.groupBy("component").agg(F.max_by("part", F.struct("count", "part")).alias("largest"),
                                              F.ceil((F.sum("count") - F.max("count")) / BLOCK_SETS).cast("int").alias("stray_blocks"))
               .where("stray_blocks > 0"))
    split = parts.join(largest, "component")
    strays = split.where("part <> largest").select("component", "node", at("stray_blocks").alias("low"), every("blocks").alias("high"))
    return strays.union(split.select("component", "node", every("stray_blocks"), at("blocks")))


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when their sets of distinct lower-cased ``shingle``-word windows have a Jaccard
    similarity of ``percent`` / 100 or more; a document with fewer words has one shingle of all of them. The
    component is the least id reachable over links.

    1. Every set gets a parity sketch whose Hamming distance is a lower bound of the symmetric difference. Within a
       size band linked sets must have an equal cell among a known number of cells; those cells, rare contents first,
       are the join keys.
    2. Sets that share a key compare their bit sketches, a parity bit for each of some hash values, whose Hamming
       distance is a lower bound as well. Unlike texts that quote the same passage part here.
    3. The pairs left form candidate groups. A group is cut into blocks, and each block, with the group's first
       set, is compared exactly on the shingles. Sets that this leaves outside the group's largest component are then
       compared with all sets of the group; two sets that are connected already need no further look.

    Equal sets are one node throughout. A null or blank text has an empty set and is linked with nothing. Ids are whole
    numbers below 2**62, or null; rows with a null id are compared as well, and a group of them alone has a null component.
    Rows that repeat an id come out as often. Other columns are not read.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    own_id = F.col(id_column).cast("long")
    # A document without an id is known by its text, under a number above all ids.
    unnamed = F.xxhash64(text_column).bitwiseAND(_NO_ID - 1) + F.lit(_NO_ID)
    texts = docs.select(F.coalesce(own_id, unnamed).alias("doc_id"), F.col(text_column).alias("text"))
    frequency = spark.sparkContext.broadcast(_frequent_cells(texts, shingle, percent))
    sketched = stored(texts.mapInArrow(_named_sets(shingle, percent), "doc_id long, n_shingles long, set_id long, bits binary"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    meetings = (texts.select("text").mapInArrow(_dealt_keys(shingle, percent, frequency, parts), "part int, sets binary, counts binary, low binary, high binary")
                .groupBy("part").applyInArrow(_meeting_sets, "meeting long, set_id long, size long"))
    candidates = connected_components(_candidate_links(meetings, sketched, percent))

    sets = sketched.where("n_shingles > 0").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("node"))
    members = stored(candidates.withColumnRenamed("node", "set_id").join(sets, "set_id").select("component", "node"))

    def compared(dealt: DataFrame) -> DataFrame:
        """Links among the sets that ``dealt`` puts into the same task, by component, low and high."""
        wanted = dealt.select(F.col("node").alias("doc_id")).distinct()
        # Few texts are wanted, so most are turned away before the shuffle.
        likely = with_likely(texts, "doc_id", wanted).where("_likely").drop("_likely")
        shingles = (likely.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                    .mapInArrow(_shingle_arrays(shingle), "doc_id long, shingles binary")
                    .withColumnRenamed("doc_id", "node"))
        return stored(dealt.join(shingles, "node").groupBy("component", "low", "high").applyInArrow(_links(percent), "a long, b long"))

    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"), F.min("node").alias("first"))
    at = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    alike = compared(members.join(blocks, "component").select("component", "node", F.lit(-1).alias("low"), at("blocks").alias("high"))
                     .union(blocks.where("blocks > 1").select("component", "first", F.lit(-1), every("blocks"))))
    links = alike.union(compared(_strays(members.join(blocks.where("blocks > 1"), "component"), connected_components(alike), at, every)))
    components = connected_components(links)

    nodes = (sets.join(components, "node", "left")
             .select("set_id", "n_shingles", F.coalesce("component", "node").alias("component_id")))
    return (sketched.select("doc_id", "n_shingles", "set_id").join(nodes, ["set_id", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumns({name: F.when(F.col(name) < _NO_ID, F.col(name)) for name in ("doc_id", "component_id")}))


def keep_one_of_each_group(docs: DataFrame, shingle: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with the least id stays.

    Of rows that repeat an id one stays. Rows with a null id can't be compared by name and stay as they are.
    """
    groups = near_duplicate_groups(docs, shingle, percent, id_column, text_column)
    # Only ids that go or that repeat need a look; the rows of all others stay where they are.
    special = stored(groups.groupBy(F.col("doc_id").alias(id_column))
                     .agg(F.count("*").alias("_rows"), F.count_if(F.col("component_id") == F.col("doc_id")).alias("_firsts"))
                     .where("_rows > 1 or _firsts = 0"))
    marked = with_likely(docs, id_column, special.select(id_column))
    alone = marked.where("not _likely").drop("_likely")
    close = marked.where("_likely").drop("_likely")
    repeated = (close.join(special.where("_firsts > 0"), id_column, "left_semi").groupBy(F.col(id_column).alias("_id"))
                .agg(F.min_by(F.struct(*docs.columns), F.struct(text_column)).alias("_row")).select("_row.*"))
    return alone.unionByName(close.join(special, id_column, "left_anti")).unionByName(repeated).select(docs.columns)
