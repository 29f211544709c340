"""Packing tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import json
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.llm.bpe import byte_symbols, ship_file
from ebbtide.llm.numbering import numbered
from ebbtide.llm.storage import prepare_workers, stored

#: Groups of equal cardinality into which the large lengths are rounded.
GROUPS = 256
#: Lengths below this share of a sequence are small: they fill the gaps.
SMALL_SHARE = 1 / 8
#: Encoded words that a Python worker keeps; beyond it the table is started anew.
KEPT_WORDS = 200_000
_TEXTS_AT_ONCE = 512
#: A control character that is a token of its own; words that hold it are encoded alone.
_MARK = "\x01"
#: Tokenizers with these steps encode runs of letters, digits and runs of other characters independently of each other.
_STEPS = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}
#: Of the Latin-1 characters: white space other than the line feed and the space, lower-case letters and digits.
_BLANKS, _LETTERS, _DIGITS = r"\t\x0b\x0c\r\x{85}\x{a0}", r"a-z\x{aa}\x{b5}\x{ba}\x{df}-\x{f6}\x{f8}-\x{ff}", r"0-9\x{b2}\x{b3}\x{b9}\x{bc}-\x{be}"


def _joined(parts: pa.Array, lengths: pa.Array) -> pa.Array:
    """Binary values joined in stretches of the given lengths; their bytes lie in this order already, so none is moved."""
    ends = np.frombuffer(parts.buffers()[1], np.int64)[np.append(0, np.cumsum(lengths.to_numpy()))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends.tobytes()), parts.buffers()[2]])


class WordTokens:
    """Token ids of whole texts from tables of encoded words and parts of words, for tokenizers that drop white space."""

    def __init__(self, path: str, kept: int = KEPT_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.kept = kept
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        (self.mark_id,) = self._ids(_MARK)
        stages = json.loads(self.tokenizer.to_str())
        self.splits = all(stages[name] == steps for name, steps in _STEPS.items())
        self.added = [token["content"] for token in stages["added_tokens"]]
        shown = {byte: symbol for symbol, byte in byte_symbols().items()}
        self.symbols = {i: "".join(shown[b] for b in chr(i).encode()) for i in range(256)}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn_pieces(self, pieces: list[str]) -> None:
        """Encode parts of words, which need no further steps than the tokenizer's last one."""
        tokenize = self.tokenizer.model.tokenize
        for piece in pieces:
            ids = [token.id for token in tokenize(piece.translate(self.symbols))]
            self.pieces[piece] = struct.pack(f"<{len(ids)}I", *ids)

    def _learn_words(self, words: list[str]) -> None:
        """Encode words; one text with a mark between the words costs far less than a call for each."""
        plain = [word for word in words if _MARK not in word]
        if plain:
            ids = np.array(self._ids(f" {_MARK} ".join(plain)), "<u4")
            ends = np.append(np.flatnonzero(ids == self.mark_id), len(ids)) * 4
            packed, at = ids.tobytes(), 0
            for word, end in zip(plain, ends.tolist()):
                self.words[word] = packed[at:end]
                at = end + 4
        for word in set(words).difference(plain):
            self.words[word] = np.array(self._ids(word), "<u4").tobytes()

    def _known(self, words: pa.Array, table: dict[str, bytes], learn: Callable[[list[str]], None]) -> pa.Array:
        """Ids of distinct words from a table, to which new words are added."""
        own = words.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in own if word not in table]
        if len(table) + len(new) > self.kept:
            table.clear()
            new = own
        learn(new)
        return pa.array([table[word] for word in own], pa.large_binary())

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words. Many rare ones differ in case and punctuation alone, so their parts are encoded once."""
        if not self.splits:
            return self._known(words, self.words, self._learn_words)
        whole = pc.match_substring_regex(words, r"['\x{100}-\x{10ffff}]")
        for token in self.added:
            whole = pc.or_(whole, pc.match_substring(words, token))
        lower = pc.replace_substring_regex(pc.utf8_lower(words.filter(pc.invert(whole))), f"[{_BLANKS}]", " ")
        parts = pc.split_pattern(pc.replace_substring_regex(lower, f"([{_DIGITS}]|[^ {_LETTERS}{_DIGITS}]+)", r" \1 "), " ")
        pieces = parts.flatten().dictionary_encode()
        ids = self._known(pieces.dictionary, self.pieces, self._learn_pieces).take(pieces.indices)
        both = pa.concat_arrays([_joined(ids, pc.list_value_length(parts)), self._known(words.filter(whole), self.words, self._learn_words)])
        # A stable order by ``whole`` is the one in which the two kinds were put together.
        return both.take(pa.array(np.argsort(np.argsort(whole.to_numpy(zero_copy_only=False), kind="stable"))))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text as little-endian 32-bit numbers."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        return _joined(self._word_ids(words.dictionary).take(words.indices), pc.list_value_length(split))


_tokenizers: dict[str, WordTokens] = {}


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, piece, start, length, ids): every text's ids and ``end_id``, cut after each ``capacity`` ids.

    ``ids`` holds little-endian 32-bit numbers.
    """
    prepare_workers(docs.sparkSession)
    name = ship_file(docs.sparkSession, tokenizer_path)
    end = np.uint32(end_id).astype("<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _tokenizers:
            _tokenizers[name] = WordTokens(SparkFiles.get(name))
        encoder = _tokenizers[name]
        for batch in batches:
            for row in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(row, _TEXTS_AT_ONCE)
                out = []
                for i, ids in enumerate(encoder.encode(part.column(1)).to_pylist()):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[at:at + 4 * capacity]
                        out.append((i, piece, at // 4, len(cut) // 4, cut))
                owner, piece, start, length, cuts = zip(*out)
                yield pa.record_batch({
                    "doc_id": part.column(0).take(pa.array(owner)), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids": pa.array(cuts, pa.binary())})

    return (docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .mapInArrow(run, f"doc_id {docs.schema[id_column].dataType.simpleString()}, piece int, start long, length long, ids binary"))


class _Plan:
    """Sequences in runs of alike ones: which documents, by length and rank within the length, go where."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.counts, self.capacity = counts, capacity
        self.taken = dict.fromkeys(counts, 0)
        self.rows: list[tuple[int, int, int, int, int, int]] = []
        self.sequences = 0

    def place(self, length: int, sequence: int, runs: int, each: int, offset: int) -> None:
        """Put the next ``runs * each`` documents of a length into ``runs`` sequences, ``each`` to a sequence."""
        at = self.taken[length]
        self.rows.append((length, at, at + runs * each, sequence, each, offset))
        self.taken[length] += runs * each


def _groups(counts: dict[int, int], groups: int) -> list[list[list[int]]]:
    """Cut the sorted lengths into groups of about equal cardinality; each is a list of [length, count]."""
    share = max(1, -(-sum(counts.values()) // groups))
    out, room = [[]], share
    for length in sorted(counts):
        left = counts[length]
        while left:
            take = min(left, room)
            out[-1].append([length, take])
            left, room = left - take, room - take
            if not room:
                out.append([])
                room = share
    return [g for g in out if g]


def _best_configuration(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """Group number -> copies: the largest group left, and with it the others that fill a sequence best."""
    first = max(i for i, n in enumerate(left) if n)
    room = capacity - sizes[first]
    mask, reach, steps = (1 << room + 1) - 1, 1, []
    for i in range(first, -1, -1):
        for _ in range(min(left[i] - (i == first), room // sizes[i])):
            wider = (reach | reach << sizes[i]) & mask
            if wider == reach:
                break
            steps.append((i, reach))
            reach = wider
        if reach >> room & 1:
            break
    fill, chosen = reach.bit_length() - 1, {first: 1}
    for i, before in reversed(steps):
        if not before >> fill & 1:
            chosen[i] = chosen.get(i, 0) + 1
            fill -= sizes[i]
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> _Plan:
    """Plan the packing of ``counts`` documents of each length.

    Linear grouping: large lengths are cut into groups of equal cardinality and rounded up to the group's greatest;
    configurations of these few sizes are chosen to fill sequences; the real documents take their places, the
    longest of a group first; small documents then go to the fullest sequence that has room. The work depends on
    the number of lengths and groups, never on the number of documents.
    """
    plan = _Plan(counts, capacity)
    small = int(capacity * SMALL_SHARE)
    queues = _groups({n: c for n, c in counts.items() if n > small}, groups)
    sizes, left = [g[-1][0] for g in queues], [sum(c for _, c in g) for g in queues]
    gaps: dict[int, list[tuple[int, int]]] = {}  # room -> (first sequence, number of sequences)

    while any(left):
        chosen = _best_configuration(sizes, left, capacity)
        repeat = min(left[i] // n for i, n in chosen.items())
        for i, n in chosen.items():
            left[i] -= n * repeat
        while repeat:
            # As many sequences at once as get documents of the same real lengths.
            members, run = [], repeat
            for i, n in chosen.items():
                run = min(run, max(1, queues[i][-1][1] // n))
            for i, n in chosen.items():
                if queues[i][-1][1] >= n * run:
                    members.append((queues[i][-1][0], n))
                    queues[i][-1][1] -= n * run
                else:
                    run_left = n
                    while run_left:
                        take = min(run_left, queues[i][-1][1])
                        members.append((queues[i][-1][0], take))
                        queues[i][-1][1] -= take
                        run_left -= take
                        if not queues[i][-1][1]:
                            queues[i].pop()
                if queues[i] and not queues[i][-1][1]:
                    queues[i].pop()
            offset = 0
            for length, n in members:
                plan.place(length, plan.sequences, run, n, offset)
                offset += length * n
            gaps.setdefault(capacity - offset, []).append((plan.sequences, run))
            plan.sequences += run
            repeat -= run

    rooms = sorted(gaps)
    for length in sorted((n for n in counts if n <= small), reverse=True):
        count = counts[length]
        while count:
            at = int(np.searchsorted(rooms, length))
            if at == len(rooms):
                each = capacity // length
                new = -(-count // each)
                gaps.setdefault(capacity, []).append((plan.sequences, new))
                plan.sequences += new
                rooms.append(capacity)
            room = rooms[at]
            first, runs = gaps[room].pop()
            if not gaps[room]:
                del gaps[room], rooms[at]
            each = min(room // length, count)
            full = min(runs, count // each)
            plan.place(length, first, full, each, capacity - room)
            count -= full * each
            for rest, start, n in ((room - each * length, first, full), (room, first + full, runs - full)):
                if n:
                    if rest not in gaps:
                        rooms.insert(int(np.searchsorted(rooms, rest)), rest)
                    gaps.setdefault(rest, []).append((start, n))
    return plan


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequences are filled without gaps from offset 0. The plan is made from the number of pieces of each length, at
    most ``capacity`` numbers; pieces then find their place by length and rank. Nulls and other columns stay.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, capacity)
    schema = T.StructType([T.StructField(n, T.LongType()) for n in ("length", "low", "high", "first", "each", "base")])
    places = spark.createDataFrame(plan.rows, schema)
    ranked = numbered(pieces, ["length"], "_piece")
    slot = F.col("rank") - F.col("low")
    # The plan is bounded by the capacity and the number of groups, so it can go to every task.
    return (ranked.join(F.broadcast(places), "length").where("rank >= low and rank < high")
            .withColumn("sequence_id", F.col("first") + F.floor(slot / F.col("each")).cast("long"))
            .withColumn("offset", F.col("base") + (slot % F.col("each")) * F.col("length"))
            .drop("_piece", "rank", "low", "high", "first", "each", "base"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize every whole text and pack the documents into sequences of at most ``capacity`` tokens.

    Only a document longer than a sequence is cut. Returns one row per piece: doc_id, piece, start, length,
    ids (little-endian 32-bit numbers), sequence_id, offset. A sequence is its pieces' ids by offset. A null or empty text is the end token alone; an empty table gives no rows.
    """
    return pack(token_pieces(docs, tokenizer_path, capacity, end_id, id_column, text_column), capacity)
