"""Byte-level BPE encoding and decoding that shares the work on common prefixes of words."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm.storage import prepare_workers

#: Encoded words that a Python worker keeps; beyond it the table is started anew.
KEPT_WORDS = 1_000_000
_TEXTS_AT_ONCE = 256
_NEVER = 1 << 40
#: The word pattern of byte-level BPE vocabularies with 50,257 tokens.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Unicode white space.
_BLANKS = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
_RUNS = re.compile(f" ?[^{_BLANKS}]+|[{_BLANKS}]+(?![^{_BLANKS}])|[{_BLANKS}]+")
#: A space before white space other than a space or line feed.
_BLANK_PAIR = re.compile(f" [{_BLANKS[0]}{_BLANKS[2:5]}{_BLANKS[6:]}]")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TrieEncoder:
    """Encodes sets of words by walking the trie of their prefixes.

    The BPE encoding of a prefix is determined by its last token: the one vocabulary entry that ends there and that
    BPE keeps apart from the last token of the prefix before it. So each trie node needs a single token, found from
    the nodes above it, and words with a common prefix share those nodes.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        symbols = byte_symbols()
        vocabulary = settings["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        size = 1 + max([*vocabulary.values(), *self.special.values()])
        self.token_bytes: list[bytes] = [b""] * size
        for token, i in vocabulary.items():
            self.token_bytes[i] = bytes(symbols[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        self.merges: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(settings["model"]["merges"]):
            left, right = (vocabulary[m] for m in (merge if isinstance(merge, list) else merge.split(" ")))
            self.merges[left << 32 | right] = rank
            self.parts.setdefault(vocabulary["".join(merge) if isinstance(merge, list) else merge.replace(" ", "")], (left, right, rank))
        self._edges: dict[int, list[tuple[int, int]]] = {}
        # Only tokens that BPE itself arrives at from their bytes can occur.
        self.finder = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if token not in self.special and (i not in self.parts or self._first_merge(*self.parts[i][:2]) == self.parts[i][2]):
                self.finder.add_word(self.token_bytes[i].decode("latin-1"), i)
        self.finder.make_automaton()
        self.sizes = list(map(len, self.token_bytes))
        self.packed = [np.uint32(i).astype("<u4").tobytes() for i in range(size)]
        self._apart: dict[int, bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Symbols that stand at one end of a token while BPE builds it, each with the rank that uses it up."""
        key = token << 1 | side
        found = self._edges.get(key)
        if found is None:
            found, parts = [(token, _NEVER)], self.parts.get(token)
            while parts:
                found.append((parts[1 - side], parts[2]))
                parts = self.parts.get(parts[1 - side])
            self._edges[key] = found
        return found

    def _first_merge(self, left: int, right: int) -> int:
        """Rank of the first merge across the border of two tokens when BPE builds them side by side."""
        first = _NEVER
        for a, a_used in self._edge(left, 0):
            for b, b_used in self._edge(right, 1):
                rank = self.merges.get(a << 32 | b, _NEVER)
                # Of two equal pairs the left one is merged first.
                if rank < a_used and rank <= b_used and rank < first:
                    first = rank
        return first

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """(word, token ids) in byte order, which is the depth-first order of the trie. Bytes are given as Latin-1."""
        found, apart, sizes = self.finder.iter, self._apart, self.sizes
        last: list[int] = [-1]
        before = ""
        for word in sorted(words):
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del last[shared + 1:]
            known = shared + 1
            for at, token in found(word):
                if at + 1 != known:
                    continue
                if start := known - sizes[token]:
                    ok = apart.get(pair := last[start] << 32 | token)
                    if ok is None:
                        ok = apart[pair] = self._first_merge(last[start], token) == _NEVER
                    if not ok:
                        continue
                last.append(token)
                known += 1
            before = word
            out, end = [], len(word)
            while end:
                out.append(last[end])
                end -= sizes[last[end]]
            yield word, out[::-1]


class TextEncoder:
    """Encodes whole texts from a table of encoded runs (a run is non-blank text with the one space before it)."""

    def __init__(self, path: str, kept: int = KEPT_WORDS):
        self.trie = TrieEncoder(path)
        self.kept = kept
        self.table: dict[str, bytes] = {}
        self._special = re.compile("(" + "|".join(map(re.escape, self.trie.special)) + ")") if self.trie.special else None

    def _runs(self, text: str) -> list[str]:
        """Parts of a text that the word pattern never crosses."""
        if "  " in text or " \n" in text or _BLANK_PAIR.search(text):
            return _RUNS.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + part for part in rest]]

    def _learn(self, runs: set[str]) -> None:
        new = runs.difference(self.table)
        if not new:
            return
        if len(self.table) + len(new) > self.kept:
            self.table.clear()
            new = runs
        split = {run: (run,) if run.isalpha() or run[1:].isalpha() and run[0] == " " else _WORDS.findall(run) for run in new}
        latin = {word: word.encode().decode("latin-1") for words in split.values() for word in words}
        packed = self.trie.packed
        ids = {word: b"".join([packed[i] for i in ids]) for word, ids in self.trie.encode_words(set(latin.values()))}
        for run, words in split.items():
            self.table[run] = b"".join([ids[latin[word]] for word in words])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian 32-bit numbers."""
        parts = [self._special.split(text) if self._special and any(s in text for s in self.trie.special) else [text] for text in texts]
        runs = [[self._runs(part) if part and part not in self.trie.special else part for part in own] for own in parts]
        known: set[str] = set()
        for own in runs:
            known.update(*(r for r in own if isinstance(r, list)))
        self._learn(known)
        find = self.table.__getitem__
        return [b"".join(b"".join(map(find, r)) if isinstance(r, list) else self.trie.packed[self.trie.special[r]] if r else b""
                         for r in own) for own in runs]

    def decode(self, ids: bytes) -> str:
        """Text of packed token ids."""
        return b"".join(map(self.trie.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


_encoders: dict[str, TextEncoder] = {}


def _encoder(path: str) -> TextEncoder:
    """One encoder for each vocabulary and Python worker."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(SparkFiles.get(path))
    return _encoders[path]


def ship_file(spark: SparkSession, path: str) -> str:
    """Send a small vocabulary file to all executors; returns the name it has there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _batches(function, batches: Iterator[pa.RecordBatch], name: str, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, len(batch), _TEXTS_AT_ONCE):
            part = batch.slice(row, _TEXTS_AT_ONCE)
            yield pa.record_batch({"doc_id": part.column(0), name: pa.array(function(part.column(1).to_pylist()), kind)})


def encode(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids): token ids of every whole text, packed as little-endian 32-bit numbers.

    The ids equal those of the vocabulary's own BPE rule; special tokens written in a text become their ids. A null
    or empty text has no tokens. Every row gives one row, repeated ids included; other columns are not read.
    """
    prepare_workers(docs.sparkSession)
    name = ship_file(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        return _batches(encoder.encode, batches, "ids", pa.binary())

    return (docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .mapInArrow(run, f"doc_id {docs.schema[id_column].dataType.simpleString()}, ids binary"))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, ids, text): the texts that packed token ids stand for; special tokens are written out."""
    prepare_workers(encoded.sparkSession)
    name = ship_file(encoded.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _encoder(name)
        for batch in batches:
            for row in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(row, _TEXTS_AT_ONCE)
                texts = [None if ids is None else decoder.decode(ids) for ids in part.column(1).to_pylist()]
                yield pa.record_batch({"doc_id": part.column(0), "ids": part.column(1), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(
        run, f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, ids binary, text string")
