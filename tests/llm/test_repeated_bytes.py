"""Removal of repeated bytes against a table of all windows, on made-up texts."""

import random

import numpy as np
import pytest

from ebbtide.llm import repeated_bytes
from ebbtide.llm.suffixes import equal_prefix_classes

SCHEMA = "doc_id long, text string, id string, mark int"


def test_classes_tell_equal_strings_apart():
    draw = random.Random(1)
    for letters in (b"a", b"ab", b"abcdefgh"):
        for length in (8, 13, 40):
            parts = [bytes(draw.choices(letters, k=draw.randint(1, 90))) for _ in range(5)]
            text = b"".join(draw.choice(parts) for _ in range(12))
            classes = equal_prefix_classes(np.frombuffer(text, np.uint8), length)
            seen = {}
            for i in range(len(text) - length + 1):
                assert seen.setdefault(text[i:i + length], classes[i]) == classes[i]
            assert len(set(seen.values())) == len(seen)


def plain_removal(rows, length):
    """{doc_id: (n_bytes, n_removed, n_spans, kept)}; a null id comes last."""
    seen, out = {}, {}
    for doc_id, text in sorted(rows.items(), key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = [False] * (len(data) + 1)
        for i in range(len(data) - length + 1):
            if seen.setdefault(data[i:i + length], (doc_id, i)) != (doc_id, i):
                gone[i:i + length] = [True] * length
        spans = sum(gone[i] and not gone[i - 1] for i in range(len(data)))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared and periodic passages, odd and very long texts."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdeé ", k=draw.randint(2, 9)))
    passage = " ".join(word() for _ in range(30))
    out = [None, "", "x", "z" * 700, "zy" * 300, "\0" * 150, passage, passage[:60], "€" * 90]
    for _ in range(25):
        base = [word() for _ in range(draw.randint(5, 120))]
        for _ in range(draw.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 4])):
                copy[draw.randrange(len(copy))] = word()
            if draw.random() < 0.4:
                copy.insert(draw.randrange(len(copy)), passage[:draw.choice([50, 99, 130, 200])])
            out.append(" ".join(copy))
    out.append(" ".join(word() for _ in range(20_000)) + passage)
    draw.shuffle(out)
    return out


@pytest.mark.parametrize("length,frequent", [(100, 1 << 16), (100, 3), (40, 1 << 16), (40, 2)])
def test_repeats_match_all_windows(spark, texts, monkeypatch, length, frequent):
    monkeypatch.setattr(repeated_bytes, "_FREQUENT", frequent)
    monkeypatch.setattr(repeated_bytes, "_CHUNK", 20_000)
    rows = dict(enumerate(texts)) | {None: texts[20]}
    docs = spark.createDataFrame([(i, t, "own", None) for i, t in rows.items()], SCHEMA).repartition(5)
    found = repeated_bytes.remove_repeated_bytes(docs, length).collect()
    assert len(found) == len(rows)
    expected = plain_removal(rows, length)
    for r in found:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == expected[r.doc_id], r.doc_id


def test_rows_that_repeat_are_one_document(spark):
    text = "".join(chr(97 + i * i % 26 + i % 3) for i in range(150))
    docs = spark.createDataFrame([(1, text, None, None)] * 3 + [(2, text, None, None)], SCHEMA)
    assert sorted((r.doc_id, r.n_removed) for r in repeated_bytes.remove_repeated_bytes(docs).collect()) == [(1, 0)] * 3 + [(2, 150)]


def test_no_rows(spark):
    assert repeated_bytes.remove_repeated_bytes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_texts_are_shuffled_once_for_both_joins(spark, capsys):
    docs = spark.createDataFrame([(i, f"{i} " + "made-up words " * 20, None, None) for i in range(20)], SCHEMA)
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        found = repeated_bytes.remove_repeated_bytes(docs)
        found.collect()
        found.explain()
    finally:
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "ReusedExchange" in capsys.readouterr().out.split("Initial Plan")[0]
