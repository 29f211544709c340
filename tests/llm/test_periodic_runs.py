"""Periodic runs against a comparison of all word pairs, on made-up texts."""

import random

import pytest

from ebbtide.llm.periodic_runs import find_periodic_runs

SCHEMA = "doc_id long, text string, runs string, start int"


def all_runs(words, least, power):
    """Every stretch on which words q apart agree, for each q; of equal stretches the smallest q."""
    found = {}
    for q in range(1, len(words) // power + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(least, power * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few words, with phrases repeated over and over, nested and cut short."""
    draw = random.Random(3)
    out = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "a b " * 4, "a b a b a b a", "é　x " * 9, "a b a b a b a b a b c " * 5]
    for size in (2, 3, 40):
        for _ in range(60):
            own = []
            while len(own) < draw.choice([20, 90, 300]):
                part = [f"w{draw.randrange(size)}" for _ in range(draw.randint(1, 12))]
                own += (part * draw.choice([1, 1, 3, 5, 8]))[:draw.randint(1, 90)]
            out.append(draw.choice([" ", "\n", " \t"]).join(own))
    out.append(" ".join([f"v{i}" for i in range(700)] * 4 + ["end"]))
    return out


@pytest.mark.parametrize("least,power", [(6, 4), (2, 4), (15, 5)])
def test_runs_match_all_pairs_of_words(spark, texts, least, power):
    docs = spark.createDataFrame([(i, t, "own", 7) for i, t in enumerate(texts)] + [(None, "a " * 8, None, None)], SCHEMA)
    rows = find_periodic_runs(docs, least, power).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        words = ("a " * 8 if row.doc_id is None else texts[row.doc_id] or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        expected = all_runs(words, least, power)
        assert [tuple(r) for r in row.runs] == expected, row.doc_id
        assert row.collapsed_text == collapsed(words, expected)


def test_no_rows(spark):
    assert find_periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []
