"""Corpus operators against brute force and exact round trips, on rows that the tests make up."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.llm import bpe, membership, near_duplicates, packing, page_text, quality, revisits, secrets, sharding, similar_vectors, substrings
from ebbtide.llm.components import connected_components
from ebbtide.llm.sketches import bit_sketches, close_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, key int"


def words(text):
    return WORD.findall(text or "")


def corpus(spark, texts):
    """Documents with the given texts; two columns have names that operators use themselves."""
    return spark.createDataFrame([(i, t, None, "s", None, "own", None) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: near and exact copies, shared passages, blank, null and very long texts."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    out = [None, "", " \n\t", "one", "One two", "one TWO", "é ü\u3000x", "a a a a a a a a"]
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.randint(40, 160))
        passage = draw.choices(vocabulary, k=14)
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 4, 9])):
                copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
            if draw.random() < 0.4:
                at = draw.randrange(len(copy))
                copy[at:at] = passage
            out.append(draw.choice([" ", "  ", "\n"]).join(copy))
    out.append(" ".join(draw.choices(vocabulary, k=30_000)))
    return out


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SETS, 3])
def test_near_duplicates_match_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    monkeypatch.setattr(near_duplicates, "MEETING_SETS", block)
    sets = []
    for text in texts:
        own = [w.lower() for w in words(text)]
        sets.append({tuple(own[i:i + 3]) for i in range(max(1, len(own) - 2))} if own else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 10 * len(a & sets[j]) >= 8 * len(a | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
    found = near_duplicates.near_duplicate_groups(corpus(spark, texts), shingle=3, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert len(set(label)) < len(texts) - 20


def test_bit_sketches_never_part_linked_sets():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 63, 700, dtype=np.uint64)
    sets = [np.unique(base[a:b]) for a, b in ((0, 560), (0, 700), (140, 700), (0, 40), (4, 40), (650, 700))]
    sizes = np.array([len(s) for s in sets])
    sketches = bit_sketches(sizes, np.concatenate(sets), 80).to_pylist()
    root = close_components(sizes, sketches, np.arange(6), np.array([0]), 80)
    assert root.tolist() == [0, 0, 0, 3, 3, 5]


def test_documents_without_an_id_have_groups_too(spark):
    docs = spark.createDataFrame([(None, "a b c d e f g"), (5, "a b c d e f g"), (None, "other words"), (None, "other words"), (7, None)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [(0, 1, 0), (0, 1, 0), (0, 3, 5), (5, 3, 5), (7, 0, 7)]


def test_one_of_each_group_stays(spark):
    docs = corpus(spark, ["a b c d e f g"] * 3 + ["other words here", None, None]).union(corpus(spark, ["a b c d e f g"]))
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4, 5]


def test_first_look_misses_no_member(spark):
    rows = spark.range(20_000).union(spark.createDataFrame([(None,)], "id long"))
    seen = membership.with_likely(rows, "id", spark.range(0, 20_000, 9).toDF("x")).collect()
    assert len(seen) == 20_001
    assert all(r._likely for r in seen if r.id is not None and r.id % 9 == 0)
    assert not any(r._likely for r in seen if r.id is None)
    assert sum(r._likely for r in seen) < 2_400
    assert membership.with_likely(rows, "id", spark.range(0).toDF("x")).where("_likely").isEmpty()


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 101)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_repeated_passages_match_counts_of_all_windows(spark, texts):
    for window in (4, 7):
        split = [words(t) for t in texts]
        count = collections.Counter(tuple(w[i:i + window]) for w in split for i in range(len(w) - window + 1))
        expected = {}
        for doc, own in enumerate(split):
            gone = {i + k for i in range(len(own) - window + 1) if count[tuple(own[i:i + window])] > 1 for k in range(window)}
            expected[doc] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
        found = substrings.remove_repeated_passages(corpus(spark, texts), window).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected


def test_the_first_copy_of_a_passage_stays(spark):
    passage = [f"p{i}" for i in range(12)]
    texts = [["a", *passage, "b"], ["c", *passage, "d", *passage[:9]], ["e"], ["f", *[f"q{i}" for i in range(8)], "g", *[f"q{i}" for i in range(8)]]]
    docs = corpus(spark, [" ".join(t) for t in texts])
    kept = {r.doc_id: r.text for r in substrings.without_repeated_passages(docs, window=6).collect()}
    assert kept == {0: " ".join(texts[0]), 1: "c d", 2: "e", 3: " ".join(texts[3][:10])}


def test_documents_without_an_id_hold_passages_too(spark):
    same, other = "a b c d e f g", "h i j k l m n"
    docs = spark.createDataFrame([(1, same), (None, same + " x"), (2, other), (None, None), (None, other), (-3, "y z")], "doc_id long, text string")
    found = substrings.remove_repeated_passages(docs, 5).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.kept_text) for r in found) == [
        (-3, 0, "y z"), (0, 0, ""), (0, 7, ""), (0, 7, "x"), (1, 7, ""), (2, 7, "")]


def test_quality_signals_match_plain_counts(spark, texts):
    def plain(text):
        own, text = words(text), text or ""
        windows = list(zip(own, own[1:], own[2:]))
        count = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        return len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)

    odd = texts + ["# a\nb c d\n# a\n\nb c d <x>", "a b c a b c a b"]
    rows = quality.judge(corpus(spark, odd)).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {
        i: plain(t) for i, t in enumerate(odd)}
    kept = quality.keep_good(corpus(spark, odd))
    assert kept.columns == corpus(spark, []).columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.kept}


def test_cascade_keeps_what_all_rules_pass(spark, texts):
    docs = corpus(spark, [*texts, "w " * 80, "\n".join(["the same line again"] * 30), " ".join(f"#{i} |" for i in range(70))])
    judged = quality.judge(docs).collect()
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in judged if r.kept)
    assert all(r.kept == (r.rejected_by is None) for r in judged)
    assert {r.rejected_by for r in judged} >= {None, "too_few_words", "repeated_words", "many_symbols"}


def test_a_cheap_strict_rule_comes_first(spark, texts):
    rules = [quality.Rule("nothing", F.lit(False), ("n_repeat_words",)), quality.Rule("all", F.lit(True), ())]
    assert [r.name for r in quality.order_rules(corpus(spark, texts), rules)] == ["all", "nothing"]


def test_repeated_lines_count_by_their_share_of_the_text(spark):
    draw = random.Random(11)
    vocabulary = [f"w{i}" for i in range(5000)]
    lines = [" ".join(draw.choices(vocabulary, k=100)) for _ in range(400)]
    long = "\n".join(line + "\nThe end." * (i % 20 == 0) for i, line in enumerate(lines))
    menu = "\n".join(lines[:2] + lines[2:4] * 4)
    rows = {r.doc_id: r for r in quality.judge(corpus(spark, [long, menu]), [r for r in quality.default_rules() if r.name != "repeated_words"]).collect()}
    assert rows[0].n_dup_lines == 19 and rows[0].kept
    assert rows[1].n_dup_lines == 6 and rows[1].rejected_by == "repeated_lines"
    assert quality.keep_good(corpus(spark, [long])).count() == 1


def test_bpe_equals_the_library_and_decodes_back(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(7)
    parts = list("abcdeE  \n\t\xa0\x1c'stl.,%12éß中😀\r") + ["the ", " and", "'ll", "<|endoftext|>", "  ", "\u2003"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 50))) for _ in range(1500)] + [None, "", "x" * 5000]
    decoded = bpe.decode(bpe.encode(corpus(spark, texts), path), path).collect()
    library = Tokenizer.from_file(path)
    for row in decoded:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)


def test_packing_fills_sequences_without_gaps(spark):
    draw = random.Random(9)
    lengths = [draw.choice([1, 3, 20, 33, 34, 50, 67, 99, 100]) for _ in range(3000)]
    rows = packing.pack(spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, length long"), 100).collect()
    filled = collections.defaultdict(list)
    for r in rows:
        filled[r.sequence_id].append((r.offset, r.length))
    assert sorted(r.doc_id for r in rows) == list(range(3000))
    for own in filled.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 100
    assert len(filled) <= 1.03 * sum(lengths) / 100 + 1


def test_packed_sequences_hold_the_tokens(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    found = collections.defaultdict(list)
    for r in sorted(packing.pack_documents(corpus(spark, texts), path, capacity=512, end_id=1).collect(), key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and len(found[r.doc_id]) == r.start
        found[r.doc_id] += ids
    assert found == {i: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def test_secrets_in_made_up_texts(spark):
    # All credentials here are made up for the test.
    texts = [None, "", "the password is easy", 'api_key = "abc123XYZ" and Token:short', "id AKIA" + "Q7" * 9 + " end",
             "é " + "0af3" * 7 + "g", "pwd: x9#Kq!27zLpW ok", "pwd: password1234 ok", "token=ab,secret: longenough"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.scan_secrets(corpus(spark, texts)).collect()}
    assert found == {0: [], 1: [], 2: [], 3: [("assign", 0, 20)], 4: [("access", 3, 25)], 5: [("hex", 2, 30)], 6: [("guess", 5, 17)],
                     7: [], 8: [("assign", 9, 27)]}


def test_secrets_are_redacted_whole():
    # All credentials here are made up for the test.
    long = "x9#Kq!27zLpW" * 40
    for text, rest in [("password=hunter22$Tx!9qq ok", "[secret] ok"), (f"pwd: {long} ok", "pwd: [secret] ok"), ("pwd: qzxvkwjhpf ok", "pwd: [secret] ok"),
                       ("login: 80351946275 ok", "login: [secret] ok"), ("pwd: zebra-ocean-violin-copper ok", "pwd: [secret] ok"), ("pwd: Hello!World ok", "pwd: [secret] ok"),
                       ('{"password": "hunter22$Tx!9qq", "n": 1}', '{"[secret]", "n": 1}')]:
        assert secrets.redact(text, secrets.secret_spans(text)) == rest
    for text in ("The secret is understanding.", "The secret is well-established, they say.", "login: 11111111111", "The password is Confidential!", "passphrase = getpass.getpass()", "login: JavaScript"):
        assert secrets.secret_spans(text) == []


def test_guess_cost_takes_the_cheapest_cut():
    assert secrets.guess_cost("aaaaaaaaaaaa") < 4
    assert secrets.guess_cost("password2024") < secrets.guess_cost("passwxrd2f24") < secrets.guess_cost("p4zs8xrd2f%4")


def test_main_text_and_wrapper_of_a_host(spark):
    page = ("<html><head><title>t</title></head><body><nav>n</nav><div class='cookie-notice'>c</div><div id=main><h1>A &amp; b</h1>"
            "<p>one  two<br>three<p>four <b>five</b><script>'</p>'</script><ul><li>x<li>y</ul><aside>s</aside><form>f</form>"
            "<div class='comments'><p>no</div></div><footer>z</footer></body>")
    rows = [(1, "http://h.example/1", page), (2, "http://h.example/2", None), (3, None, "<p>plain &lt;"), (4, "x", ""), (5, "http://h.example/3", "<div id=main>only</div>")]
    found = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {1: "A & b\none two three\nfour five\nx\ny", 2: "", 3: "plain <", 4: "", 5: "only"}
    one, two = [["p", "", [["#", "", []]]]], [["h1", "", [["#", "", []]]], ["p", "+", [["#", "", []]]]]
    assert page_text.align(one, two) == [["h1", "?", [["#", "", []]]], ["p", "+", [["#", "", []]]]]


@pytest.mark.parametrize("page", [
    "<body class='home has-sidebar'><nav>n</nav><p>The text.</p><div class=sidebar>s</div>",
    "<body><form id=aspnet><div class=menu>n</div><div><p>The text.</p></div></form></body>",
    "<body><div class='page has-sidebar'><nav>n</nav><article class='post no-comments'><p>The text.</p></article><aside>s</aside></div><p>c</p>",
    "<html class=no-menu><main class=widget><p>The text.</p><div class=comments><article>no</article></div></main>",
    "<p>The text.</p><div class=related><article>other</article></div>"])
def test_what_holds_the_article_is_no_surrounding(page):
    assert page_text.main_text(page, page_text.article_root(page_text.page_expression(page))) == "The text."


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "HTTP://A.example:80/?b=2&a=1#x", 10, "response", 200, "d1", {"ETag": '"1"', "Server": "old", "Content-Length": "9"}),
            (2, "http://a.example/?a=1&b=2", 200_000, "revisit", 304, "d1", {"etag": 'W/"1"', "Content-Length": "0", "Server": "new"}),
            (3, "http://a.example/?a=1&b=2", 300_000, "response", 200, "d2", {"ETag": '"2"'}),
            (4, "http://a.example/?a=1&b=2", 300_001, "revisit", 304, "d1", {"etag": '"1"'}),
            (5, "http://b.example", 5, "revisit", 304, None, None), (6, None, None, "revisit", None, None, None)]
    schema = "record_id long, url string, at long, kind string, status int, digest string, headers map<string,string>"
    records = spark.createDataFrame(rows, schema).withColumn("fetched_at", F.timestamp_seconds("at"))
    found = {r.record_id: (r.response_id, r.outcome, r.headers) for r in revisits.resolve_revisits(records).collect()}
    assert found == {2: (1, "resolved", {"etag": 'W/"1"', "server": "new", "content-length": "9"}), 4: (None, "changed", None),
                     5: (None, "missing", None), 6: (None, "missing", None)}


def test_top_products_match_all_products(spark):
    draw = np.random.default_rng(3)
    vectors = [np.floor(v) for v in draw.normal(size=(600, 24)) * draw.choice([5, 20, 90], size=(600, 1))]
    vectors[7] = vectors[8] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")] * 24), (903, [])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    expected = set()
    for q in range(0, 600, 20):
        score = np.array(vectors) @ vectors[q]
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:4]
        expected |= {(q, k, int(i), int(score[i])) for k, i in enumerate(best, 1)}
    assert {tuple(r) for r in similar_vectors.top_products(table, table.where("vec_id % 20 = 0"), 4).collect()} == expected


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [f"text {i}" for i in range(300)] + ["hot"] * 150 + [f"pair {i // 2}" for i in range(60)] + [None, ""]
    rows = sharding.balanced_shards(corpus(spark, texts), shards=8).collect()
    shards, slots = collections.defaultdict(set), collections.defaultdict(list)
    for r in rows:
        shards[texts[r.doc_id] or ""].add(r.shard)
        slots[r.shard].append(r.slot)
    assert {len(s) for s in slots.values()} == {64}
    assert all(sorted(s) == list(range(64)) for s in slots.values())
    assert sum(len(shards[f"pair {i}"]) == 1 for i in range(30)) >= 25


def test_pairs_come_together_where_there_is_room(spark):
    texts = [f"pair {i // 2}" for i in range(8000)] + [f"text {i}" for i in range(12_000)]
    rows = sharding.balanced_shards(corpus(spark, texts), shards=8).collect()
    shards = collections.defaultdict(set)
    for r in rows:
        shards[texts[r.doc_id]].add(r.shard)
    assert set(collections.Counter(r.shard for r in rows).values()) == {2500}
    assert all(len(s) == 1 for s in shards.values())


def test_empty_tables(spark):
    none = corpus(spark, [])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (near_duplicates.near_duplicate_groups(none), substrings.remove_repeated_passages(none), quality.judge(none), secrets.scan_secrets(none),
                   packing.pack_documents(none, path), sharding.balanced_shards(none)):
        assert result.count() == 0
