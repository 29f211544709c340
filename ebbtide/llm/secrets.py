"""Secrets in texts: keys of known forms, and values in a credential context that would be hard to guess."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ebbtide.llm.storage import prepare_workers

KINDS = ("assign", "access", "hex", "guess")
#: Values that need at least so many guesses, as a power of ten, are reported.
LEAST_COST = 8.0

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_HINTS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Words that announce a credential, and the value after a separator or "is".
_CONTEXT = re.compile(
    r"""\b(pass(?:word|wd|phrase|code)|pwd|secret|credentials?|private[ _-]?key|auth[ _-]?key|access[ _-]?key|login|token|api[ _-]?key)"""
    r"""["']?(?:\x20{0,3}(?::=|=>|[:=])\x20{0,3}|\x20is\x20)["'`]?([!-&(-_a-~]{8,})""", re.I | re.A)
_CLOSING_QUOTE = re.compile(r'(?<!\\)"')
_CONTEXT_HINTS = ("pass", "pwd", "secret", "credential", "key", "login", "token")

#: Frequent words and names in chosen passwords, most frequent first.
_COMMON = ("password", "the", "love", "admin", "welcome", "monkey", "dragon", "master", "login", "letmein", "sun", "shine",
           "princess", "football", "baseball", "secret", "super", "shadow", "hello", "summer", "winter", "spring", "autumn",
           "test", "user", "guest", "root", "change", "me", "my", "your", "example", "sample", "dummy", "none", "null", "true",
           "false", "default", "token", "value", "key", "house", "correct", "horse", "battery", "staple", "and", "you", "with")
_WORD_COST = {word: math.log10(rank + 1) for rank, word in enumerate(_COMMON, 1)}
_LONGEST_WORD = max(map(len, _COMMON))
_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_BESIDE = {a + b for row in _KEY_ROWS for pair in zip(row, row[1:]) for a, b in (pair, pair[::-1])}
_DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
#: What prose and names in program code consist of, and the words in it.
_PROSE = re.compile(r"""[A-Za-z_/.,:;?()\[\]{}<>"-]*""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_CALL = frozenset(("()", ").", "),", ");", ")!"))
#: A draw from a list of 8,000 words, and the punctuation after it.
_LISTED_WORD, _PUNCTUATION = 3.9, 0.05
#: Longer runs of letters are several words of about six letters.
_LONGEST_LISTED = 16
#: Pairs of letters that are frequent in English words; few random letters consist of them.
_PAIRS = frozenset(
    "ab ac ad ag ai ak al am an ap ar as at au av ay ba be bi bj bl bo bs bu ca cc ce ch ci ck cl co cr ct cu da dd de di do ds du ea ec ed ee ef eg el em "
    "en ep eq er es et ev ex fa fe ff fi fl fo fr fu ge gh gi gl gn gr gs gu ha he hi ho ia ib ic id ie if ig il im in io ip ir is it iv iz ke ks la ld le "
    "li ll lo ls lt lu ly ma mb me mi mm mo mp mu na nc nd ne nf ng ni nk nn no ns nt nu nv ob oc od og oi ol om on oo op or os ot ou ov ow pa pe pi pl po "
    "pp pr ps pt pu qu ra rc rd re rg ri rm rn ro rr rs rt ru ry sa sc se sh si sl so sp ss st su sy ta tc te th ti tl to tr ts tt tu ty ua ub uc ue ui ul "
    "um un up ur us ut va ve vi wa we wh wi wo wr xp xt yp ys ze".split())


def _word_cost(word: str) -> float:
    """Cost of a run of letters that reads like words; infinite for one that doesn't."""
    pairs = [a + b in _PAIRS for a, b in zip(word.lower(), word.lower()[1:])]
    if len(pairs) - sum(pairs) > max(1, 0.25 * len(pairs)):
        return math.inf
    return _LISTED_WORD * (1 if len(word) <= _LONGEST_LISTED else len(word) / 6)


def _alphabet(text: str) -> int:
    """Number of characters from which a brute-force search for ``text`` would draw."""
    return max(10, 10 * any(c.isdigit() for c in text) + 26 * any(c.islower() for c in text)
               + 26 * any(c.isupper() for c in text) + 33 * any(not c.isalnum() for c in text))


def guess_cost(value: str) -> float:
    """Power of ten of the guesses an informed attacker needs: the cheapest cut of ``value`` into spans.

    A span is a frequent word, a date, a repeated character, a walk over neighbouring keys, or brute force. Costs of
    spans add up (guesses multiply). ``best[i]`` is the least cost of the first i characters. In a value of letters and
    punctuation alone, which may be prose, whatever reads like a word is a span too.
    """
    n, lower = len(value), value.lower()
    each = math.log10(_alphabet(value))
    dates: dict[int, list[int]] = {}
    for start in range(n):
        if value[start].isdigit() and (m := _DATE.match(value, start)):
            dates.setdefault(m.end(), []).append(start)
    prose = _PROSE.fullmatch(value.rstrip(".,;:!?)")) is not None
    listed = {m.end(): (m.start(), _word_cost(m[0])) for m in _WORD.finditer(value)} if prose else {}
    best = [0.0] * (n + 1)
    repeat = walk = 0  # starts of the repeat and of the walk that end here
    for end in range(1, n + 1):
        if end > 1:
            if lower[end - 1] != lower[end - 2]:
                repeat = end - 1
            if lower[end - 2:end] not in _BESIDE:
                walk = end - 1
        mark = prose and end > 1 and not value[end - 1].isalpha() and (value[end - 2].isalpha() or value[end - 2:end] in _CALL)
        cost = best[end - 1] + (_PUNCTUATION if mark else each)
        if end in listed:
            cost = min(cost, best[listed[end][0]] + listed[end][1])
        for start in range(max(0, end - _LONGEST_WORD), end - 1):
            word = _WORD_COST.get(lower[start:end])
            if word is not None:
                cost = min(cost, best[start] + word + (0.3 if value[start:end] != lower[start:end] else 0))
        for start in dates.get(end, ()):
            cost = min(cost, best[start] + 4.5)
        if end - repeat >= 3:
            cost = min(cost, best[repeat] + each + math.log10(end - repeat))
        if end - walk >= 3:
            cost = min(cost, best[walk] + 1.6 + math.log10(end - walk))
        best[end] = cost
    return best[n]


def secret_spans(text: str, least_cost: float = LEAST_COST) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets, by start and then kind; positions count code points, the end is exclusive."""
    found = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if any(hint in lower for hint in _CONTEXT_HINTS):
        known = [(a, b) for _, a, b in found]
        for m in _CONTEXT.finditer(text):
            start, end = m.span(2)
            if text[start - 1] == '"' and (close := _CLOSING_QUOTE.search(text, start, end)):
                end = close.start()
            # A value that reaches beyond a known form is a secret as a whole.
            if not any(a <= start and end <= b for a, b in known) and guess_cost(text[start:end]) >= least_cost:
                found.append(("guess", start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame, least_cost: float = LEAST_COST, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, secrets, redacted) for every row; ``secrets`` is an array of (kind, start, end).

    Kinds: ``assign`` (a value assigned to a credential name), ``access`` (cloud access key ids), ``hex`` (long hexadecimal
    digits) and ``guess`` (whole values in a credential context whose guess cost reaches ``least_cost`` and that no other
    span covers). In ``redacted`` each secret is replaced by ``[secret]``; it equals the text when there is none. A null text has no secrets and stays
    null.
    """
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                texts = part.column(1).to_pylist()
                spans = [secret_spans(text, least_cost) if text else [] for text in texts]
                redacted = [redact(text, own) if own else text for text, own in zip(texts, spans)]
                flat = [s for own in spans for s in own]
                entries = pa.StructArray.from_arrays(
                    [pa.array([s[0] for s in flat], pa.string()), pa.array([s[1] for s in flat], pa.int64()), pa.array([s[2] for s in flat], pa.int64())],
                    ["kind", "start", "end"])
                bounds = np.concatenate([[0], np.cumsum([len(own) for own in spans])]).astype(np.int32)
                yield pa.record_batch({"doc_id": part.column(0), "secrets": pa.ListArray.from_arrays(pa.array(bounds), entries),
                                       "redacted": pa.array(redacted, pa.string())})

    span = T.StructType().add("kind", "string").add("start", "long").add("end", "long")
    schema = T.StructType().add("doc_id", docs.schema[id_column].dataType).add("secrets", T.ArrayType(span)).add("redacted", "string")
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(run, schema)


def redact(text: str, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str:
    """Replace the spans, overlapping ones together, by ``mark``."""
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])
