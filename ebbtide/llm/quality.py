"""Quality rules for documents, applied as a cascade that puts cheap and strict rules first."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.storage import stored

#: Documents on which the cost and selectivity of the rules are estimated. Only the order of rules depends on it.
SAMPLE_DOCUMENTS = 500
_BLANK = r"[\x20\x09-\x0D]+"


def _with_words(docs: DataFrame, text_column: str) -> DataFrame:
    """Add the words of the text and their number."""
    inner = F.btrim(F.coalesce(F.col(text_column), F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return (docs.withColumn("_words", F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, _BLANK)))
            .withColumn("n_words", F.size("_words").cast("long")))


def _with_word_chars(docs: DataFrame, text: Column) -> DataFrame:
    return docs.withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))


def _with_symbols(docs: DataFrame, text: Column) -> DataFrame:
    return docs.withColumn("n_symbols", F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[#*$%&|<>]")).cast("long"))


def _with_repeated_lines(docs: DataFrame, text: Column) -> DataFrame:
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\x0c\r")) != "")
    return (docs.withColumn("_lines", lines)
            .withColumn("_distinct", F.array_distinct("_lines"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size("_distinct")).cast("long"))
            .withColumn("line_chars", F.char_length(F.array_join("_lines", "")).cast("long"))
            .withColumn("dup_line_chars", F.col("line_chars") - F.char_length(F.array_join("_distinct", "")))
            .drop("_lines", "_distinct"))


def _with_repeated_words(docs: DataFrame, text: Column) -> DataFrame:
    # Windows that reach past the last word hash fewer words and are cut off.
    windows = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    out = docs.withColumn("_windows", F.slice(windows, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))))
    # Equal windows stand side by side once sorted; each keeps its position.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.withColumn("_sorted", F.when(repeats, F.sort_array("_windows")))
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("p"))))
    out = out.withColumn("_placed", F.when(F.col("_sorted").isNotNull(), placed))
    twice = F.filter("_placed", lambda x, i: (F.get("_sorted", i + 1) == x["h"]) | (F.get("_sorted", i - 1) == x["h"]))
    out = out.withColumn("_repeated", F.sort_array(F.transform(twice, lambda x: x["p"])))
    # A repeated window adds the words that the one before it does not cover.
    covered = F.aggregate(F.transform("_repeated", lambda p, i: F.least(p - F.coalesce(F.get("_repeated", i - 1), F.lit(-3)), F.lit(3))),
                          F.lit(0), lambda n, more: n + more)
    return (out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
            .drop("_windows", "_sorted", "_placed", "_repeated"))


#: What computes each signal beside the number of words, from ``_words`` or the text.
_SIGNALS = {"word_chars": _with_word_chars, "n_symbols": _with_symbols, "repeated_lines": _with_repeated_lines, "n_repeat_words": _with_repeated_words}


def quality_signals(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add counts that the rules use; every other column stays, columns with the same names are replaced.

    n_words, word_chars (code points in words), n_symbols (``# * $ % & | < >``), n_dup_lines (lines with a word that
    equal an earlier line), line_chars and dup_line_chars (code points in all lines with a word, and in those that equal
    an earlier line) and n_repeat_words (words in three-word windows that occur at least twice). All are longs; they are
    0 for a null or blank text.
    """
    out = _with_words(docs, text_column)
    for add in _SIGNALS.values():
        out = add(out, F.col(text_column))
    return out.drop("_words")


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document; ``fails`` is a condition on ``n_words`` and the signals that ``needs`` names."""

    name: str
    fails: Column
    needs: tuple[str, ...] = tuple(_SIGNALS)


def default_rules() -> list[Rule]:
    """Rules that prose of any language passes."""
    words = F.greatest("n_words", F.lit(1))
    return [
        Rule("too_few_words", F.col("n_words") < 50, ()),
        Rule("repeated_words", 100 * F.col("n_repeat_words") > 50 * F.col("n_words"), ("n_repeat_words",)),
        Rule("many_symbols", F.col("n_symbols") > 0.25 * words, ("n_symbols",)),
        # A long text repeats some short lines by chance, so what counts is their share of the text.
        Rule("repeated_lines", (F.col("n_dup_lines") >= 5) & (100 * F.col("dup_line_chars") > 20 * F.col("line_chars")), ("repeated_lines",)),
        Rule("word_length", (F.col("word_chars") < 2 * words) | (F.col("word_chars") > 20 * words), ("word_chars",)),
    ]


def order_rules(sample: DataFrame, rules: list[Rule], text_column: str = "text") -> list[Rule]:
    """Rules by rejected share per second on the texts of ``sample``, best first.

    Each rule is timed with the signals that it needs and no others. The order changes the work, never the verdict.
    """
    worded = _with_words(sample, text_column)
    total = max(1, worded.agg(F.sum("n_words"), F.count("*")).first()[1])
    value = {}
    for rule in rules:
        signals = worded
        for name in rule.needs:
            signals = _SIGNALS[name](signals, F.col(text_column))
        began = time.perf_counter()
        rejected = signals.agg(F.count_if(rule.fails)).first()[0]
        value[rule.name] = rejected / total / max(time.perf_counter() - began, 1e-6)
    # Of rules that reject nothing in the sample, those that need no further signal come first.
    return sorted(rules, key=lambda r: (-value[r.name], len(r.needs), r.name))


def _sampled_order(docs: DataFrame, rules: list[Rule], text_column: str, sample_documents: int) -> list[Rule]:
    """The order that about ``sample_documents`` documents from all over the table suggest."""
    share = min(1.0, sample_documents / max(1, docs.count()))
    return order_rules(stored(docs.select(text_column).sample(share, seed=7).repartition(1)), rules, text_column)


def judge(docs: DataFrame, rules: list[Rule] | None = None, text_column: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Add all signals, ``rejected_by`` (the first failed rule as listed, null if none) and ``kept``.

    ``kept`` asks the rules in the order that a sample of about ``sample_documents`` documents suggests, and stops at
    the first failed one.
    """
    rules = default_rules() if rules is None else rules
    reason, kept = F.lit(None).cast("string"), F.lit(True)
    for rule in reversed(rules):
        reason = F.when(rule.fails, F.lit(rule.name)).otherwise(reason)
    for rule in reversed(_sampled_order(docs, rules, text_column, sample_documents)):
        kept = F.when(rule.fails, F.lit(False)).otherwise(kept)
    return quality_signals(docs, text_column).withColumn("rejected_by", reason).withColumn("kept", kept)


def keep_good(docs: DataFrame, rules: list[Rule] | None = None, text_column: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with their columns as they are.

    The cascade: rules are asked in the order that a sample suggests. A document that fails one loses its words, so the
    signals of later rules have nothing to compute for it.
    """
    rules = default_rules() if rules is None else rules
    text = F.when(F.col("kept"), F.col("_row")[text_column])
    out = _with_words(docs.select(F.struct("*").alias("_row"), F.lit(True).alias("kept")), f"_row.`{text_column}`")
    known = set()
    for rule in _sampled_order(docs, rules, text_column, sample_documents):
        for name in rule.needs:
            if name not in known:
                out = _SIGNALS[name](out, text)
                known.add(name)
        out = (out.withColumn("kept", F.col("kept") & ~F.coalesce(rule.fails, F.lit(False)))
               .withColumn("_words", F.when(F.col("kept"), F.col("_words"))))
    # A filter moves below the columns it reads and computes them again for each rule, but not past a row number.
    return out.select("_row", "kept", F.monotonically_increasing_id().alias("_at")).where("kept and _at >= 0").select("_row.*")
