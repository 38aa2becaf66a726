"""Rule-based document filter that runs its cheapest, most selective rules first.

Every rule is a boolean column that is true for documents to reject. On a sample, the filter
measures how long each rule takes and how many documents it rejects, then chains the rules in one
``CASE`` expression by rejections per second: a document that an early rule rejects never pays for
the later ones. The order changes the cost, never which documents stay.

NULL, empty and blank texts have no words and are rejected. A rule that yields NULL doesn't reject.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibble.llm.text import free_names, words

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30
#: Documents, about, on which rule costs and selectivities are measured.
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` is true for documents to drop."""

    name: str
    rejects: Column


def repeated_words(tokens: Column) -> Column:
    """Words that lie in an 8-word window found twice or more in the text, first find included.

    Windows are compared by 64-bit hash. Sorting them puts equal ones side by side; the words they
    cover are then counted once each, in order of position. All of it is linear or n log n in the
    length of one text, and texts whose windows all differ skip the sort.
    """
    windows = window_hashes(tokens)

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return _let(ranked, lambda r: _cover(F.filter(r, lambda x, i: F.coalesce(
            (x["h"] == F.get(r, i - 1)["h"]), F.lit(False)) | F.coalesce(
            (x["h"] == F.get(r, i + 1)["h"]), F.lit(False)))))

    return F.coalesce(_let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("long"))),
        F.lit(0).cast("long"))


def window_hashes(tokens: Column) -> Column:
    """Hash of each run of eight neighbouring words; NULL for texts of eight words or fewer.

    Hashes of pairs are paired again to cover four words, then eight: three cheap passes.
    """
    def joined(parts: Column, step: int) -> Column:
        return _let(parts, lambda p: F.zip_with(
            F.slice(p, 1, F.size(p) - step), F.slice(p, step + 1, F.size(p)),
            lambda a, b: F.xxhash64(a, b)))

    return F.when(F.size(tokens) > WINDOW, joined(joined(joined(tokens, 1), 2), 4))


def _cover(found: Column) -> Column:
    places = F.array_sort(F.transform(found, lambda x: x["at"].cast("long")))
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).cast("long").alias("last"))
    return F.aggregate(places, zero, lambda acc, at: F.struct(
        (acc["n"] + F.least(F.lit(WINDOW).cast("long"), at - acc["last"])).alias("n"), at.alias("last")),
        lambda acc: acc["n"])


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, though ``body`` uses it inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.coalesce(_let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long")


def word_characters(tokens: Column) -> Column:
    """Code points in all words."""
    return F.length(F.array_join(tokens, "")).cast("long")


def symbol_count(text: Column) -> Column:
    """Characters that markup, code and keyword spam are full of."""
    return F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long")


def base_rules(n_words: Column, n_repeat_words: Column) -> list[Rule]:
    """Too short, or mostly made of passages that the text repeats."""
    return [Rule("few_words", n_words < MIN_WORDS),
            Rule("repeated_passages", 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)]


def style_rules(text: Column, n_words: Column, word_chars: Column, n_symbols: Column,
                n_dup_lines: Column) -> list[Rule]:
    """Symbol spam, shouting, words of odd length, and pages of repeated lines."""
    return [
        Rule("symbols", 10 * n_symbols > n_words),
        Rule("word_length", (word_chars < 2 * n_words) | (word_chars > 15 * n_words)),
        Rule("exclamations", 10 * F.regexp_count(text, F.lit("!!")) > n_words),
        Rule("capitals", 3 * F.regexp_count(text, F.lit(r"\b\p{Lu}{2,}")) > n_words),
        Rule("repeated_lines", 10 * n_dup_lines > 3 * F.size(F.split(text, "\n"))),
    ]


def text_rules(text: Column, tokens: Column) -> list[Rule]:
    """All rules, each computed from the text only when its turn comes."""
    n_words = F.size(tokens)
    return base_rules(n_words, repeated_words(tokens)) + style_rules(
        text, n_words, word_characters(tokens), symbol_count(text), repeated_lines(text))


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """``rules`` by falling number of rejections per second on the rows of ``sample``."""
    sample = sample.persist()
    try:
        rejected = sample.agg(*[F.count_if(rule.rejects) for rule in rules]).first()
        rate = {}
        for rule, hits in zip(rules, rejected, strict=True):
            began = time.perf_counter()
            sample.agg(F.count_if(rule.rejects)).first()
            rate[rule.name] = hits / (time.perf_counter() - began)
    finally:
        sample.unpersist()
    return sorted(rules, key=lambda rule: -rate[rule.name])


def sample_of(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """About ``rows`` random rows, whatever the size of ``docs``."""
    return docs.sample(fraction=min(1.0, rows / max(1, docs.count())), seed=7)


def first_rejection(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects, NULL if none does; later rules aren't computed."""
    chain = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        chain = chain.when(rule.rejects, F.lit(rule.name))
    return chain


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their columns unchanged."""
    tokens, = free_names(docs.columns, "tokens")
    rules = order_rules(sample_of(docs).withColumn(tokens, words(F.col(text))),
                        text_rules(F.col(text), F.col(tokens)))
    return docs.withColumn(tokens, words(F.col(text))).where(first_rejection(rules).isNull()).drop(tokens)


def quality_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's measures and verdict.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (long), ``base_failed`` and ``kept`` (boolean). NULL texts count as empty.
    One row comes back for each row of ``docs``, repeated ids included.
    """
    base = base_rules(F.col("n_words"), F.col("n_repeat_words"))
    style = style_rules(F.col("text"), F.col("n_words"), F.col("word_chars"), F.col("n_symbols"),
                        F.col("n_dup_lines"))
    ordered = order_rules(_measured(sample_of(docs), doc_id, text), base + style)
    return _measured(docs, doc_id, text).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (base[0].rejects | base[1].rejects).alias("base_failed"),
        first_rejection(ordered).isNull().alias("kept"))


def _measured(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.withColumn("tokens", words(F.col("text"))).select(
        "doc_id", "text", F.size("tokens").cast("long").alias("n_words"),
        word_characters(F.col("tokens")).alias("word_chars"), symbol_count(F.col("text")).alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_words(F.col("tokens")).alias("n_repeat_words"))
