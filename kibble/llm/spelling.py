"""Group words with their spelling variants, and name the form that is used most.

Two words are near if one inserted, deleted or replaced letter turns one into the other. A word's
letters, order aside, are a binary vector: the first a, the second a, the first b and so on. Near words
have vectors at most two bits apart. With every bit a part of its own, such vectors agree on all parts
but two, and the signatures that enumerate those choices come down to the word's letters and its letters
without one of each kind, since leaving out a part that the word lacks changes nothing. Near words share
exactly one of them: replacing a letter leaves the same rest, inserting one leaves the other word. So
words are joined on equal signatures, and the few that share one by their letters alone are told apart
by their edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibble.llm.scratch import stored

MIN_LETTERS = 5
MIN_COUNT = 3
#: A word's form occurs at least so many times as often as the word.
FORM_FACTOR = 2

LETTER = "[A-Za-zÀ-ÿ]"
#: A run of letters; shorter ones are skipped whole.
_WORD = re.compile(f"{LETTER}{{{MIN_LETTERS},}}")
_OTHER = re.compile("[^A-Za-zÀ-ÿ]")
#: Characters looked at in one step, and different words a task counts before it passes them on.
PIECE, HELD_WORDS = 1 << 20, 1 << 18


def pieces(text: str) -> Iterator[str]:
    """The text in pieces of bounded length that don't cut a run of letters."""
    at = 0
    while len(text) - at > PIECE:
        cut = _OTHER.search(text, at + PIECE)
        end = cut.end() if cut else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            for piece in pieces(text.as_py().lower().decode(errors="replace")):  # bytes: lowers A to Z only
                counts.update(_WORD.findall(piece))
                if len(counts) > HELD_WORDS:
                    yield counted()
                    counts.clear()
    yield counted()


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``: how often each word of ``MIN_LETTERS`` letters or more occurs, A to Z in lower case.

    Words that occur fewer than ``MIN_COUNT`` times are left out, and NULL texts have no words. Tasks
    add up what they read before anything is shuffled, so a frequent word is a few rows per task.
    """
    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).cast("binary"))
    return (texts.mapInArrow(_count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= MIN_COUNT))


def signatures(word: Column) -> Column:
    """Hashes of the word's sorted letters, and of these without one letter of each kind."""
    def hashes(letters: Column) -> Column:
        rest = F.transform(F.array_distinct(letters), lambda letter: F.xxhash64(
            F.filter(letters, lambda _, i: i + 1 != F.array_position(letters, letter))))
        return F.concat(F.array(F.xxhash64(letters)), rest)

    # As an element of an array the letters are sorted once, not for every use.
    return F.flatten(F.transform(F.array(F.sort_array(F.split(word, "(?!^)(?!$)"))), hashes))


def near_words(counts: DataFrame) -> DataFrame:
    """Every pair of near words in both directions: ``word``, ``near`` and how often that occurs, ``near_n``.

    Spark takes the signatures for as small as the stored words they come from, so it is told to sort and
    merge them: broadcast, they would all pass through the driver.
    """
    signed = counts.select("word", "n", F.explode(signatures(F.col("word"))).alias("signature"))
    pairs = signed.toDF("a", "a_n", "signature").join(
        signed.toDF("b", "b_n", "signature").hint("merge"), "signature").where(
        (F.col("a") < F.col("b")) & (F.levenshtein("a", "b", 1) == 1))
    both = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                   F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    return pairs.select(F.explode(both).alias("x")).select("x.*")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where each word with a form ends up by going from form to form.

    Every pass doubles the steps taken. Forms get more frequent at each step by ``FORM_FACTOR``, so there
    are at most as many passes as the logarithm of the longest chain, about six for any corpus.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next")).hint("merge")
        step = stored(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if step.where("moved").isEmpty():
            return step.select("word", "root")
        roots = step.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per word of the texts: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent near word, the first in code point order among equals, if it occurs
    ``FORM_FACTOR`` times as often as the word; else NULL. ``root`` is the last one reached from form to
    form, the word itself if it has none. ``n`` and ``form_n`` count occurrences, ``n_near`` near words.
    Repeated rows count again; without texts there are no words.
    """
    counts = stored(count_words(docs, text), "words")
    best = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    chosen = -F.col("best.less") >= FORM_FACTOR * F.col("n")
    words = stored(counts.join(best, "word", "left").select(
        "word", F.when(chosen, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(chosen, -F.col("best.less")).alias("form_n")), "near-words")
    return words.join(_last_forms(words.where("form is not null")).hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
