"""Remove repeated lines from a corpus, lines with one changed word included.

Lines are compared as lower-case words, so spacing and case don't matter. Two lines are the same if
their words are equal or, from ``NEAR_WORDS`` words on, if one word added, dropped or replaced turns
one into the other. A line goes if the same line stands earlier in the corpus: by document id, then
by place in the document. Lines without words always stay.

Near lines meet through their deletion neighbourhood. Each line emits a key for every way to leave
one word out, and one for the whole line; lines within one edit share a key. Only the earliest line
of a key is looked up, never all pairs. Before that, most lines are ruled out by their ends: one edit
leaves the start or the end of a line intact, so a line that shares neither has no partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibble.llm.scratch import stored
from kibble.llm.text import BLANKS, free_names

#: Shorter lines must match exactly: one word of few changes what a line says.
NEAR_WORDS = 10
#: Bits of a word's hash that are summed: the sum over the longest possible array of words fits a long.
HASH_MASK = (1 << 32) - 1
LINE = ["d1", "d2"]


def _plain(line: Column) -> Column:
    """The lower-cased words of a line, one space between them."""
    flat = F.lower(line)
    for blank in BLANKS.replace(" ", ""):
        flat = F.replace(flat, F.lit(blank), F.lit(" "))
    flat = F.btrim(flat)
    return F.when(F.contains(flat, F.lit("  ")), F.regexp_replace(flat, " +", " ")).otherwise(flat)


def _ends(plain: str, n: str) -> Column:
    """Hashes of the first and last words of a line of ``n`` words, a quarter to half of it on either side.

    One edit leaves one of the two ends intact. How many words they hold changes at few lengths;
    a line just longer than such a length emits its ends in both sizes.
    """
    def held(length: Column) -> Column:
        doublings = F.floor(F.log2(F.greatest(length / NEAR_WORDS, F.lit(1.0))))
        return (NEAR_WORDS // 2 * F.pow(F.lit(2.0), doublings)).cast("int")

    def pair(size: Column) -> Column:
        first, last = (F.call_function("substring_index", F.col(plain), F.lit(" "), k) for k in (size, -size))
        return F.array(F.xxhash64(F.lit(0), size, first), F.xxhash64(F.lit(1), size, last))

    sizes = F.when(F.col(n) >= NEAR_WORDS, F.array_distinct(F.array(held(F.col(n)), held(F.col(n) - 1)))).otherwise(
        F.array().cast("array<int>"))
    return F.flatten(F.transform(sizes, pair))


def _document(doc_id: str, text: str) -> list[Column]:
    """Names a document by id and content, as ids may repeat or be NULL."""
    return [F.col(doc_id).alias("id"), F.xxhash64(text).alias("h")]


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``at`` (document and place) and ``body`` of every line; a NULL text gives one NULL line."""
    # Each text is hashed and split once, before its lines become rows.
    parts = docs.select(*_document(doc_id, text), F.split(text, "\n").alias("parts"))
    split = parts.select("id", "h", F.posexplode_outer("parts").alias("line", "body"))
    return split.select(F.struct("id", "h", "line").alias("at"), "body")


def _spelled(lines: DataFrame) -> DataFrame:
    """``at``, ``plain`` (the words) and the two digests of lines with words."""
    worded = lines.where(F.btrim("body", F.lit(BLANKS)) != "")
    return worded.select("at", _plain(F.col("body")).alias("plain")).select(
        "at", "plain", F.xxhash64("plain").alias("d1"), F.xxhash64(F.lit(1), "plain").alias("d2"))


def _candidates(distinct: DataFrame) -> DataFrame:
    """First places of the distinct lines that share an end with another."""
    ends = distinct.select("d1", F.explode("ends").alias("end"))
    shared = ends.groupBy("end").agg(F.min("d1").alias("low"), F.max("d1").alias("high")).where("low < high")
    found = ends.join(shared, "end", "left_semi").select("d1").distinct()
    return distinct.join(found, "d1", "left_semi").select("at")


def _neighbourhood(lines: DataFrame) -> DataFrame:
    """A row for each key of each line: ``key``, ``role`` and the word left out.

    Sums of word hashes that depend on the word's place give the key of a line without its i-th word
    from running totals, so a line of n words costs n steps. Roles: ``gap`` keys also hold the place
    and join lines that differ in that word; a ``cut`` line joins the ``whole`` line it becomes.
    """
    # Lines are dealt out whole, before they are taken apart: their words are then in place for the sums.
    dealt = lines.repartition(*LINE).select(*LINE, "tokens")
    spelled = dealt.select(*LINE, F.size("tokens").alias("n"), F.posexplode("tokens").alias("i", "word"))

    def place_hash(seed: int, place: Column) -> Column:
        return F.xxhash64(F.lit(seed), "word", place).bitwiseAND(F.lit(HASH_MASK))

    line = Window.partitionBy(*LINE).orderBy("i")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole_line = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    hashed = spelled.select(*LINE, "n", "i", *[value.alias(f"{name}{s}") for s in (2, 3) for name, value in (
        ("here", place_hash(s, F.col("i"))), ("moved", place_hash(s, F.col("i") - 1)))])
    # One select, so that one pass over the sorted words makes all sums.
    sums = hashed.select(*LINE, "n", "i", *[value.alias(f"{name}{s}") for s in (2, 3) for name, value in (
        ("head", F.sum(f"here{s}").over(so_far) - F.col(f"here{s}")),
        ("tail", F.sum(f"moved{s}").over(whole_line) - F.sum(f"moved{s}").over(so_far)),
        ("all", F.sum(f"here{s}").over(whole_line)))])
    rest = [F.col("head2") + F.col("tail2"), F.col("head3") + F.col("tail3")]
    keys = [
        F.struct(F.xxhash64(F.lit("gap"), "n", "i", "head2", "tail2", "head3", "tail3").alias("key"),
                 F.lit("gap").alias("role"), F.col("i").alias("out")),
        F.struct(F.xxhash64(F.lit("rest"), F.col("n") - 1, *rest).alias("key"),
                 F.lit("cut").alias("role"), F.col("i").alias("out")),
    ]
    whole = F.struct(F.xxhash64(F.lit("rest"), "n", "all2", "all3").alias("key"),
                     F.lit("whole").alias("role"), F.lit(-1).alias("out"))
    emitted = F.when(F.col("i") == 0, F.array(*keys, whole)).otherwise(F.array(*keys))
    return sums.select(*LINE, F.inline(emitted))


def _near_earlier(distinct: DataFrame, docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Digests of the distinct lines that are one edit from a line that first stands earlier."""
    # Places and keys to look for are short and unique: hashing them saves sorting the many rows they meet.
    wanted = _candidates(distinct)
    lines = stored(_spelled(_lines(docs, doc_id, text).join(wanted.hint("shuffle_hash"), "at", "left_semi")).select(
        "at", F.split("plain", " ").alias("tokens"), *LINE), "near-lines")
    keys = stored(_neighbourhood(lines), "line-keys")
    # Keys of one line only, which are nearly all, are dropped before places are compared.
    several = keys.groupBy("key").agg(F.min("d1").alias("low"), F.max("d1").alias("high")).where("low < high")
    keys = stored(keys.join(several.select("key").hint("shuffle_hash"), "key", "left_semi"), "shared-keys").join(
        lines.select(*LINE, "at"), LINE)
    place = F.struct("at", "out")
    first = keys.groupBy("key").agg(*[
        F.min(F.when(F.col("role") == role, place)).alias(role) for role in ("gap", "cut", "whole")])
    met = F.when(F.col("role") == "gap", F.col("gap")).when(
        F.col("role") == "cut", F.col("whole")).otherwise(F.col("cut"))
    found = keys.join(first.where("gap.at is not null or (cut.at is not null and whole.at is not null)"), "key").select(
        *LINE, "at", "out", met.alias("met")).where("met.at < at")
    # One earlier line is enough; each pair is checked word by word, so hashes alone drop nothing.
    pairs = found.select(*LINE, "out", F.col("met.at").alias("at"), F.col("met.out").alias("met_out")).distinct()
    earlier = lines.select("at", F.col("tokens").alias("met_tokens"))
    checked = pairs.join(earlier, "at").drop("at").join(lines.select(*LINE, "tokens"), LINE)

    def without(tokens: str, out: str) -> Column:
        return F.filter(tokens, lambda _, i: i != F.col(out))

    return checked.where(without("tokens", "out") == without("met_tokens", "met_out")).select(*LINE).distinct()


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``h`` (hash of the text) of documents with lines to drop, and their places from 0."""
    counted = _spelled(_lines(docs, doc_id, text)).withColumn(
        "n", F.octet_length("plain") - F.octet_length(F.replace("plain", F.lit(" "), F.lit(""))) + 1)
    slim = stored(counted.select("at", *LINE, _ends("plain", "n").alias("ends")), "lines")
    distinct = stored(slim.groupBy(*LINE).agg(F.min("at").alias("at"), F.max("at").alias("last"),
                                              F.first("ends").alias("ends")), "distinct-lines")
    near = _near_earlier(distinct, docs, doc_id, text).withColumn("near", F.lit(True))
    marked = distinct.select(*LINE, F.col("at").alias("first"), "last").join(near, LINE, "left").where(
        "near or first < last")
    return slim.select("at", *LINE).join(marked, LINE).where("near or at != first").groupBy(
        F.col("at.id").alias("id"), F.col("at.h").alias("h")).agg(F.collect_set("at.line").alias("places"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``, plus ``n_lines`` and ``n_dropped`` (long).

    Every row comes back; a text that loses all lines becomes empty, NULL stays NULL. Rows equal in
    id and text count as one document and lose the same lines.
    """
    key_id, key_h, places = free_names([*docs.columns, "n_lines", "n_dropped"], "id", "h", "places")
    found = repeated_lines(docs, doc_id, text).toDF(key_id, key_h, places)
    own_id, own_h, parts = free_names(
        [*docs.columns, key_id, key_h, places, "n_lines", "n_dropped"], "own_id", "own_h", "parts")
    rows = docs.withColumn(own_id, F.col(doc_id)).withColumn(own_h, F.xxhash64(text))
    joined = rows.join(found, F.col(own_id).eqNullSafe(F.col(key_id)) & (F.col(own_h) == F.col(key_h)), "left")
    # A column of its own, as an expression would split the text anew for every line that is kept.
    joined = joined.withColumn(parts, F.when(F.col(places).isNotNull(), F.split(text, "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), F.col(places))
    kept = F.array_join(F.transform(left, lambda i: F.get(parts, i)), "\n")
    breaks = F.octet_length(text) - F.octet_length(F.replace(F.col(text), F.lit("\n"), F.lit("")))
    counts = {"n_lines": F.coalesce(breaks + 1, F.lit(0)).cast("long"),
              "n_dropped": F.coalesce(F.when(F.col(places).isNotNull(), F.size(places)), F.lit(0)).cast("long")}
    result = joined.select(
        *[F.when(F.col(places).isNull(), F.col(c)).otherwise(kept).alias(c) if c == text else F.col(c)
          for c in docs.columns], *[value.alias(name) for name, value in counts.items() if name not in docs.columns])
    return result
