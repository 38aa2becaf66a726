"""Near-duplicate documents by MinHash signatures and a multi-index Hamming join.

A document's set is its distinct runs of ``SHINGLE`` lower-cased words. Two documents are linked if
their sets overlap by ``PERCENT`` of their union or more; groups are the connected components.

Each signature has ``POSITIONS`` minima, of which the low 16 bits are kept. Pairs that differ in at
most ``MAX_DISTANCE`` positions are found with certainty: the signature is split into so many chunks
that in one of them such a pair differs at most once, and a document emits one key for each way to
leave one position out of a chunk. A pair at exactly the lowest overlap differs in 16 positions on
average, and in more than ``MAX_DISTANCE`` about once in 20,000 times.

Documents with the same words are one node. The nodes of one key never meet pair by pair. In a few
rounds each is compared with the leader of one of its keys, if they aren't in one group yet, which joins
large groups of copies. Keys that then still hold several groups are mostly passages that unlike documents
share. Their nodes are compared only if they also share one of their rarest shingles: ordered from rare
to frequent, two sets that overlap enough must have one in common before either reaches its last
``PERCENT``. Every link is confirmed on the full sets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibble.llm.scratch import stored
from kibble.llm.text import free_names
from kibble.operators.components import connected_components

SHINGLE = 5
PERCENT = 75
POSITIONS = 64
MAX_DISTANCE = 29
#: With so many chunks, ``MAX_DISTANCE`` differences leave at least one chunk with one or none.
CHUNKS = MAX_DISTANCE // 2 + 1
#: Rounds in which nodes are compared with leaders. They only save work: what they leave is compared after.
ROUNDS = 3
#: Bytes of a text that are hashed in one step.
PIECE = 1 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(4)
def _powers(base: int, size: int) -> np.ndarray:
    """``base`` to the power of 0 to ``size``, modulo 2**64."""
    factors = np.full(size + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_BASE = 0xD1342543DE82EF95
_LETTERS = _mixed(np.arange(1, 257, dtype=np.uint64))
_BLANKS = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5)
_GAPS = re.compile(rb"  +")


def normal_words(text: bytes) -> bytes:
    """The words of a UTF-8 text with one space between them, A to Z in lower case."""
    return _GAPS.sub(b" ", text.lower().translate(_BLANKS)).strip(b" ")


def word_hashes(words: bytes) -> np.ndarray:
    """A hash of each word of ``normal_words``: the sum of its letters' codes times growing powers."""
    hashes, at = [], 0
    while at < len(words):
        end = words.find(b" ", at + PIECE)
        piece = np.frombuffer(words, np.uint8, (len(words) if end < 0 else end) - at, at)
        size = 1 << len(piece).bit_length()
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_LETTERS[piece] * _powers(_BASE, size)[:len(piece)], out=sums[1:])
        gaps = np.flatnonzero(piece == 32)
        starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(piece)]])
        hashes.append(_mixed((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), size)[starts]))
        at += len(piece) + 1
    return np.concatenate(hashes) if hashes else np.empty(0, np.uint64)


def shingle_hashes(h: np.ndarray) -> np.ndarray:
    """Distinct hashes of the runs of five words, from the words' hashes; shorter texts are one run."""
    runs = max(1, len(h) - SHINGLE + 1)
    found = np.full(runs, len(h) if len(h) < SHINGLE else SHINGLE, np.uint64)
    for k in range(min(SHINGLE, len(h))):
        found = _mixed(found + h[k:k + runs])
    return np.unique(found)


def _constants() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    return (rng.integers(0, 2**31, (POSITIONS, 1), np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 2**32, (POSITIONS, 1), np.uint32))


FACTORS, SHIFTS = _constants()


def signature(shingles: np.ndarray) -> np.ndarray:
    """Low 16 bits of the smallest value of each hash function."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(POSITIONS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, ((low[at:at + 2048] + SHIFTS) * FACTORS).min(axis=1), out=least)
    return least.astype(np.uint16)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """``POSITIONS`` keys for each signature: each position left out of its chunk once."""
    wide = signatures.astype(np.uint64)
    keys = []
    for c, chunk in enumerate(np.array_split(np.arange(POSITIONS), CHUNKS)):
        for out in chunk:
            key = np.full(len(wide), (c << 8) | int(out), np.uint64)
            for position in chunk[chunk != out]:
                key = _mixed(key + wide[:, position])
            keys.append(key)
    return np.stack(keys, axis=1).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Id, copy and text of each row -> id, copy, node, size of its set and keys; without words no node."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):  # bounds what one step holds
            part = batch.slice(at, 256)
            texts = [normal_words(text.as_py() or b"") for text in part.column(2)]
            sets = [shingle_hashes(word_hashes(words)) if words else None for words in texts]
            signed = [signature(s) for s in sets if s is not None]
            keys = iter(chunk_keys(np.stack(signed)) if signed else ())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([md5(words).digest() if words else None for words in texts], pa.binary()),
                 pa.array([0 if s is None else len(s) for s in sets], pa.int64()),
                 pa.array([None if s is None else next(keys) for s in sets], pa.list_(pa.int64()))],
                ["id", "copy", "node", "n_shingles", "keys"])


def _copy(text: str) -> Column:
    """Tells rows with one id but different texts apart."""
    return F.xxhash64(text)


def _shingle_sets(docs: DataFrame, doc_id: str, text: str, wanted: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` of the nodes in ``wanted``, read from one document of each.

    ``wanted`` is a written table, so Spark knows its size: while it is small, it goes to the texts.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), _copy(text).alias("doc_copy"), F.col(text).cast("binary").alias("text"))
    found = texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("doc_copy") == F.col("copy"))).select("node", "text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                made = [shingle_hashes(word_hashes(normal_words(t.as_py()))).view(np.int64) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(made, pa.list_(pa.int64()))], ["node", "shingles"])

    return found.mapInArrow(sets, "node binary, shingles array<bigint>").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets overlap enough. ``b`` may be a node of very many pairs, ``a`` of a few."""
    both = pairs.join(sets.toDF("b", "of_b"), "b").join(sets.toDF("a", "of_a"), "a")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.withColumn("shared", shared).where(
        100 * F.col("shared") >= PERCENT * (F.size("of_a") + F.size("of_b") - F.col("shared"))).select("a", "b")


def _grouped_keys(keyed: DataFrame, links: DataFrame | None) -> DataFrame:
    """``key``, ``node`` and ``component`` where nodes of several groups share a key."""
    rows = keyed.withColumn("component", F.col("node"))
    if links is not None:
        rows = keyed.join(connected_components(links, keep=stored), "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_keys = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return stored(rows.join(open_keys.select("key"), "key", "left_semi"), "open-keys")


def _leader_pairs(keyed: DataFrame, seed: int) -> DataFrame:
    """Each node with one leader of its keys that is in another group.

    At first the node whose keys are the most common leads: among copies with changes here and there it
    is the one with the fewest, to which most others are linked. Later leaders are drawn by hash.
    """
    ranked = keyed.withColumn("rank", F.xxhash64(F.lit(seed), "node"))
    if seed == 0:
        common = keyed.join(keyed.groupBy("key").agg(F.count("*").alias("nodes")), "key")
        ranked = keyed.join(common.groupBy("node").agg((-F.sum("nodes")).alias("rank")), "node")
    leaders = ranked.groupBy("key").agg(F.min(F.struct("rank", "node", "component")).alias("leader"))
    return keyed.join(leaders, "key").where(F.col("component") != F.col("leader.component")).groupBy("node").agg(
        F.min(F.struct("leader.rank", "leader.node"))["node"].alias("b")).select(F.col("node").alias("a"), "b")


def _rare_shingles(sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rarest shingles of each of ``nodes`` as ``key``, with the set's ``size`` and the ``place`` in it.

    A set's order is from rare to frequent among these nodes. Shingles that occur in the same nodes, as
    those of a shared passage do, follow each other and would pair the same nodes again, so only the first
    of them is kept. Shingles of one node only come before all others and are left out.
    """
    elements = sets.join(nodes.select("node"), "node").select("node", F.explode("shingles").alias("key"))
    often = elements.groupBy("key").agg(F.count("*").alias("often"), F.bit_xor(F.xxhash64("node")).alias("where")).where("often > 1")
    firsts = often.groupBy("often", "where").agg(F.min("key").alias("key"), F.count("*").alias("length"))
    sizes = sets.select("node", F.size("shingles").alias("size")).join(nodes, "node")
    # Counted from the end: the shingles that are as frequent or more so.
    rest = F.sum("length").over(Window.partitionBy("node").orderBy(F.desc("often"), F.desc("where")))
    return elements.join(firsts, "key").withColumn("rest", rest).join(sizes, "node").withColumn(
        "place", F.col("size") - F.col("rest") + 1).where(
        F.col("place") <= F.col("size") - F.ceil(F.col("size") * PERCENT / 100) + 1).select("node", "component", "size", "key", "place")


def _cross_pairs(keyed: DataFrame) -> DataFrame:
    """Pairs of nodes that share a rare shingle, lie in different groups and can overlap enough.

    The first shingle that two sets share leaves at most the rest of either after it to be shared. For
    the smaller set this means that it comes very early, before a part of ``100 - PERCENT`` in
    ``100 + PERCENT`` is over. Documents that share a passage but differ in more than that never get
    so far. The groups of a key are paired first, so the members of one large group never meet each other.
    """
    rest = F.col("size") - F.col("place") + 1
    small = keyed.where(rest * (100 + PERCENT) >= 2 * PERCENT * F.col("size")).select(
        "key", F.col("component").alias("low"), F.col("node").alias("a"), F.col("size").alias("m"), rest.alias("i"))
    large = keyed.select(
        "key", F.col("component").alias("high"), F.col("node").alias("b"), F.col("size").alias("n"), rest.alias("j"))

    def enough(i: str, j: str, m: str, n: str) -> Column:
        return F.least(i, j) * (100 + PERCENT) >= PERCENT * (F.col(m) + F.col(n))

    # Two groups can only be linked here if the smallest sets and the longest rests of both would be, and
    # a set only with a group that could hold its partner.
    lows = small.groupBy("key", "low").agg(F.min("m").alias("least_m"), F.max("i").alias("most_i"))
    highs = large.groupBy("key", "high").agg(F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.max("j").alias("most_j"))
    met = lows.join(highs, "key").where(
        (F.col("low") != F.col("high")) & (F.col("least_m") <= F.col("most_n")) & enough("most_i", "most_j", "least_m", "least_n"))
    partly = met.join(small, ["key", "low"]).where(
        (F.col("m") <= F.col("most_n")) & enough("i", "most_j", "m", "least_n") & enough("i", "most_j", "m", "m"))
    return partly.join(large, ["key", "high"]).where((F.col("m") <= F.col("n")) & enough("i", "j", "m", "n")).select(
        "a", "b").distinct()


def _grouped(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Each row's ``id``, ``copy``, ``node``, ``n_shingles`` and ``component_id``."""
    rows = docs.select(F.col(doc_id).alias("id"), _copy(text).alias("copy"), F.col(text).cast("binary"))
    signed = stored(rows.mapInArrow(
        _sign, f"id {rows.schema['id'].dataType.simpleString()}, copy bigint, node binary, n_shingles bigint, keys array<bigint>"),
        "signatures")
    worded = signed.where("node is not null")
    # Most keys occur once. Until they are gone, each has only a short tag of its node with it, and they are
    # shuffled once. Nodes with one tag get each other's keys too, which adds comparisons but no links.
    tag = F.xxhash64("node").alias("tag")
    keys = worded.groupBy("node").agg(F.first("keys").alias("keys")).select(tag, F.explode("keys").alias("key"))
    shared = keys.withColumn("nodes", F.count("*").over(Window.partitionBy("key"))).where("nodes > 1").drop("nodes")
    firsts = worded.groupBy("node").agg(F.min(F.struct("id", "copy")).alias("first")).select("first.*", "node", tag)
    keyed = stored(shared.join(firsts, "tag").drop("tag"), "shared-keys")
    wanted = stored(keyed.select("id", "copy", "node").distinct(), "shared-nodes")
    sets = stored(_shingle_sets(docs, doc_id, text, wanted), "shingles")

    links, open_keys = None, _grouped_keys(keyed.select("key", "node"), None)
    for seed in range(ROUNDS):
        more = _confirmed(_leader_pairs(open_keys, seed), sets)
        links = stored(more if links is None else links.unionByName(more), "links")
        open_keys = _grouped_keys(open_keys.select("key", "node"), links)
    rest = _rare_shingles(sets, open_keys.select("node", "component").distinct())
    pairs = stored(_cross_pairs(stored(rest, "rare-shingles")), "pairs")
    found = connected_components(links.unionByName(_confirmed(pairs, sets)), keep=stored)

    members = signed.drop("keys").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = members.where("node is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return members.join(smallest, "component", "left").select(
        "id", "copy", "node", "n_shingles", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the document's group and ``kept`` tells whether it is its
    own. Texts that are NULL or have no words have no shingles and stand alone.
    """
    return _grouped(docs, doc_id, text).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Rows that repeat a document's id and words go as well; documents without words all stay.
    """
    copy, kept_id, kept_copy, repeated = free_names(docs.columns, "copy", "kept_id", "kept_copy", "repeated")
    rows = _grouped(docs, doc_id, text).where(F.col("id").eqNullSafe(F.col("component_id")))
    firsts = rows.where("node is not null").groupBy("id", "node").agg(F.min("copy").alias("copy"), (F.count("*") > 1).alias("repeated"))
    kept = stored(firsts.drop("node").unionByName(
        rows.where("node is null").select("id", "copy", F.lit(False).alias("repeated")).distinct()), "kept")
    found = docs.withColumn(copy, _copy(text)).join(
        kept.toDF(kept_id, kept_copy, repeated), F.col(doc_id).eqNullSafe(F.col(kept_id)) & (F.col(copy) == F.col(kept_copy)))
    return found.where(~F.col(repeated)).unionByName(
        found.where(F.col(repeated)).dropDuplicates([doc_id, copy])).select(*docs.columns)
