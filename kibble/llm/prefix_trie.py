"""The tree of shared beginnings of conversations, without writing out any rebuilt conversation.

Conversations may be rebuilt from others: a splice puts the first turns of a base conversation in place
of a conversation's own. What identifies a sequence of turns is its fingerprint, the sum of each turn's
hash times a power of a constant that grows with its place, modulo a prime. Such fingerprints form a
monoid: that of a joined sequence follows from those of its parts and their lengths. So every prefix of
a rebuilt conversation is fingerprinted from running sums over stored turns, and no text moves.

Prefixes of one length with one fingerprint are a node. Each refers to its last turn, and the digests of
those turns must agree within a node. As equal last turns leave equal fingerprints one turn earlier, this
proves that whole prefixes are equal; should it ever fail, the job stops.

A node belongs to the smallest conversation that has it, so a conversation's nodes are a chain that hangs
on a node of a smaller one. Sums over subtrees go through these chains, doubling the distance each time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibble.llm.scratch import stored
from kibble.llm.text import word_count
from kibble.operators.running import with_totals_before

#: Modulus and base of each part of a fingerprint. Products of two remainders fit a long.
FIELDS = [(2147483647, 1000003), (2147483629, 998244353), (2147483587, 754974721)]
PARTS = range(len(FIELDS))
PREFIX = [f"p{i}" for i in PARTS]
TERM = [f"t{i}" for i in PARTS]


def _power(base: int, exponent: Column, prime: int) -> Column:
    """``base`` to a non-negative int power modulo ``prime``, by repeated squaring."""
    bits = [F.when(exponent.bitwiseAND(1 << b) != 0, F.lit(pow(base, 1 << b, prime))).otherwise(F.lit(1)).cast("long")
            for b in range(31)]
    return reduce(lambda product, factor: product * factor % prime, bits)


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Each turn's ``place`` in its conversation from 0, digest, words, and fingerprints up to it.

    ``t*`` are the turn's own terms and ``p*`` the sums up to and including it.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), F.left(text, F.lit(64)).alias("start"),
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        word_count(text).alias("n_words"), F.lit(1).alias("one"))
    # Equal rows need an order too, and any will do.
    rows = stored(rows.withColumn("copy", F.monotonically_increasing_id()), "turns")
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("start"), F.col("digest"), F.col("copy")]
    placed = with_totals_before(rows, order, ["one"], within=["conv_id"]).select(
        "conv_id", F.col("one_before").cast("int").alias("place"), "digest", "n_words")
    code = [F.conv(F.substring("digest", 1 + 10 * i, 10), 16, 10).cast("long") % p for i, (p, _) in enumerate(FIELDS)]
    terms = placed.select("*", *[(code[i] * _power(b, F.col("place"), p) % p).alias(TERM[i]) for i, (p, b) in enumerate(FIELDS)])
    sums = with_totals_before(terms, [F.col("place")], TERM, within=["conv_id"])
    return stored(sums.select("conv_id", "place", "digest", "n_words", *TERM, *[
        ((F.col(f"{TERM[i]}_before") + F.col(TERM[i])) % p).alias(PREFIX[i]) for i, (p, _) in enumerate(FIELDS)]), "turns")


def _plans(turns: DataFrame, splices: DataFrame) -> DataFrame:
    """Per conversation what its fingerprints are put together from.

    ``taken`` turns of the base (``b*`` up to their end) replace the first ``head`` own ones (``o*``).
    """
    lengths = turns.groupBy("conv_id").agg(F.count("*").cast("int").alias("turns"))
    own = lengths.join(splices, "conv_id", "left").select(
        "conv_id", F.coalesce("base_id", "conv_id").alias("base_id"), F.coalesce("head", F.lit(0)).cast("int").alias("head"), "turns")
    based = own.join(lengths.toDF("base_id", "base_turns"), "base_id", "left").withColumn(
        "taken", F.least("head", F.coalesce("base_turns", F.lit(0))))

    def up_to(rows: DataFrame, conversation: str, count: str, names: list[str]) -> DataFrame:
        ends = turns.select(F.col("conv_id").alias(conversation), (F.col("place") + 1).alias(count), *[
            F.col(p).alias(n) for p, n in zip(PREFIX, names, strict=True)])
        return rows.join(ends, [conversation, count], "left").fillna(0, names)

    based = up_to(based, "base_id", "taken", [f"b{i}" for i in PARTS])
    return stored(up_to(based, "conv_id", "head", [f"o{i}" for i in PARTS]), "splices")


def _prefixes(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """A row per prefix of a rebuilt conversation: ``member``, ``depth``, fingerprints, last turn."""
    heads = plans.where("taken > 0").select(F.col("conv_id").alias("member"), F.col("base_id").alias("conv_id"), "taken").join(
        turns, "conv_id").where("place < taken").select(
        "member", (F.col("place") + 1).alias("depth"), "digest", "n_words", *PREFIX, *TERM)
    tails = turns.join(plans, "conv_id").where("place >= head")

    def moved(value: Column, i: int) -> Column:
        """An own part's sum, with the places it moves down by when the base is short."""
        prime, base = FIELDS[i]
        return value * _power(pow(base, -1, prime), F.col("head") - F.col("taken"), prime) % prime

    tails = tails.select(
        F.col("conv_id").alias("member"), (F.col("place") - F.col("head") + F.col("taken") + 1).alias("depth"), "digest", "n_words",
        *[((F.col(f"b{i}") + moved(F.pmod(F.col(PREFIX[i]) - F.col(f"o{i}"), F.lit(p)), i)) % p).alias(PREFIX[i])
          for i, (p, _) in enumerate(FIELDS)],
        *[moved(F.col(TERM[i]), i).alias(TERM[i]) for i in PARTS])
    roots = plans.select(F.col("conv_id").alias("member"), F.lit(0).alias("depth"), F.lit("").alias("digest"),
                         F.lit(0).cast("long").alias("n_words"), *[F.lit(0).cast("long").alias(c) for c in [*PREFIX, *TERM]])
    return heads.unionByName(tails).unionByName(roots)


def _nodes(prefixes: DataFrame) -> DataFrame:
    """Prefixes grouped by fingerprint, with the conversation that owns each node and its parent."""
    before = [F.pmod(F.max(PREFIX[i]) - F.max(TERM[i]), F.lit(p)).alias(f"up{i}") for i, (p, _) in enumerate(FIELDS)]
    grouped = prefixes.groupBy("depth", *PREFIX).agg(
        F.min("member").alias("conv_id"), F.count("*").alias("n_convs"), F.max("n_words").alias("n_words"),
        F.min("digest").alias("least"), F.max("digest").alias("most"), *before)
    clash = F.raise_error(F.lit("different turns have one fingerprint; choose other constants"))
    nodes = stored(grouped.where(F.when(F.col("least") != F.col("most"), clash).isNull()).drop("least", "most"), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(PREFIX[i]).alias(f"up{i}") for i in PARTS],
                           F.col("conv_id").alias("parent_conv_id"))
    return stored(nodes.join(parents, ["depth", *[f"up{i}" for i in PARTS]], "left"), "nodes")


def _chain_totals(nodes: DataFrame) -> DataFrame:
    """``conv_id``, ``leaves`` and ``saved`` of everything at or below each chain's top, and where it hangs."""
    tops = nodes.where("parent_conv_id is null or parent_conv_id != conv_id").select(
        "conv_id", "parent_conv_id", (F.col("depth") - 1).alias("parent_depth"))
    own = nodes.groupBy("conv_id").agg(F.sum("leaf").alias("leaves"), F.sum("saved_here").alias("saved"))
    chains = stored(own.join(tops, "conv_id").withColumn("up", F.col("parent_conv_id")), "chains")
    while not chains.where("up is not null").isEmpty():
        below = chains.where("up is not null").groupBy("up").agg(F.sum("leaves").alias("more"), F.sum("saved").alias("more_saved"))
        onward = chains.select(F.col("conv_id").alias("up"), F.col("up").alias("next"))
        chains = stored(chains.join(onward, "up", "left").join(below.withColumnRenamed("up", "conv_id"), "conv_id", "left").select(
            "conv_id", (F.col("leaves") + F.coalesce("more", F.lit(0))).alias("leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
            "parent_conv_id", "parent_depth", F.col("next").alias("up")), "chains")
    return chains


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ``member`` ids of each ``conv_id`` and ``depth``, in ascending order.

    Ids are streamed through the hash in sorted order, so a node where very many end needs no more memory
    than any other.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *at, member in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if at != node:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = at, hashlib.sha256(str(member).encode())
                else:
                    state.update(f",{member}".encode())
            yield _rows(done)
        yield _rows([(*node, state.hexdigest())] if node else [])

    def _rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        conv, depth, sha = zip(*done, strict=True) if done else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(conv, pa.int64()), pa.array(depth, pa.int32()), pa.array(sha, pa.string())],
                                          ["conv_id", "depth", "ends_sha256"])

    rows = ends.select(F.col("conv_id").cast("long"), "depth", "member").repartition("conv_id", "depth")
    return rows.sortWithinPartitions("conv_id", "depth", "member").mapInArrow(
        digest, "conv_id bigint, depth int, ends_sha256 string")


def prefix_trie(turns: DataFrame, splices: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the (rebuilt) conversations, from the empty one on.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``. Turns stand in the order of ``turn``,
    NULL first; those with one number are ordered by role and text. A NULL role or text counts as empty,
    repeated rows are turns of their own, and rows without a ``conv_id`` belong to no conversation.
    ``splices`` (``conv_id``, ``base_id``, ``head``), at most one per conversation, replaces its first
    ``head`` turns by those of the base: by all it has if it is shorter, by none if it doesn't exist.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth`` (turns), ``parent_conv_id``
    (the parent node's ``conv_id``), ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children
    from here on down), ``saved_tokens`` (words that needn't be read again if every node from here on
    down is read once) and ``ends_sha256`` (a digest of the conversations that end here). Without
    conversations there are no nodes.
    """
    numbered = numbered_turns(turns)
    if splices is None:
        splices = turns.select("conv_id", F.col("conv_id").alias("base_id"), F.lit(0).alias("head")).where("false")
    plans = _plans(numbered, splices)
    prefixes = stored(_prefixes(numbered, plans), "prefixes")
    nodes = _nodes(prefixes)
    children = nodes.where("parent_conv_id is not null").groupBy(
        F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, ["conv_id", "depth"], "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "leaf": F.when(F.col("n_children").isNull(), 1).otherwise(0),
        "saved_here": (F.col("n_convs") - 1) * F.col("n_words")}), "nodes")

    hung = _chain_totals(nodes).where("parent_conv_id is not null").groupBy(
        F.col("parent_conv_id").alias("conv_id"), F.col("parent_depth").alias("depth")).agg(
        F.sum("leaves").alias("hung_leaves"), F.sum("saved").alias("hung_saved"))
    here = nodes.join(hung, ["conv_id", "depth"], "left").withColumns({
        "n_leaves": F.col("leaf") + F.coalesce("hung_leaves", F.lit(0)),
        "saved_tokens": F.col("saved_here") + F.coalesce("hung_saved", F.lit(0))})
    summed = with_totals_before(here, [F.col("depth").desc()], ["n_leaves", "saved_tokens"], within=["conv_id"])

    length = F.greatest(F.col("turns") - F.col("head"), F.lit(0)) + F.col("taken")
    last = prefixes.join(plans.select(F.col("conv_id").alias("member"), length.alias("depth")), ["member", "depth"])
    ends = _end_digests(last.join(nodes.select("depth", *PREFIX, "conv_id"), ["depth", *PREFIX]).select("conv_id", "depth", "member"))
    return summed.join(ends, ["conv_id", "depth"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        (F.col("n_leaves") + F.col("n_leaves_before")).cast("long").alias("n_leaves"),
        (F.col("saved_tokens") + F.col("saved_tokens_before")).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
