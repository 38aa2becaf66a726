"""Mix documents of many sources so that each gives its share of the words.

Each source has a weight. Together the sources give ``TOTAL`` times their words; a source gives at
most ``REPEATS`` times its own, and what it can't give the others share by weight. The documents of
a source lie in a random but fixed order, cut into blocks of equal length. A splitting tree halves
the pool of all sources' blocks at random until each output shard has its own, which draws every
source's quota of each shard without replacement. Shards then take disjoint runs of blocks.

NULL is a source of its own. Texts without words have size 0 and aren't drawn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibble.llm.scratch import stored
from kibble.llm.text import free_names, word_count

WEIGHTS = (3, 1, 2)
TOTAL = 1.5
REPEATS = 2
#: Output shards, a power of two, and blocks that each holds.
SHARDS, BLOCKS = 16, 64
#: Parts into which each source is dealt to be put in order.
PARTS = 256
SEED = 11


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``source_size``, ``target``: words that each source gives.

    ``sizes`` holds ``source`` and ``size``. Weights repeat over the sources in code point order,
    NULL last. Sources whose limit is lowest for their weight reach it first; the common factor for
    the rest is that of the first source that its limit doesn't bind. The windows run over one row per source.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, WEIGHTS)), F.pmod(place, F.lit(len(WEIGHTS)))).cast("double")
    limit = F.col("source_size") * float(REPEATS)
    everything = Window.partitionBy()
    by_limit = Window.orderBy("ratio", "place")
    ranked = sums.select("*", place.alias("place"), weight.alias("weight"), limit.alias("limit")).withColumn(
        "ratio", F.col("limit") / F.col("weight"))
    left = F.sum("source_size").over(everything) * TOTAL - (F.sum("limit").over(by_limit) - F.col("limit"))
    weights_left = F.sum("weight").over(everything) - F.sum("weight").over(by_limit) + F.col("weight")
    factor = ranked.withColumn("factor", left / weights_left)
    open_ones = F.when(F.col("factor") <= F.col("ratio"), F.struct("ratio", "place", "factor"))
    common = F.coalesce(F.min(open_ones).over(everything)["factor"], F.lit(float("inf")))
    return factor.select("source", "source_size", F.least("limit", common * F.col("weight")).alias("target"))


def _join_source(left: DataFrame, right: DataFrame, *more: str, how: str = "inner") -> DataFrame:
    """Join on ``source``, where NULL equals NULL, and on the columns in ``more``."""
    keys = ["source", *more]
    right = right.select(*[F.col(c).alias(f"{c}_right") if c in keys else F.col(c) for c in right.columns])
    same = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"{c}_right") for c in more],
                  F.col("source").eqNullSafe(F.col("source_right")))
    return left.join(right, same, how).drop(*[f"{c}_right" for c in keys])


def place_documents(rows: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``shards``: the output shard that draws each copy taken.

    ``rows`` holds ``key``, ``source``, ``size`` and any others. Each source is dealt into parts by
    hash. The sizes of the parts before give where a part begins, so no task orders a whole source.
    The table of parts is written, so texts are read twice only and small tables are known as such.
    """
    order = F.xxhash64(F.lit(SEED), F.col("key"))
    rows = rows.withColumn("order", order).withColumn("part", F.pmod("order", F.lit(PARTS)).cast("int"))
    sizes = stored(rows.groupBy("source", "part").agg(F.sum("size").alias("size")), "source-parts")
    before = F.sum("size").over(Window.partitionBy("source").orderBy("part")) - F.col("size")
    targets = source_targets(sizes)
    parts = _join_source(sizes.select("source", "part", before.alias("before")), targets)
    inside = Window.partitionBy("source", "part").orderBy("order", "key", "size")
    placed = _join_source(rows, parts, "part").withColumn(
        "start", F.col("before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    draws = split_blocks(targets).groupBy("source", "block_size").agg(
        F.array_sort(F.collect_list(F.struct("block", "shard")))["shard"].alias("draws"))

    def shard(copy: Column) -> Column:
        """Of the block in which a copy starts."""
        at = copy * F.col("source_size") + F.col("start")
        return F.get("draws", F.floor(at / F.col("block_size")).cast("int"))

    copies = F.slice(F.array(*map(F.lit, range(REPEATS))), F.lit(1), copies_taken())
    return _join_source(placed, draws, how="left").withColumn("shards", F.transform(copies, shard)).drop(
        "order", "part", "before", "start", "draws", "block_size")


def copies_taken() -> Column:
    """Passes over the source that reach the middle of the document before the target is met."""
    middle = F.col("start") + F.col("size") / 2
    passes = F.ceil((F.col("target") - middle) / F.nullif(F.col("source_size"), F.lit(0)))
    return F.when(F.col("size") > 0, F.greatest(passes, F.lit(0))).otherwise(0).cast("int")


def split_blocks(targets: DataFrame, shards: int = SHARDS, blocks: int = BLOCKS) -> DataFrame:
    """``source``, ``block``, ``shard``: the shard that draws each block, and ``block_size`` in words.

    At each node of the tree, the node's blocks take a random order and half go either way: the
    quotas of the sources on each side are a multivariate hypergeometric draw. The table has
    ``shards * blocks`` rows and at most one more per source.
    """
    length = F.greatest(F.sum("target").over(Window.partitionBy()) / (shards * blocks), F.lit(1.0))
    pool = targets.where("target > 0").withColumn("block_size", length).select(
        "source", "block_size",
        F.explode(F.sequence(F.lit(0), F.ceil(F.col("target") / F.col("block_size")).cast("int"))).alias("block"))
    pool = pool.withColumn("shard", F.lit(0))
    for level in range(shards.bit_length() - 1):
        drawn = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(SEED + level), "source", "block"), "block")
        pool = pool.withColumn("side", F.ntile(2).over(drawn)).withColumn(
            "shard", F.col("shard") * 2 + F.col("side") - 1).drop("side")
    # Only the quotas count: each shard takes the next run of its source's blocks.
    quotas = pool.groupBy("source", "shard", "block_size").agg(F.count("*").alias("n"))
    first = F.sum("n").over(Window.partitionBy("source").orderBy("shard")) - F.col("n")
    return quotas.withColumn("first", first).select(
        "source", "shard", "block_size", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("block"))


def words_taken(docs: DataFrame, doc_id: str = "doc_id", source: str = "source",
                text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``shards``.

    ``taken`` counts the words of every copy, ``shards`` names the output shard of each copy.
    """
    rows = docs.select(F.col(doc_id).alias("key"), F.col(source).alias("source"),
                       word_count(F.col(text)).alias("size"))
    return place_documents(rows).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target",
        (F.size("shards") * F.col("size")).alias("taken"), "shards")


def mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The mixture: the columns of ``docs``, a row for each copy taken.

    Rows come shard by shard, in random order within each.
    """
    whole, key, drawn_whole, shards, repeated = free_names(docs.columns, "whole", "key", "drawn_whole", "shards", "repeated")
    rows = docs.select(F.col(doc_id).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                       F.xxhash64(*docs.columns).alias("whole"))
    # Texts stay where they are until it is known who draws them. Equal rows are drawn as one, several times.
    placed = place_documents(rows).withColumn("row", F.monotonically_increasing_id())
    drawn = placed.select("key", "whole", "row", F.explode("shards").alias("shard"))
    counted = drawn.groupBy("key", "whole", "shard").agg(F.count("*").alias("n"), F.min("row").alias("low"), F.max("row").alias("high"))
    draws = stored(counted.groupBy("key", "whole").agg(
        F.collect_list(F.struct("shard", "n")).alias("shards"), (F.min("low") < F.max("high")).alias("repeated")), "draws")
    found = docs.withColumn(whole, F.xxhash64(*docs.columns)).join(
        draws.toDF(key, drawn_whole, shards, repeated),
        F.col(doc_id).eqNullSafe(F.col(key)) & (F.col(whole) == F.col(drawn_whole)))
    once = found.where(~F.col(repeated)).unionByName(found.where(F.col(repeated)).dropDuplicates([key, whole]))
    each = once.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("key"), F.explode(shards).alias("draw")).select(
        "row", "key", "draw.shard", F.posexplode(F.sequence(F.lit(1), F.col("draw.n"))).alias("copy", "number"))
    return each.select("shard", F.xxhash64(F.lit(SEED), "key", "copy").alias("at"), "row").repartition(
        "shard", F.pmod("at", F.lit(8))).sortWithinPartitions("shard", "at").select("row.*")
