"""Sharding by a fixed number of virtual slots and an editable slot-to-shard map.

A record's key hashes to one of ``SLOTS`` slots for ever. The map from slots to shards is a small
table with a version: it is made from the bytes in each slot, and edited when shards are added or
fill unevenly, so that only whole slots move. As the number of slots is fixed, the map has the same
size for any amount of data, and its editing is plain arithmetic over that many numbers.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kibble.llm.text import byte_length

SLOTS = 4096
MAP_COLUMNS = "virtual_slot int, shard int, first_row bigint"


def virtual_slot(*key: str) -> Column:
    """The slot of a record; it depends on the key alone."""
    return F.pmod(F.xxhash64(*key), F.lit(SLOTS)).cast("int")


def slot_loads(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """Bytes and rows of each slot that has any, from columns ``virtual_slot`` and ``size``."""
    found = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    return {row["virtual_slot"]: (row["bytes"], row["rows"]) for row in found.collect()}  # SLOTS rows at most


def plan_shards(loads: dict[int, int], shards: int) -> dict[int, int]:
    """A first map: the heaviest slots first, each to the shard with the fewest bytes."""
    least = [(0, shard) for shard in range(shards)]
    placed = {}
    for slot in sorted(range(SLOTS), key=lambda s: (-loads.get(s, 0), s)):
        size, shard = least[0]
        placed[slot] = shard
        heapq.heapreplace(least, (size + loads.get(slot, 0), shard))
    return placed


def rebalance(placed: dict[int, int], loads: dict[int, int], shards: int) -> dict[int, int]:
    """An edited map for ``shards`` shards, which moves few slots.

    Slots leave the fullest shard for the emptiest while that brings the two closer; slots of shards
    that no longer exist move first.
    """
    placed = dict(placed)
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    homeless = [slot for slot, shard in placed.items() if shard >= shards]
    for slot, shard in placed.items():
        if shard < shards:
            held[shard][slot] = loads.get(slot, 0)
    total = [sum(slots.values()) for slots in held]

    def move(slot: int, to: int) -> None:
        placed[slot] = to
        held[to][slot] = loads.get(slot, 0)
        total[to] += loads.get(slot, 0)

    for slot in sorted(homeless, key=lambda s: (-loads.get(s, 0), s)):
        move(slot, total.index(min(total)))
    while True:
        full, empty = total.index(max(total)), total.index(min(total))
        gap = total[full] - total[empty]
        fitting = [(size, slot) for slot, size in held[full].items() if 0 < size < gap]
        if not fitting:
            return placed
        size, slot = min(fitting, key=lambda x: (abs(x[0] - gap / 2), x[1]))
        del held[full][slot]
        total[full] -= size
        move(slot, empty)


def write_map(spark: SparkSession, placed: dict[int, int], rows: dict[int, int], folder: str,
              version: int) -> DataFrame:
    """Store one version of the map and return it.

    ``first_row`` is how many rows of the shard lie in slots before this one.
    """
    before: dict[int, int] = {}
    table = []
    for slot, shard in sorted(placed.items()):
        table.append((slot, shard, before.get(shard, 0)))
        before[shard] = before.get(shard, 0) + rows.get(slot, 0)
    path = f"{folder}/version={version}"
    spark.createDataFrame(table, MAP_COLUMNS).coalesce(1).write.parquet(path)
    return spark.read.schema(MAP_COLUMNS).parquet(path)


def shard_documents(docs: DataFrame, shards: int, folder: str, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Put every row in one of ``shards`` shards of nearly equal bytes and number it there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1; NULL texts have none), ``text_crc32``,
    ``virtual_slot``, ``shard`` and ``slot``, the row's place in its shard, from 0 without gaps.
    The map is stored as version 1 in ``folder``. Rows with equal ids share a shard.
    """
    rows = docs.select(
        F.col(doc_id).alias("doc_id"), (byte_length(F.col(text)) + 1).alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"), virtual_slot(doc_id).alias("virtual_slot"))
    loads = slot_loads(rows)
    placed = plan_shards({slot: size for slot, (size, _) in loads.items()}, shards)
    slots = write_map(docs.sparkSession, placed, {slot: n for slot, (_, n) in loads.items()}, folder, 1)
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    # The map has SLOTS rows, so it can go to every task.
    return rows.withColumn("in_slot", in_slot).join(F.broadcast(slots), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard",
        (F.col("first_row") + F.col("in_slot") - 1).alias("slot"))
