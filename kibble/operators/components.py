"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.sources.tables import written


def connected_components(links: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = written) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link.

    ``links`` has columns ``a`` and ``b`` of any type that can be ordered. Each pass hangs a node's larger
    neighbours, then its smaller ones, on the smallest neighbour, until nothing changes; the number of
    passes grows with the logarithm of a component's width. ``keep`` stores the links of every pass.
    """
    links = keep(links.where("a != b").select("a", "b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        down = hung.groupBy("a").agg(F.min("b").alias("m"))
        links = keep(hung.join(down, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
                      ).alias("x")).select("x.*").where("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 20))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
        before = now
