"""Exact running totals over a table of any size.

A window over a whole table runs in one task. Here the table is cut into ranges of its order, each
range's totals are summed, and a row's running total is that of the ranges before its own plus that of
the rows before it in its range. What is added up in one task has a row per range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kibble.sources.tables import written


def with_totals_before(rows: DataFrame, order: Sequence[Column], totals: Sequence[str],
                       within: Sequence[str] = ()) -> DataFrame:
    """Adds ``<column>_before`` for each column in ``totals``: its sum over all rows earlier in ``order``.

    With ``within``, only rows with the same values there count, and a value that holds most of the
    table still is spread over many tasks. No two rows may be equal in ``within`` and ``order``. The
    first row's totals are 0, and NULLs add nothing. The ranges depend on a sample of the rows, so they
    are written before anything is summed.
    """
    keys = list(within)
    ranged = written(rows.repartitionByRange(*keys, *order).withColumn("range_no", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy("range_no", *keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(f"{c}_range") for c in totals])
    earlier = Window.partitionBy(*keys).orderBy("range_no").rowsBetween(Window.unboundedPreceding, -1)
    # Of the values in a range only the first can begin in an earlier one: at most a row per range is left.
    offsets = sums.select("range_no", *[F.col(k).alias(f"{k}_offset") for k in keys],
                          *[F.sum(f"{c}_range").over(earlier).alias(f"{c}_offset") for c in totals]).where(
        F.col(f"{totals[0]}_offset").isNotNull())
    same = reduce(and_, [ranged[k].eqNullSafe(offsets[f"{k}_offset"]) for k in keys], ranged["range_no"] == offsets["range_no"])
    inside = Window.partitionBy("range_no", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    nothing = F.lit(0)
    return (ranged.join(F.broadcast(offsets), same, "left").drop(offsets["range_no"])
            .select(*rows.columns, *[
                (F.coalesce(f"{c}_offset", nothing) + F.coalesce(F.sum(c).over(inside), nothing)).alias(f"{c}_before")
                for c in totals]))
