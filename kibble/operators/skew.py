"""Joins that stay balanced when a few key values hold a large share of the rows.

A customer email or key can hold a third of all sales. In a shuffle join all
rows of one key meet in one task, so that task does a third of the work.
``hot_keys`` finds the key values above a share of the rows with one
aggregate over the key columns (combined map-side); there are at most
``1 / share`` of them, which bounds what is collected and broadcast.
``balanced_join`` then salts only those keys: their rows on the large side
get one of ``buckets`` salt values from a hash of the row, and their rows on
the small side (a few dimension versions) are copied once per salt, so the
hot key is joined by ``buckets`` tasks. Every other key joins as usual.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SHARE = 0.01
DEFAULT_BUCKETS = 16
# A key with fewer rows than this is cheap for one task, however large its share.
DEFAULT_MIN_ROWS = 100_000


def hot_keys(df: DataFrame, cols: Sequence[str], share: float = DEFAULT_SHARE,
             min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame | None:
    """Key values of ``df`` holding more than ``share`` of its rows (and more than ``min_rows``).

    Returns None when there are none. Each such key has more than ``share``
    of the rows, so there are fewer than ``1 / share`` of them: what is
    collected and later broadcast is bounded whatever the data size.
    """
    return hot_key_sets(df, {"keys": list(cols)}, share, min_rows)["keys"]


def hot_key_sets(df: DataFrame, sets: Mapping[str, Sequence[str]], share: float = DEFAULT_SHARE,
                 min_rows: int = DEFAULT_MIN_ROWS) -> dict[str, DataFrame | None]:
    """``hot_keys`` for several key column sets of ``df`` at once.

    Two jobs in all: a row count and one ``GROUPING SETS`` aggregate over
    every set (combined map-side). At most ``len(sets) / share`` rows reach
    the driver. Returns, per set name, its hot key values or None.
    """
    total = df.agg(F.count(F.lit(1)).alias("t")).collect()[0]["t"]
    out: dict[str, DataFrame | None] = {name: None for name in sets}
    if not total:
        return out
    threshold = max(1, min_rows, int(total * share))
    all_cols = list(dict.fromkeys(c for cols in sets.values() for c in cols))
    ids = {name: sum(1 << (len(all_cols) - 1 - i) for i, c in enumerate(all_cols) if c not in cols)
           for name, cols in sets.items()}
    rows = (df.groupingSets([list(cols) for cols in sets.values()], *all_cols)
            .agg(F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_set"))
            .where(F.col("_n") > threshold).drop("_n").collect())
    for name, cols in sets.items():
        hot = [tuple(r[c] for c in cols) for r in rows if r["_set"] == ids[name]]
        if hot:
            out[name] = df.sparkSession.createDataFrame(hot, df.select(*cols).schema)
    return out


def balanced_join(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
                  hot: DataFrame | None = None, buckets: int = DEFAULT_BUCKETS,
                  share: float = DEFAULT_SHARE, min_rows: int = DEFAULT_MIN_ROWS) -> DataFrame:
    """``big.join(small, on, how)`` with the hot keys of ``big`` spread over ``buckets`` tasks.

    ``how`` is "inner", "left" or "left_semi" (rows of ``big`` are never
    multiplied by the salting: each big row gets exactly one salt and meets
    every small row of its key once). ``hot`` may be given; otherwise it is
    found with ``hot_keys``.
    """
    on = list(on)
    if hot is None:
        hot = hot_keys(big, on, share, min_rows)
    if hot is None:
        return big.join(small, on, how)
    marked = F.broadcast(hot.withColumn("_hot", F.lit(True)))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(buckets))
    big_salted = (big.join(marked, on, "left")
                  .withColumn("_salt", F.when(F.col("_hot"), salt).otherwise(F.lit(0)))
                  .drop("_hot"))
    small_salted = (small.join(marked, on, "left")
                    .withColumn("_salt", F.explode(F.when(F.col("_hot"),
                                                          F.sequence(F.lit(0), F.lit(buckets - 1)))
                                                   .otherwise(F.array(F.lit(0)))))
                    .drop("_hot"))
    return big_salted.join(small_salted, on + ["_salt"], how).drop("_salt")
