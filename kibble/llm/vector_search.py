"""Nearest neighbours by one-bit codes with error bounds.

Each vector is turned by the same random rotation and kept as one sign bit per dimension, with its
length and the cosine between the turned vector and its code. Those two numbers correct the inner
product with the code into an estimate of the true one, and tell how far off it may be. Only vectors
that could still be among the nearest, given that bound, are compared exactly.

Vectors that are NULL, empty, zero or hold NULL, NaN or infinite values take no part; vectors are
compared with those of their own dimension. Queries and vectors meet in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kibble.llm.scratch import stored

#: Standard deviations of the estimate's error that the bound allows for.
CONFIDENCE = 3.0
BLOCK_VECTORS, BLOCK_QUERIES, STEP = 8192, 2048, 1024


@lru_cache(4)
def rotation(dim: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(dim).standard_normal((dim, dim)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths, and cosines between each turned vector and its code."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (vectors / lengths[:, None]) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(axis=1) / math.sqrt(vectors.shape[1])


def index_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``vector``, ``dim``, ``code``, ``length`` and ``cosine`` of every usable vector."""
    value = F.col(vector).cast("array<double>")
    usable = table.select(F.col(vec_id).cast("long").alias("vec_id"), value.alias("vector")).where(
        F.exists("vector", lambda x: x != 0) & F.forall(
            "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).withColumn(
        "dim", F.size("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column(2).to_numpy()
            for dim in np.unique(dims):
                part = batch.filter(pa.array(dims == dim))
                codes, lengths, cosines = encode(part.column(1).flatten().to_numpy().reshape(-1, dim))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(lengths),
                     pa.array(cosines)], ["vec_id", "vector", "dim", "code", "length", "cosine"])

    return usable.mapInArrow(run, "vec_id bigint, vector array<double>, dim int, code binary, length double, "
                                  "cosine double")


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's ``k`` best rows; ties go to smaller ids."""
    order = np.lexsort((vec, score, query))
    sorted_query = query[order]
    first = np.searchsorted(sorted_query, sorted_query)
    return order[np.arange(len(order)) - first < k]


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest of one block of coded vectors."""
    found = pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"),
                          "score": pd.Series(dtype="float64")})
    if queries.empty or vectors.empty:
        return found
    q_ids, q = queries["vec_id"].to_numpy(), np.stack(queries["vector"].to_numpy())
    dim = q.shape[1]
    q_length = np.linalg.norm(q, axis=1)
    turned = (q / q_length[:, None]) @ rotation(dim)
    limit = np.full(len(q), np.inf)  # no vector farther than this can be among the nearest
    kept = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    for at in range(0, len(vectors), STEP):
        part = vectors.iloc[at:at + STEP]
        ids, x = part["vec_id"].to_numpy(), np.stack(part["vector"].to_numpy())
        codes = np.frombuffer(b"".join(part["code"]), np.uint8).reshape(len(part), -1)
        signs = np.unpackbits(codes, axis=1, count=dim) * 2.0 - 1
        length, cosine = part["length"].to_numpy(), part["cosine"].to_numpy()
        inner = turned @ signs.T / math.sqrt(dim) / cosine
        error = CONFIDENCE * np.sqrt(np.maximum(0, 1 - cosine**2)) / cosine / math.sqrt(max(1, dim - 1))
        own = q_ids[:, None] == ids
        scale = 2 * q_length[:, None] * length
        middle = q_length[:, None]**2 + length**2 - scale * inner
        farthest = np.where(own, np.inf, middle + scale * error)
        if len(ids) > k:
            limit = np.minimum(limit, np.partition(farthest, k - 1, axis=1)[:, k - 1])
        # Rounding must not shut out a vector that lies exactly at the limit.
        i, j = np.nonzero((middle - scale * error <= limit[:, None] + 1e-9 * scale) & ~own)
        exact = np.concatenate([np.sqrt(((q[i[s:s + 65536]] - x[j[s:s + 65536]])**2).sum(axis=1))
                                for s in range(0, len(i), 65536)] or [np.empty(0)])
        query, vec, score = (np.concatenate(pair) for pair in zip(kept, (i, ids[j], exact), strict=True))
        best = _best(query, vec, score, k)
        kept = query[best], vec[best], score[best]
        counts = np.bincount(kept[0], minlength=len(q))
        worst = np.zeros(len(q))
        np.maximum.at(worst, kept[0], kept[2])
        limit = np.where(counts >= k, np.minimum(limit, worst**2), limit)
    return pd.DataFrame({"query_id": q_ids[kept[0]], "vec_id": kept[1], "score": kept[2]})


def nearest(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the ``k`` nearest of each query.

    Both tables come from ``index_vectors``. ``score`` is the Euclidean distance of the original
    vectors in double precision. A query's own row is left out.
    """
    n_blocks = max(1, -(-index.count() // BLOCK_VECTORS))
    q_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))

    left = dealt(queries.select("vec_id", "vector", "dim"), "q_block", q_blocks, "v_block", n_blocks)
    right = dealt(index, "v_block", n_blocks, "q_block", q_blocks)
    block = ["dim", "q_block", "v_block"]
    found = left.groupBy(block).cogroup(right.groupBy(block)).applyInPandas(
        lambda q, v: search_block(q, v, k), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_for_every(table: DataFrame, step: int, k: int = 10) -> DataFrame:
    """The ``k`` nearest of each vector whose id is divisible by ``step``, among all others."""
    index = stored(index_vectors(table), "vector-index")
    return nearest(index, index.where(F.pmod("vec_id", F.lit(step)) == 0), k)
