"""Token counts of whole texts, kept in a cache so that no text is encoded twice.

The cache is a Parquet folder with one row per text digest and tokenizer version. A run digests all
texts, encodes one copy of each text that the cache lacks, appends those counts, and joins every
document to its count. A new model file has a new version, so its counts never mix with old ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm.text import byte_length

CACHE_COLUMNS = "digest binary, tokenizer string, n_tokens bigint"


@lru_cache(2)
def _model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def tokenizer_version(path: str) -> str:
    """Digest of the model file."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()[:16]


def read_cache(spark: SparkSession, folder: str) -> DataFrame | None:
    """The stored counts, or None if no run has written any yet."""
    try:
        return spark.read.schema(CACHE_COLUMNS).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _encode(texts: DataFrame, model: str, version: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):  # bounds the ids held at once
                part = batch.slice(at, 64)
                ids = _model(model).encode(part.column(1).to_pylist(), num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([version] * len(ids)), pa.array(map(len, ids), pa.int64())],
                    ["digest", "tokenizer", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(run, CACHE_COLUMNS)


def count_tokens(docs: DataFrame, model: str, cache: str, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` (long) of each row; NULL texts count as empty.

    ``model`` is a sentencepiece model file that every executor can read, ``cache`` a shared folder.
    No begin, end or other special token is added, and nothing is cut off.
    """
    version = tokenizer_version(model)
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256)).alias("digest")
    # Copies of a text meet in their own task first, so a frequent text is shuffled once a task.
    missing = docs.select(digest, content.alias("text")).groupBy("digest").agg(F.first("text").alias("text"))
    known = read_cache(docs.sparkSession, cache)
    if known is not None:
        missing = missing.join(known.where(F.col("tokenizer") == version), "digest", "left_anti")
    _encode(missing, model, version).write.mode("append").parquet(cache)
    # Two runs at once may both store a text: one count is taken.
    counts = read_cache(docs.sparkSession, cache).where(F.col("tokenizer") == version).groupBy("digest").agg(
        F.max("n_tokens").alias("n_tokens"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), byte_length(F.col(text)).alias("n_bytes"), digest)
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
