"""From raw documents to token ids for training, in five stages.

Each stage is ``stage(spark, docs, tables_dir)`` and returns a DataFrame that is written before the
next stage reads it. All but the last return documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm import bpe, line_dedup, mixing, near_duplicates, quality_rules
from kibble.llm.scratch import stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that stand earlier in the corpus, and documents of which nothing is left.

    ``n_chars`` is brought up to date.
    """
    rows = line_dedup.drop_repeated_lines(docs).where("n_dropped = 0 or trim(text) != ''")
    length = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return rows.withColumn("n_chars", length).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's share of the words; a document may come twice."""
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document of the mixture."""
    return bpe.encode_documents(docs, bpe.vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
