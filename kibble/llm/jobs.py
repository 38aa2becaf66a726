"""The operators of this package applied to the tables of a folder.

Each job is ``job(spark, tables_dir)`` and reads ``<tables_dir>/<name>.parquet``. Tokenizer files lie
in the folder that the environment variable TOKENIZER_DIR names. Tables that a job keeps, such as a
token cache or a shard map, go to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kibble.llm import (bpe, cotraining, licenses, line_dedup, mixing, near_duplicates, quality_rules, token_counts,
                        url_templates, vector_search, virtual_slots)
from kibble.session import run_folder

#: Documents with more tokens don't fit the training context.
CONTEXT_TOKENS = 4096
SHARDS = 16
QUERY_STEP = 100
URL_RULES = [
    url_templates.UrlRule(True, "org", "/"),
    url_templates.UrlRule(False, "example.org", "/es/"),
    url_templates.UrlRule(False, "example.org", "/en/1"),
    url_templates.UrlRule(True, "com", "/fr/"),
    url_templates.UrlRule(False, "com", "/de/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.quality_report(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    return vector_search.nearest_for_every(_table(spark, tables_dir, "embeddings"), QUERY_STEP)


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the weighted mixture takes of every document."""
    return mixing.words_taken(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds the training context."""
    counts = token_counts.count_tokens(
        _table(spark, tables_dir, "documents"), bpe.vocabulary_path("piece_bpe_32k.model"),
        f"{run_folder(spark, 'token-counts')}/cache")
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by the co-trained classifiers."""
    return cotraining.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place in it; shards have nearly equal bytes."""
    rows = virtual_slots.shard_documents(_table(spark, tables_dir, "documents"), SHARDS, run_folder(spark, "shards"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the host rules and path templates on every page's address."""
    return url_templates.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(_table(spark, tables_dir, "documents"), bpe.vocabulary_path("word_bpe_49k.json"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stand earlier in the corpus."""
    return line_dedup.drop_repeated_lines(_table(spark, tables_dir, "documents"))


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of every document's license statements, and how often and where the base phrases stand."""
    def labels(statements):
        return F.array_join(F.array_sort(F.array_distinct(statements["label"])), ",")

    found = licenses.scan_licenses(_table(spark, tables_dir, "documents"))
    base = F.filter("statements", lambda s: s["kind"] == "phrase")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(base["first_word"]).alias("first_word"),
        F.array_max(base["first_word"]).alias("last_word"), labels(base).alias("base_labels"),
        labels(F.col("statements")).alias("labels"),
        F.coalesce(F.array_max("statements.certainty"), F.lit(0.0)).alias("score"))
