"""Intermediate results written to the shared folder, so that lost executors lose no work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kibble.session import run_folder

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written once under the session's checkpoint folder and read back from there.

    Once they are written nothing needs the shuffle files behind them, so Spark deletes these at once
    and an operator of many steps holds the files of one step at a time.
    """
    spark = rows.sparkSession
    path = f"{run_folder(spark, label)}/rows"
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)
