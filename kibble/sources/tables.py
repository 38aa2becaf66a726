"""Table access: a store of named tables (Parquet folder or JDBC database) and the warehouse.

A ``TableStore`` reads and replaces whole tables by name. Parquet is the
default; any other installed Spark format, JDBC included, works by passing
``fmt`` and ``options`` (credentials come from the caller). Writes raise on
failure, and return the number of rows written, counted with ``observe`` during
the write instead of rerunning the plan.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kibble.session import run_folder

log = logging.getLogger("kibble")


class TableStore:
    """Named tables under one root: ``<root>/<prefix><name><suffix>`` for files, ``<prefix><name>`` for JDBC."""

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet",
                 options: Mapping[str, str] | None = None, prefix: str = "", suffix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/") if root else root
        self.fmt = fmt
        self.options = dict(options or {})
        self.prefix = prefix
        self.suffix = suffix

    def location(self, name: str) -> str:
        full = f"{self.prefix}{name}"
        if self.fmt == "jdbc":
            return full
        if self.root is None:
            raise ValueError("a file-based store needs a root folder")
        return f"{self.root}/{full}{self.suffix}"

    def read(self, name: str) -> DataFrame:
        """The whole table. For JDBC, ``partitionColumn``, ``lowerBound``, ``upperBound`` and
        ``numPartitions`` in the store's options split the read over many tasks."""
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if self.fmt == "jdbc":
            return reader.option("dbtable", self.location(name)).load()
        return reader.load(self.location(name))

    def write(self, name: str, df: DataFrame, sort_by: Sequence[str] | None = None,
              partition_by: Sequence[str] | None = None, mode: str = "overwrite",
              options: Mapping[str, str] | None = None, folder: str = "") -> int:
        """Replaces (or appends to) table ``name`` and returns the rows written.

        ``folder`` names a partition's folder within the table; only that partition is then replaced.

        ``sort_by`` range-partitions and sorts the output, so file statistics
        (Parquet min/max) serve as a sparse index on those columns.
        """
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        out = df.orderBy(*sort_by) if sort_by else df
        out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = out.write.format(self.fmt).mode(mode).options(**self.options).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if self.fmt == "jdbc":
            writer.option("dbtable", self.location(name)).save()
        else:
            writer.save(f"{self.location(name)}/{folder}".rstrip("/"))
        rows = int(obs.get.get("rows", 0))
        log.info("wrote %s: %d rows", self.location(name), rows)
        return rows

    def exists(self, name: str) -> bool:
        try:
            self.read(name).schema
            return True
        except Exception:
            return False


def written(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written once to a fresh table in the session's shared folder and read back.

    For results that several later steps read: none of them computes the rows again, and a lost
    executor costs only the tasks it ran.
    """
    path = f"{run_folder(rows.sparkSession, label)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Round-robins ``df`` over the cluster when it has fewer partitions than cores.

    A small input held in one or two files (or row groups) is read by one or
    two tasks; the CPU-heavy typing and hashing that follows would then leave
    the other cores idle. Large inputs already split into many partitions and
    are returned unchanged, so no shuffle is added at scale.
    """
    parallelism, partitions = input_parallelism(df)
    if partitions is not None and partitions < parallelism:
        return df.repartition(parallelism)
    return df


def input_parallelism(df: DataFrame) -> tuple[int, int | None]:
    """(cluster parallelism, partitions of ``df``); partitions is None where unknown."""
    try:
        return df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect)
        return 0, None


class Warehouse(dict):
    """Warehouse tables by their unprefixed names (``fact_sales``, ``dim_product``, ...).

    Missing tables are read lazily from ``store`` on first access, so a job
    only opens the tables it uses.
    """

    def __init__(self, tables: Mapping[str, DataFrame] | None = None, store: TableStore | None = None):
        super().__init__(tables or {})
        self.store = store
        self.rollups: DataFrame | None = None

    def share_rollups(self) -> None:
        """Computes the per-key sales partials once and keeps them for every report and mart.

        The rollup has one row per distinct fact key (not per sale), so it is
        small next to the fact; it is persisted memory-and-disk and released
        by ``release_rollups``.
        """
        from kibble.operators.rollups import all_keys

        self.rollups = all_keys(self["fact_sales"]).persist(StorageLevel.MEMORY_AND_DISK)

    def release_rollups(self) -> None:
        if self.rollups is not None:
            self.rollups.unpersist()
            self.rollups = None

    def __missing__(self, name: str) -> DataFrame:
        if self.store is None:
            raise KeyError(name)
        df = self.store.read(name)
        self[name] = df
        return df

    @classmethod
    def open(cls, spark: SparkSession, root: str, prefix: str = "", suffix: str = "",
             fmt: str = "parquet", options: Mapping[str, str] | None = None) -> Warehouse:
        return cls(store=TableStore(spark, root, fmt=fmt, options=options, prefix=prefix,
                                    suffix=suffix))


def row_counts(counts: Iterable[tuple[str, int]], spark: SparkSession) -> DataFrame:
    """A (table_name, row_count) DataFrame from counted writes."""
    return spark.createDataFrame(list(counts), "table_name string, row_count bigint")


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Audit: one (table_name, row_count) row per table, repeated rows counted.

    Each count is an aggregate over its own table (Parquet answers it from
    footers); the single-row results are stacked without a driver round trip.
    """
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
