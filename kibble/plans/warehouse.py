"""Full refresh of the snowflake warehouse: typed staging -> eleven dimensions and the fact."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.functions.keys import moved_keys, other_key, row_check
from kibble.operators import dimensions as D
from kibble.operators import fact as FT
from kibble.operators.staging import type_staging
from kibble.plans.parallel import run_all
from kibble.schema import DIMENSION_KEYS, WAREHOUSE_TABLES
from kibble.sources.tables import TableStore, row_counts

log = logging.getLogger("kibble")


class DuplicateKeyError(RuntimeError):
    """Two dimension rows have the same surrogate key."""


def build_warehouse(staging: DataFrame, lookup: str = "exact") -> dict[str, DataFrame]:
    """The twelve warehouse tables as lazy DataFrames over one typed staging input.

    Dimensions use every staging row, rejected sales included. With the
    ``exact`` policy the fact needs no dimension at all; with ``natural`` it
    joins the dimensions built here (``write_warehouse`` substitutes the
    written tables, which cuts the lineage).
    """
    typed = type_staging(staging)
    tables = {name: build(typed) for name, build in D.BUILDERS.items() if name != "dim_customer_pet"}
    tables["dim_customer_pet"] = D.dim_customer_pet(typed, tables["dim_customer"])
    tables["fact_sales"] = FT.fact_sales(typed, tables, lookup)
    return {name: tables[name] for name in WAREHOUSE_TABLES}


LOAD_ID = "load_id"
ROW_CHECK = "row_check"
MERGE_LOG = "_merge_log"
MERGE_LOG_COLUMNS = "load_id bigint, low bigint, high bigint"
MOVED_KEYS = "_moved_keys"
MOVED_KEYS_COLUMNS = "key bigint, row_check bigint, attempt int, moved_to bigint"


class KeyMoves:
    """The keys that gave way to equal ones, as stored beside the warehouse they belong to."""

    def __init__(self, store: TableStore):
        self.store = store
        self.moves: dict[tuple[int, int], tuple[int, int]] = {}

    def clear(self) -> None:
        self._write([], "overwrite")

    def load(self) -> KeyMoves:
        for r in self.store.spark.read.schema(MOVED_KEYS_COLUMNS).parquet(self.store.location(MOVED_KEYS)).collect():
            known = self.moves.get((r["key"], r["row_check"]), (0, 0))
            self.moves[r["key"], r["row_check"]] = max(known, (r["attempt"], r["moved_to"]))
        return self

    def current(self) -> dict[tuple[int, int], int]:
        return {row: new for row, (_, new) in self.moves.items()}

    def move_clashing(self) -> bool:
        """Gives all but one of the different rows with one key another key; False when there were none.

        The row that an earlier load wrote keeps its key. Two equal rows are an error, not a clash.
        One job reads the keys of every dimension. Clashes are rare at any size: at a billion rows one
        is expected about every second build, so the few there are reach the driver.
        """
        rows = [self.store.read(name).select(F.lit(name).alias("table"), F.col(key).alias("key"), ROW_CHECK, LOAD_ID)
                for name, key in DIMENSION_KEYS.items()]
        keys = reduce(DataFrame.unionByName, rows)
        clashes = keys.groupBy("table", "key").agg(
            F.count("*").alias("n"), F.min(F.struct(LOAD_ID, ROW_CHECK)).alias("stays"),
            F.collect_set(ROW_CHECK).alias("checks")).where("n > 1").collect()
        origin = {(new, check): key for (key, check), (_, new) in self.moves.items()}
        moved = []
        for r in clashes:
            if len(r["checks"]) < r["n"]:
                raise DuplicateKeyError(f"{r['table']}: the row with key {r['key']} was written more than once")
            for check in set(r["checks"]) - {r["stays"][ROW_CHECK]}:
                key = origin.get((r["key"], check), r["key"])
                attempt = self.moves.get((key, check), (0, 0))[0] + 1
                self.moves[key, check] = attempt, other_key(key, check, attempt)
                moved.append((key, check, *self.moves[key, check]))
        if moved:
            log.info("%d dimension rows got another key", len(moved))
            self._write(moved, "append")
        return bool(moved)

    def _write(self, rows: list[tuple], mode: str) -> None:
        self.store.spark.createDataFrame(rows, MOVED_KEYS_COLUMNS).write.mode(mode).parquet(
            self.store.location(MOVED_KEYS))


def partitioned(store: TableStore) -> bool:
    """File stores keep each load in its own ``load_id`` partition (JDBC tables cannot)."""
    return store.fmt != "jdbc"


def write_load(store: TableStore, name: str, df: DataFrame, load_id: int, replace_all: bool) -> int:
    """Writes one load of a warehouse table.

    ``replace_all`` replaces the whole table (a full build); otherwise only the
    ``load_id`` partition is replaced, so rerunning a load rewrites it instead
    of adding it twice. A load without rows leaves a file too, which tells the table's columns.
    Keyed dimensions also hold each row's check number.
    """
    if not partitioned(store):
        return store.write(name, df, mode="overwrite" if replace_all else "append")
    if name in DIMENSION_KEYS:
        df = df.withColumn(ROW_CHECK, row_check(*[c for c in df.columns if c != DIMENSION_KEYS[name]]))
    folder = f"{LOAD_ID}={load_id}"
    if not replace_all:
        return store.write(name, df, folder=folder)
    rows = store.write(name, df.withColumn(LOAD_ID, F.lit(load_id).cast("bigint")), partition_by=[LOAD_ID],
                       options={"partitionOverwriteMode": "static"})
    return rows or store.write(name, df.limit(0), folder=folder)


def write_warehouse(staging: DataFrame, store: TableStore, lookup: str = "exact",
                    max_workers: int = 8) -> DataFrame:
    """Builds and replaces the twelve tables in ``store``; returns (table_name, row_count).

    The ten keyed dimensions are written first, side by side (their keys are
    hashes of their own rows, so none waits for another), then their keys are checked in one job.
    If different rows share one, the dimensions are written again with other keys for all but one
    of them. The pet table and the fact, which refer to them, come after. A failed write raises and
    stops the run. Keys are deterministic, so a rerun (also after a stop part-way) rewrites identical
    tables. File stores hold the build as partition ``load_id=0``; merges add
    partitions from 1 on. The log of merges into the previous build is emptied
    first, since the new build holds none of them.
    """
    moves = KeyMoves(store)
    if partitioned(store):
        store.spark.createDataFrame([], MERGE_LOG_COLUMNS).write.mode("overwrite").parquet(store.location(MERGE_LOG))
        moves.clear()

    def write(name, df):
        rows = write_load(store, name, df, 0, replace_all=True)
        log.info("warehouse table %s: %d rows", name, rows)
        return rows

    while True:
        with moved_keys(moves.current()):
            tables = build_warehouse(staging, lookup)
            keyed = {n: (lambda n=n: write(n, tables[n])) for n in WAREHOUSE_TABLES if n in DIMENSION_KEYS}
            counts = run_all(keyed, max_workers)
            if not partitioned(store):
                check_unique_keys({n: (store.read(n), DIMENSION_KEYS[n]) for n in keyed})
            elif moves.move_clashing():
                continue
            fact = tables["fact_sales"]
            if lookup == "natural":
                lookups = ("dim_customer", "dim_seller", "dim_product", "dim_store", "dim_supplier")
                fact = FT.fact_sales(type_staging(staging), {n: store.read(n) for n in lookups}, lookup)
            pets = D.dim_customer_pet(type_staging(staging), store.read("dim_customer"))
            counts.update(run_all({"dim_customer_pet": lambda: write("dim_customer_pet", pets),
                                   "fact_sales": lambda: write("fact_sales", fact)}, max_workers))
            return row_counts([(n, counts[n]) for n in WAREHOUSE_TABLES], store.spark)


def check_unique_keys(tables: dict[str, tuple[DataFrame, str]]) -> None:
    """One job over the key columns of several tables; fails on any repeated key.

    Database tables have no room for check numbers, so there a clash can't be resolved.
    """
    keys = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("table"), F.col(key).alias("key"))
                                          for name, (df, key) in tables.items()])
    dup = keys.groupBy("table", "key").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{dup[0]['table']}: key {dup[0]['key']} is not unique")
