"""Merging newly loaded staging rows into an existing warehouse without rebuilding it.

Rows above a staging_id cut-off are new, and only they are read. The merge adds to each dimension
the rows those sales describe that it lacks (keys are hashes of all attribute columns, so "matched
on all attributes, NULLs equal" is a match of key and check number), attaches pet descriptions to
every customer version of a touched email, and appends the new sales to the fact. Existing rows and
keys never change, and the result equals a full rebuild over all staging rows.

Every table keeps each load in its own ``load_id`` partition: 0 is the full
build, and the n-th merge after it is n. A merge replaces its partition, and records
``(load_id, low, high)`` in ``_merge_log`` only after all twelve tables are written. A rerun of an
interrupted merge has the same number, so it rewrites the same partitions; a
full build empties the log; a repeated merge finds the high-water mark in
the log and has nothing left to add. Only the ``exact`` lookup merges
incrementally: under ``natural`` a new customer version changes the fan-out
of old sales, which needs a rebuild.
"""

from __future__ import annotations

import logging
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.functions.keys import moved_keys, row_check
from kibble.operators import dimensions as D
from kibble.operators import fact as FT
from kibble.operators.staging import type_staging
from kibble.plans.parallel import run_all
from kibble.plans.warehouse import (LOAD_ID, MERGE_LOG, MERGE_LOG_COLUMNS, ROW_CHECK, KeyMoves, partitioned,
                                    write_load)
from kibble.schema import DIMENSION_KEYS, WAREHOUSE_TABLES
from kibble.sources.tables import TableStore, table_row_counts

log = logging.getLogger("kibble")

_PET_COLUMNS = ["customer_key", "customer_pet_type", "customer_pet_name", "customer_pet_breed"]


def merges_done(store: TableStore) -> tuple[int, int | None]:
    """Merges completed since the last full build, and the highest staging_id they reached.

    Only a missing log means that there were none; any other error stops the merge.
    """
    try:
        log_rows = store.spark.read.schema(MERGE_LOG_COLUMNS).parquet(store.location(MERGE_LOG))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return 0, None
        raise
    row = log_rows.agg(F.count("*").alias("merges"), F.max("high").alias("high")).first()
    return row["merges"], row["high"]


def _others(store: TableStore, name: str, load_id: int) -> DataFrame:
    """The table without the partition this merge (re)writes."""
    return store.read(name).where(F.col(LOAD_ID) != F.lit(load_id))


def merge_staging(staging: DataFrame, store: TableStore, cutoff: int) -> DataFrame:
    """Merges staging rows with ``staging_id > cutoff``; returns (table_name, row_count) totals."""
    if not partitioned(store):
        raise ValueError("incremental merges need a file store (Parquet or another file format)")
    merges, done = merges_done(store)
    low = max(cutoff, done) if done is not None else cutoff
    new = staging.where(F.col("staging_id") > F.lit(low))
    if not new.isEmpty():
        merge_load(new, store, merges + 1)
    return table_row_counts({t: store.read(t) for t in WAREHOUSE_TABLES})


def merge_load(new_rows: DataFrame, store: TableStore, load_id: int, max_workers: int = 8) -> None:
    """Merges ``new_rows`` as load ``load_id``, the number after the last completed merge."""
    typed = type_staging(new_rows)
    moves = KeyMoves(store).load()

    def add_missing(name: str) -> int:
        key = DIMENSION_KEYS[name]
        rows = D.BUILDERS[name](typed)
        checked = rows.withColumn(ROW_CHECK, row_check(*[c for c in rows.columns if c != key]))
        missing = checked.join(_others(store, name, load_id).select(key, ROW_CHECK), [key, ROW_CHECK], "left_anti")
        added = write_load(store, name, missing.select(*rows.columns), load_id, replace_all=False)
        log.info("merge %s: %d new rows", name, added)
        return added

    while True:
        with moved_keys(moves.current()):
            run_all({n: (lambda n=n: add_missing(n)) for n in DIMENSION_KEYS}, max_workers)
            if moves.move_clashing():
                continue
            run_all({"dim_customer_pet": lambda: _merge_pets(typed, store, load_id),
                     "fact_sales": lambda: write_load(store, "fact_sales", FT.fact_sales_exact(typed), load_id,
                                                      replace_all=False)}, max_workers)
            break
    ids = new_rows.agg(F.min("staging_id"), F.max("staging_id")).first()
    store.spark.createDataFrame([(load_id, *ids)], MERGE_LOG_COLUMNS) \
        .write.mode("append").parquet(store.location(MERGE_LOG))
    log.info("merged staging rows %s to %s as load %d", *ids, load_id)


def _merge_pets(typed: DataFrame, store: TableStore, load_id: int) -> int:
    """Adds the pets that customers lack after the new sales.

    Every version of an email has all of its pets, so the warehouse itself tells the earlier ones:
    new pets go to all versions, earlier pets to the new versions. No earlier staging row is read.
    """
    customers = store.read("dim_customer").select("customer_email", "customer_key", LOAD_ID)
    earlier = _others(store, "dim_customer_pet", load_id).select(*_PET_COLUMNS)
    new_pets = D.customer_pets(typed)
    new_versions = customers.where(F.col(LOAD_ID) == F.lit(load_id))
    known = (earlier.join(customers.join(new_versions.select("customer_email").distinct(), "customer_email", "left_semi"),
                          "customer_key").select(*new_pets.columns).distinct())
    pets = D.attach_pets(new_pets, customers).unionByName(D.attach_pets(known, new_versions)).distinct()
    same = reduce(and_, [pets[c].eqNullSafe(earlier[c]) for c in _PET_COLUMNS])
    return write_load(store, "dim_customer_pet", pets.join(earlier, same, "left_anti"), load_id, replace_all=False)
