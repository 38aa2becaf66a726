"""End-to-end refresh: delivered CSV files -> staging -> warehouse -> reports and marts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.plans.publish import publish_all
from kibble.plans.warehouse import partitioned, write_load, write_warehouse
from kibble.schema import STAGING_COLUMNS
from kibble.sources.feed import MalformedFeedFile, load_feed, parse_feed_files
from kibble.sources.tables import TableStore, Warehouse, row_counts, spread

log = logging.getLogger("kibble")


#: Delivered files by the load that holds them.
LEDGER = "_loaded_files"


def fail_if_malformed(files: DataFrame) -> None:
    """Raises for the first file with a malformed record, in a pass that only counts them."""
    bad = (parse_feed_files(files).where("malformed").groupBy("file_name").agg(F.min("record_no").alias("record_no"))
           .orderBy("file_name").limit(1).collect())
    if bad:
        raise MalformedFeedFile(
            f"feed file {bad[0]['file_name']}: record {bad[0]['record_no']} is malformed "
            "(needs 50 fields and an integer id_source); nothing was loaded")


def load_staging(files: DataFrame, store: TableStore, name: str = "staging",
                 parallelism: int | None = None) -> int:
    """Parses every delivered file and replaces the staging table; returns the rows loaded.

    Any malformed record fails the run before the old staging table is touched. The second pass
    parses again and writes; load ids are assigned before any repartition, so both passes agree.
    The rows are load 0 of the table, to which daily loads are added.
    """
    fail_if_malformed(files)
    rows = write_load(store, name, load_feed(files, parallelism), 0, replace_all=True)
    log.info("staging table %s: %d rows", name, rows)
    return rows


def full_refresh(files: DataFrame, store: TableStore, lookup: str = "exact",
                 parallelism: int | None = None) -> DataFrame:
    """Loads staging, rebuilds the warehouse, then publishes reports and marts.

    Each step reads the tables the previous one wrote, so lineage is cut at
    every table. A failure stops the run before anything downstream. Returns
    (table_name, row_count) for the 45 written tables.
    """
    counts = [("staging", load_staging(files, store, "staging", parallelism))]
    if partitioned(store):
        write_load(store, LEDGER, files.select("file_name", "received_at"), 0, replace_all=True)
    wh_counts = write_warehouse(spread(store.read("staging").select(*STAGING_COLUMNS)), store, lookup)
    published = publish_all(Warehouse(store=store), store)
    return row_counts(counts, store.spark).unionByName(wh_counts).unionByName(published)
