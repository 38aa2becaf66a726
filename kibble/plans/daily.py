"""The run of every day after the first full refresh: load new files only, merge, publish.

Each run is one load with a number, the one after the last completed merge. Before anything else it
names its files in the ledger (``_loaded_files``), then writes its staging rows, then merges them into
the warehouse, each in the load's own partition. The entry that the merge leaves in the warehouse's log
completes the load: a file counts as loaded once the load that names it is complete. A run that
stopped anywhere before that is repeated under the same number and replaces what it had written.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.plans.incremental import merge_load, merges_done
from kibble.plans.publish import publish_all
from kibble.plans.refresh import LEDGER, fail_if_malformed
from kibble.plans.warehouse import LOAD_ID, write_load
from kibble.schema import WAREHOUSE_TABLES
from kibble.sources.feed import load_feed
from kibble.sources.tables import TableStore, Warehouse, table_row_counts

log = logging.getLogger("kibble")


def new_files(files: DataFrame, store: TableStore, received_after: datetime.datetime) -> DataFrame:
    """The files received after that time that no completed load holds."""
    completed, _ = merges_done(store)
    loaded = store.read(LEDGER).where(F.col(LOAD_ID) <= completed).select("file_name")
    return files.where(F.col("received_at") > F.lit(received_after)).join(loaded, "file_name", "left_anti")


def daily_refresh(files: DataFrame, store: TableStore, received_after: datetime.datetime) -> DataFrame:
    """Brings the tables of ``full_refresh`` up to date; returns (table_name, row_count) for all 45.

    Staging rows and dimension keys from earlier loads stay as they are. A malformed record in a new
    file stops the run before any table changes. Without new files only the reports are published.
    """
    new = new_files(files, store, received_after)
    if not new.isEmpty():
        fail_if_malformed(new)
        load_id = merges_done(store)[0] + 1
        write_load(store, LEDGER, new.select("file_name", "received_at"), load_id, replace_all=False)
        # The ledger now names this load's files; the table of files may grow while they are read.
        names = store.read(LEDGER).where(F.col(LOAD_ID) == load_id).select("file_name")
        staging = store.read("staging")
        last = staging.where(F.col(LOAD_ID) != load_id).agg(F.max("staging_id")).first()[0]
        rows = load_feed(files.join(names, "file_name", "left_semi"), first_id=0 if last is None else last + 1)
        n = write_load(store, "staging", rows, load_id, replace_all=False)
        log.info("staging load %d: %d rows", load_id, n)
        merge_load(store.read("staging").where(F.col(LOAD_ID) == load_id).drop(LOAD_ID), store, load_id)
    published = publish_all(Warehouse(store=store), store)
    kept = table_row_counts({name: store.read(name) for name in ["staging", *WAREHOUSE_TABLES]})
    return kept.unionByName(published)
