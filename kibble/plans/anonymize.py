"""Removing the personal data of customers who stopped buying, from every table that holds it."""

from __future__ import annotations

import datetime
import logging
import secrets

from pyspark.sql import DataFrame

from kibble.operators.identities import anonymized
from kibble.plans.publish import publish_all
from kibble.plans.refresh import LEDGER
from kibble.plans.warehouse import partitioned, write_load, write_warehouse
from kibble.schema import STAGING_COLUMNS
from kibble.sources.tables import TableStore, Warehouse, spread, written

log = logging.getLogger("kibble")


def anonymize_inactive(staging: DataFrame, store: TableStore, cutoff: datetime.date) -> DataFrame:
    """Replaces the staging table and all that is built from it; returns the new staging rows.

    ``staging`` may be the store's own table. Pseudonyms depend on a secret that is drawn for each run and
    kept nowhere, so nobody can find a customer by computing theirs. The anonymous rows are written aside
    before the old table goes; a run that stopped part-way is simply repeated.
    """
    rows = written(anonymized(staging.select(*STAGING_COLUMNS), cutoff, secrets.token_hex(32)), "anonymized")
    if partitioned(store) and store.exists(LEDGER):  # all files loaded so far are now part of load 0
        files = written(store.read(LEDGER).select("file_name", "received_at"), "ledger")
        write_load(store, LEDGER, files, 0, replace_all=True)
    n = write_load(store, "staging", rows, 0, replace_all=True)
    log.info("anonymized staging table: %d rows", n)
    write_warehouse(spread(rows), store)
    publish_all(Warehouse(store=store), store)
    return store.read("staging").select(*STAGING_COLUMNS)
