"""Publishing reports and marts from a warehouse to a table store.

Reports and marts all start from the fact rolled up by one of five keys, so
publishing computes that rollup once (one scan of the fact, kept while the
tables are written) and then writes the tables concurrently: each is a small
job over the rollup and a dimension.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from kibble.operators.marts import MARTS
from kibble.operators.reports import REPORTS, SUBJECTS, subject_table
from kibble.plans.parallel import run_all
from kibble.sources.tables import TableStore, Warehouse, row_counts

log = logging.getLogger("kibble")


def _with_shared_rollups(wh, work):
    owned = isinstance(wh, Warehouse) and wh.rollups is None
    if owned:
        wh.share_rollups()
    try:
        return work()
    finally:
        if owned:
            wh.release_rollups()


def publish_reports(wh, store: TableStore, prefix: str = "report_", max_workers: int = 8) -> DataFrame:
    """Replaces one table per report (``report_<name>``); returns (table_name, row_count).

    A failed write raises; reports are deterministic, so a rerun rewrites the
    same tables.
    """
    def write(name, build):
        table = f"{prefix}{name}"
        rows = store.write(table, build(wh))
        log.info("report table %s: %d rows", table, rows)
        return rows

    tasks = {f"{prefix}{name}": (lambda n=name, b=build: write(n, b)) for name, build in REPORTS.items()}
    counts = _with_shared_rollups(wh, lambda: run_all(tasks, max_workers))
    return row_counts(counts.items(), store.spark)


def publish_mart(wh, name: str, store: TableStore, fill: dict | None = None) -> int:
    """Writes one mart in its declared columns and types, sorted by its declared key.

    NULLs are kept; ``fill`` maps columns to values for targets whose columns
    cannot hold NULL.
    """
    build, sort_key = MARTS[name]
    df = build(wh)
    if fill:
        df = df.fillna({c: v for c, v in fill.items() if c in df.columns})
    rows = store.write(name, df, sort_by=sort_key)
    log.info("mart %s: %d rows", name, rows)
    return rows


def publish_marts(wh, store: TableStore, max_workers: int = 8) -> DataFrame:
    """Replaces the thirteen marts; returns (table_name, row_count)."""
    tasks = {name: (lambda n=name: publish_mart(wh, n, store)) for name in MARTS}
    counts = _with_shared_rollups(wh, lambda: run_all(tasks, max_workers))
    return row_counts(counts.items(), store.spark)


def publish_all(wh, store: TableStore, max_workers: int = 8) -> DataFrame:
    """Reports and marts over one shared rollup."""
    def work():
        return publish_reports(wh, store, max_workers=max_workers).unionByName(
            publish_marts(wh, store, max_workers=max_workers))
    return _with_shared_rollups(wh, work)


def publish_subject_tables(wh, store: TableStore, prefix: str = "subject_",
                           max_workers: int = 8) -> DataFrame:
    """One table per subject (product, customer, time, store, supplier, quality).

    Each stacks its subject's reports with a ``report`` column naming the
    report of every row; columns a report lacks are NULL.
    """
    tasks = {f"{prefix}{s}": (lambda s=s: store.write(f"{prefix}{s}", subject_table(wh, s)))
             for s in SUBJECTS}
    counts = _with_shared_rollups(wh, lambda: run_all(tasks, max_workers))
    return row_counts(counts.items(), store.spark)
