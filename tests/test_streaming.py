"""Streaming jobs: feed files ingested exactly once across restarts; monthly revenue with late rows."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from kibble import jobs
from kibble.operators import reports
from kibble.schema import FEED_COLUMNS
from kibble.streaming.monthly_revenue import MonthlyRevenueStream

HEADER = ",".join(FEED_COLUMNS)


def _record(i):
    return ",".join([str(i)] + FEED_COLUMNS[1:])


def _land(folder, name, content, day):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as out:
        out.write(content)
    stamp = datetime.datetime(2026, 1, day).timestamp()
    os.utime(path, (stamp, stamp))


def test_monthly_revenue_stream_matches_batch_report_with_late_rows(spark, scratch_dir):
    wh = jobs.snapshot(spark, str(data_root() / "sf0.01"))
    landing = f"{scratch_dir}/landing"
    stream = MonthlyRevenueStream(spark, landing, wh["dim_date"], f"{scratch_dir}/out",
                                  f"{scratch_dir}/ck", files_per_batch=1)
    fact = wh["fact_sales"]
    late = fact.where(F.col("date_key") % 7 == 0)      # arrive last, after later months
    on_time = fact.where(F.col("date_key") % 7 != 0)
    on_time.write.mode("append").parquet(landing)
    stream.start().awaitTermination()
    late.write.mode("append").parquet(landing)
    stream.start().awaitTermination()               # restart from the checkpoint
    got = sorted(tuple(r) for r in stream.result().collect())
    expected = sorted(tuple(r) for r in reports.monthly_sales_trend(wh).collect())
    assert got == expected
