"""Loads added to tables over time: empty starts, rebuilds, daily runs, restarts and keys that clash."""

import datetime

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from kibble import jobs
from kibble.functions import keys
from kibble.operators import reports
from kibble.plans import daily
from kibble.plans.daily import daily_refresh
from kibble.plans.incremental import merge_staging
from kibble.plans.refresh import full_refresh
from kibble.plans.warehouse import write_warehouse
from kibble.schema import DIMENSION_KEYS, FEED_COLUMNS, WAREHOUSE_TABLES
from kibble.sources.tables import TableStore, Warehouse


def stored(store, name):
    return store.read(name).drop("load_id", "row_check")


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def staging(spark):
    return jobs.read_table(spark, str(data_root() / "sf0.001"), "pet_sale_staging").repartition(2).cache()


def test_merge_into_an_empty_warehouse_and_rebuild_in_dynamic_mode(spark, scratch_dir, staging):
    store, full = TableStore(spark, f"{scratch_dir}/a"), TableStore(spark, f"{scratch_dir}/b")
    write_warehouse(staging, full)
    write_warehouse(staging.where("false"), store)
    merge_staging(staging, store, -1)
    assert all(same(stored(store, n), stored(full, n)) for n in WAREHOUSE_TABLES)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_warehouse(staging, store)
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert all(same(stored(store, n), stored(full, n)) for n in WAREHOUSE_TABLES)


def test_clashing_keys_are_told_apart_everywhere(spark, scratch_dir, staging, monkeypatch):
    monkeypatch.setattr(keys, "KEY_DIGITS", 4)  # keys below 65,536, so that some rows share one
    store = TableStore(spark, scratch_dir)
    middle = staging.approxQuantile("staging_id", [0.5], 0)[0]
    write_warehouse(staging.where(F.col("staging_id") <= middle), store)
    before = {n: stored(store, n).collect() for n in DIMENSION_KEYS}
    merge_staging(staging, store, int(middle))
    assert not spark.read.parquet(store.location("_moved_keys")).isEmpty()
    for name, key in DIMENSION_KEYS.items():
        rows = stored(store, name)
        assert rows.select(key).distinct().count() == rows.count() == rows.drop(key).distinct().count()
        assert set(before[name]) <= set(rows.collect())
    monkeypatch.undo()
    plain = TableStore(spark, f"{scratch_dir}/plain")
    write_warehouse(staging, plain)
    for report in (reports.revenue_by_category, reports.avg_check_per_customer, reports.sales_by_store_city_country):
        assert report(Warehouse(store=store)).collect() == report(Warehouse(store=plain)).collect()


def record(i, **fields):
    return ",".join([str(i)] + [fields.get(c, c) for c in FEED_COLUMNS[1:]])


def feed(spark, days):
    """Made-up files: one per day of January, each with as many sales as its number."""
    header = ",".join(FEED_COLUMNS)
    rows = []
    for day in days:
        sales = [record(i, customer_email=f"c{i}@x", customer_first_name=f"v{day}", customer_pet_name=f"p{day}",
                        sale_date_text=f"1/{day}/2024", sale_total_price_text="5") for i in range(day)]
        rows.append((f"{day}.csv", datetime.datetime(2024, 1, day), "\n".join([header, *sales]) + "\n"))
    return spark.createDataFrame(rows, "file_name string, received_at timestamp, content string")


def test_daily_runs_equal_a_full_refresh_even_after_a_stop(spark, scratch_dir, monkeypatch):
    store, full = TableStore(spark, f"{scratch_dir}/a"), TableStore(spark, f"{scratch_dir}/b")
    cutoff = datetime.datetime(2024, 1, 2)
    full_refresh(feed(spark, [1, 2]), store)
    first = store.read("staging").collect()

    def stop(*args):
        raise RuntimeError("stopped before the merge")  # a simulated crash

    monkeypatch.setattr(daily, "merge_load", stop)
    with pytest.raises(RuntimeError):
        daily_refresh(feed(spark, [1, 2, 3]), store, cutoff)
    monkeypatch.undo()
    daily_refresh(feed(spark, [1, 2, 3, 4]), store, cutoff)
    counts = daily_refresh(feed(spark, [1, 2, 3, 4, 5]), store, cutoff)
    assert sorted(counts.collect()) == sorted(daily_refresh(feed(spark, [1, 2, 3, 4, 5]), store, cutoff).collect())
    assert sorted(counts.collect()) == sorted(full_refresh(feed(spark, [1, 2, 3, 4, 5]), full).collect())
    assert counts.count() == 45 and set(first) <= set(store.read("staging").collect())
    assert store.read("staging").select("staging_id").distinct().count() == 15
    assert all(same(stored(store, n), stored(full, n)) for n in WAREHOUSE_TABLES)

    broken = feed(spark, [6]).withColumn("content", F.concat("content", F.lit("1,2\n")))
    with pytest.raises(Exception, match="malformed"):
        daily_refresh(broken, store, cutoff)
    assert store.read("staging").count() == 15
