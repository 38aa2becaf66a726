"""Warehouse build, publishing, full refresh and incremental merge on written tables."""

from pyspark.sql import functions as F

from conftest import data_root
from kibble import jobs
from kibble.operators import dimensions, fact
from kibble.operators.staging import type_staging
from kibble.plans.incremental import merge_staging
from kibble.plans.warehouse import write_warehouse
from kibble.schema import DIMENSION_KEYS, WAREHOUSE_TABLES
from kibble.sources.tables import TableStore, Warehouse

SMALL = str(data_root() / "sf0.001")


def _table(store, name):
    return store.read(name).drop("load_id", "row_check")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_warehouse_build_writes_the_built_tables(spark, scratch_dir):
    counts = dict((r.table_name, r.row_count)
                  for r in jobs.warehouse_build(spark, SMALL, scratch_dir).collect())
    assert list(counts) == WAREHOUSE_TABLES
    store = TableStore(spark, scratch_dir)
    typed = type_staging(jobs.read_table(spark, SMALL, "pet_sale_staging"))
    for name, build in dimensions.BUILDERS.items():
        assert counts[name] == store.read(name).count()
        assert _same(_table(store, name), build(typed)), name
    assert _same(_table(store, "fact_sales"), fact.fact_sales_exact(typed))
    for name, key in DIMENSION_KEYS.items():
        assert store.read(name).select(key).distinct().count() == counts[name]


def test_exact_fact_conserves_admitted_rows_and_revenue(spark):
    typed = type_staging(jobs.read_table(spark, str(data_root() / "sf0.01"), "pet_sale_staging"))
    admitted = fact.admitted_sales(typed).agg(F.count(F.lit(1)), F.sum("sale_total_price")).first()
    got = fact.fact_sales_exact(typed).agg(F.count(F.lit(1)), F.sum("sale_total_price")).first()
    assert tuple(got) == tuple(admitted)
    rejected = fact.fact_rejected_sales(typed).count()
    assert rejected + admitted[0] == typed.count()


def test_full_refresh_publishes_45_tables(spark, scratch_dir):
    out = {r.table_name: r.row_count for r in jobs.full_refresh_run(spark, SMALL, scratch_dir).collect()}
    assert len(out) == 45
    assert out["staging"] == jobs.feed_csv_load(spark, SMALL).count()
    wh = Warehouse(store=TableStore(spark, scratch_dir))
    assert out["fact_sales"] == wh["fact_sales"].count()
    assert out["report_top_10_revenue_products"] <= 10


def test_report_build_and_mart_publish(spark, scratch_dir):
    reports = {r.table_name: r.row_count for r in jobs.report_build(spark, SMALL, scratch_dir).collect()}
    assert len(reports) == 19 and all(n.startswith("report_") for n in reports)
    marts = {r.table_name: r.row_count for r in jobs.mart_publish(spark, SMALL, scratch_dir).collect()}
    assert len(marts) == 13
    store = TableStore(spark, scratch_dir)
    monthly = store.read("monthly_sales_trends")
    assert monthly.columns == ["sale_year", "sale_month", "total_revenue", "total_orders",
                               "average_order_value"]
    keys = [(r.sale_year, r.sale_month) for r in monthly.collect()]
    assert keys == sorted(keys)


def test_merge_equals_full_rebuild_and_repeats_add_nothing(spark, scratch_dir):
    staging = jobs.read_table(spark, str(data_root() / "odd"), "pet_sale_staging")
    cutoff = int(staging.approxQuantile("staging_id", [0.6], 0.0)[0])
    merged = TableStore(spark, f"{scratch_dir}/merged")
    write_warehouse(staging.where(F.col("staging_id") <= cutoff), merged)
    first = {r.table_name: r.row_count for r in merge_staging(staging, merged, cutoff).collect()}
    again = {r.table_name: r.row_count for r in merge_staging(staging, merged, cutoff).collect()}
    assert first == again
    full = TableStore(spark, f"{scratch_dir}/full")
    write_warehouse(staging, full)
    for name in WAREHOUSE_TABLES:
        assert _same(_table(merged, name), _table(full, name)), name


def test_subject_tables_stack_their_reports(spark, scratch_dir):
    out = {r.table_name: r.row_count
           for r in jobs.subject_report_tables(spark, SMALL, scratch_dir).collect()}
    assert sorted(out) == ["subject_customer", "subject_product", "subject_quality", "subject_store",
                           "subject_supplier", "subject_time"]
    time_table = TableStore(spark, scratch_dir).read("subject_time")
    per_report = {r.report: r["count"] for r in time_table.groupBy("report").count().collect()}
    wh = jobs.snapshot(spark, SMALL)
    from kibble.operators import reports
    assert per_report == {n: reports.REPORTS[n](wh).count() for n in reports.SUBJECTS["time"]}


def test_natural_build_joins_the_written_dimensions(spark, scratch_dir):
    counts = {r.table_name: r.row_count
              for r in jobs.warehouse_build(spark, SMALL, scratch_dir, lookup="natural").collect()}
    typed = type_staging(jobs.read_table(spark, SMALL, "pet_sale_staging"))
    expected = fact.fact_sales(typed, lookup="natural")
    written = _table(TableStore(spark, scratch_dir), "fact_sales")
    assert counts["fact_sales"] == expected.count()
    assert _same(written, expected)


def test_merge_interrupted_part_way_then_rerun_equals_full_rebuild(spark, scratch_dir, monkeypatch):
    import kibble.plans.incremental as incremental

    staging = jobs.read_table(spark, str(data_root() / "sf0.01"), "pet_sale_staging")
    cutoff = int(staging.approxQuantile("staging_id", [0.5], 0.0)[0])
    merged = TableStore(spark, f"{scratch_dir}/merged")
    write_warehouse(staging.where(F.col("staging_id") <= cutoff), merged)

    real_write = incremental.write_load

    def failing_write(store, name, df, load_id, replace_all):
        if name == "fact_sales":
            raise RuntimeError("stopped before the fact was written")  # a simulated crash
        return real_write(store, name, df, load_id, replace_all)

    monkeypatch.setattr(incremental, "write_load", failing_write)
    try:
        merge_staging(staging, merged, cutoff)
    except RuntimeError:
        pass
    monkeypatch.setattr(incremental, "write_load", real_write)
    merge_staging(staging, merged, cutoff)

    full = TableStore(spark, f"{scratch_dir}/full")
    write_warehouse(staging, full)
    for name in WAREHOUSE_TABLES:
        assert _same(_table(merged, name), _table(full, name)), name


def test_merge_above_row_zero_after_a_rebuild_in_the_same_store(spark, scratch_dir):
    """The base build stays when rows start at 0, and merges into an earlier build don't count."""
    staging = jobs.read_table(spark, str(data_root() / "sf0.001"), "pet_sale_staging")
    first = staging.agg(F.min("staging_id")).first()[0]
    staging = staging.withColumn("staging_id", F.col("staging_id") - first)
    store = TableStore(spark, scratch_dir)
    for _ in range(2):
        write_warehouse(staging.where("staging_id <= 0"), store)
        merge_staging(staging, store, 0)
    assert _same(_table(store, "fact_sales"), fact.fact_sales_exact(type_staging(staging)))


def test_mart_job_replaces_its_table_and_returns_it(spark, scratch_dir):
    for _ in range(2):
        returned = jobs.mart_yearly_sales_trends(spark, SMALL, scratch_dir)
    stored = TableStore(spark, scratch_dir).read("yearly_sales_trends")
    assert returned.columns == stored.columns
    assert returned.collect() == sorted(stored.collect()) and returned.count() > 0
