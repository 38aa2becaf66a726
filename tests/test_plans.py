"""Physical plans: no Python UDFs or Cartesian products, pruned scans, no shuffle in the exact fact."""

import pytest

from conftest import data_root
from kibble import jobs

PIPELINES = {"report_build", "mart_publish", "warehouse_build", "full_refresh_run"}
LAZY_JOBS = sorted(
    n for n in dir(jobs)
    if n.startswith(("report_", "mart_", "dim_")) and callable(getattr(jobs, n)) and n not in PIPELINES
) + ["staging_typed", "typing_failures_by_column", "fact_sales_exact", "fact_sales_natural",
     "fact_rejected_sales", "feed_top_10_revenue_products", "fact_policy_comparison", "sales_flat_view",
     "product_flat", "fact_orphan_keys", "fact_repeated_rows", "approx_distinct_customers_by_country",
     "revenue_month_over_month", "revenue_year_over_year", "feed_csv_load"]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_no_python_udf_or_cartesian_product(spark, name):
    text = plan(getattr(jobs, name)(spark, str(data_root() / "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"


def test_exact_fact_is_one_pass_without_key_shuffle(spark):
    # a small input may be round-robined over the cores; nothing is shuffled by key or joined
    text = plan(jobs.fact_sales_exact(spark, str(data_root() / "sf0.01")))
    assert "hashpartitioning" not in text and "Join" not in text


def test_feed_load_needs_no_key_shuffle(spark):
    text = plan(jobs.feed_csv_load(spark, str(data_root() / "sf0.01")))
    assert "hashpartitioning" not in text and "Join" not in text


def test_report_scan_reads_only_needed_columns(spark):
    text = plan(jobs.report_top_10_revenue_products(spark, str(data_root() / "sf0.01")))
    assert "ReadSchema: struct<product_key:bigint,sale_quantity:int,sale_total_price:decimal(10,2)>" in text
