"""Sales rolled up by a dimension key, the shared first step of every report and mart.

Reports group sales by dimension attributes (product name, store city,
customer country, ...). Spark does not push an aggregate below a join, so a
naive plan shuffles every fact row into the join and then into the
aggregate, and a customer key holding a tenth of the sales lands in one task.
Here the fact is first aggregated by the foreign key (partial aggregation
map-side, then one small shuffle), and only the per-key partial sums are
joined to the dimension and regrouped. Every measure is kept in a form that
re-aggregates exactly: sums and non-NULL counts, never averages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kibble.schema import MONEY_SUM


ROLLUP_KEYS = ["product_key", "customer_key", "date_key", "store_key", "supplier_key"]


def _measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_sales"),
        F.sum("sale_total_price").alias("revenue_sum"),
        F.count("sale_total_price").alias("revenue_n"),
        F.sum("sale_quantity").alias("quantity_sum"),
        F.count("sale_quantity").alias("quantity_n"),
        F.sum("product_price_at_sale").alias("price_sum"),
        F.count("product_price_at_sale").alias("price_n"),
    ]


def by_key(fact: DataFrame, key: str) -> DataFrame:
    """Per ``key``: rows, revenue sum and count, quantity sum and count, price sum and count."""
    return fact.groupBy(key).agg(*_measures())


def all_keys(fact: DataFrame) -> DataFrame:
    """The ``by_key`` partials of all five fact keys in one pass (GROUPING SETS).

    Spark expands each fact row once per key and aggregates map-side, so one
    scan and one small shuffle replace a scan per report.
    """
    grouped = fact.groupingSets([[k] for k in ROLLUP_KEYS], *ROLLUP_KEYS)
    return grouped.agg(*_measures(), *[F.grouping(k).alias(f"_rolled_{k}") for k in ROLLUP_KEYS])


def pick(rollups: DataFrame, key: str) -> DataFrame:
    """The ``by_key(fact, key)`` rows out of ``all_keys(fact)``."""
    measures = ["n_sales", "revenue_sum", "revenue_n", "quantity_sum", "quantity_n", "price_sum", "price_n"]
    return rollups.where(F.col(f"_rolled_{key}") == 0).select(key, *measures)


def sales_by(wh, key: str) -> DataFrame:
    """Per-key partial sums of ``wh``'s fact: from its shared rollup when one is cached."""
    shared = getattr(wh, "rollups", None)
    if shared is not None:
        return pick(shared, key)
    return by_key(wh["fact_sales"], key)


# Re-aggregation of the per-key partials over a coarser group.
def sales_count() -> Column:
    return F.sum("n_sales").cast("bigint")


def revenue() -> Column:
    """Exact revenue, decimal(20,2); NULL when no sale in the group has a total."""
    return F.sum("revenue_sum").cast(MONEY_SUM)


def revenue_double() -> Column:
    return F.sum("revenue_sum").cast("double")


def mean_revenue() -> Column:
    """Mean of the non-NULL totals, from the exact sum."""
    return F.try_divide(F.sum("revenue_sum").cast("double"), F.sum("revenue_n"))


def quantity() -> Column:
    return F.sum("quantity_sum").cast("bigint")


def mean_price() -> Column:
    return F.try_divide(F.sum("price_sum").cast("double"), F.sum("price_n"))


def mean_rating() -> Column:
    """Sale-weighted mean of a per-key ``rating`` column: each sale counts the rating once.

    The division is decimal, so products whose sales all carry one rating get exactly that rating,
    however many sales they have; ranks and the test for constant ratings rely on it.
    """
    rated = F.col("rating").isNotNull()
    return F.try_divide(
        F.sum(F.when(rated, F.col("rating") * F.col("n_sales"))).cast("decimal(20,1)"),
        F.sum(F.when(rated, F.col("n_sales"))).cast("decimal(18,0)"),
    ).cast("double")


def review_total() -> Column:
    """Reviews summed over sales: a product sold twice counts its reviews twice."""
    return F.sum(F.col("reviews").cast("bigint") * F.col("n_sales")).cast("bigint")


def top(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """Global top-k; Spark plans sort+limit as TakeOrderedAndProject (per-task heaps)."""
    return df.orderBy(*order).limit(k)
