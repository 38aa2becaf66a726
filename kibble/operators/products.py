"""How products relate to revenue and to each other. A product is one name, compared exactly."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kibble.operators import rollups as R
from kibble.operators.running import with_totals_before
from kibble.sources.tables import written

#: Percent of revenue held by the products ranked before the first one of class B, and of class C.
CLASS_B, CLASS_C = 80, 95

#: Months to forecast, months that tell how well a product sells, and years that tell the season.
AHEAD, RECENT, SEASON_YEARS = 3, 12, 3

#: Products of one customer that a task pairs with each other or with as many others.
BLOCK = 256


def product_abc_classes(wh) -> DataFrame:
    """Products ranked by revenue, with the share that they and all before them hold.

    Class A are those that come before 80% of revenue is reached, B those before 95%, C the rest.
    Revenue is compared as exact decimals. Products without revenue come last; without any revenue
    at all there are no shares, and every product is C.
    """
    exact = "decimal(30,2)"
    names = (R.sales_by(wh, "product_key")
             .join(wh["dim_product"].select("product_key", "product_name"), "product_key")
             .groupBy("product_name").agg(R.revenue().alias("total_revenue"))
             .withColumn("revenue", F.coalesce("total_revenue", F.lit(0)).cast(exact)).withColumn("one", F.lit(1)))
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product_name").asc()]
    ranked = with_totals_before(names, order, ["revenue", "one"])
    everything = F.lit(names.agg(F.sum("revenue")).first()[0]).cast(exact)
    before = F.col("revenue_before").cast(exact)
    upto = (before + F.col("revenue")).cast("double")
    abc = (F.when(F.coalesce(everything, F.lit(0)) <= 0, "C").when(100 * before < CLASS_B * everything, "A")
           .when(100 * before < CLASS_C * everything, "B").otherwise("C"))
    return ranked.select(
        "product_name", "total_revenue", (F.col("one_before") + 1).alias("revenue_rank"),
        F.when(everything > 0, 100 * upto / everything.cast("double")).alias("cumulative_pct"),
        abc.alias("abc_class"))


def _baskets(wh) -> DataFrame:
    """Each ``product`` that a ``customer`` bought, once. Both are the smallest key of their name."""
    def ids(dim, key, name, alias):
        keys = wh[dim].select(key, name)
        return keys.join(keys.groupBy(name).agg(F.min(key).alias(alias)), name).select(key, alias)

    bought = wh["fact_sales"].select("customer_key", "product_key").distinct()
    return (bought.join(ids("dim_product", "product_key", "product_name", "product"), "product_key")
            .join(ids("dim_customer", "customer_key", "customer_email", "customer"), "customer_key")
            .select("customer", "product").distinct())


def pair_counts(baskets: DataFrame, block: int = BLOCK) -> DataFrame:
    """``x``, ``y``, ``n``: how many customers bought both of two products, ``x`` having the smaller id.

    A customer's products are dealt into blocks, and each pair of blocks is a task's work of its own:
    a customer who bought everything is shared out like many small ones.
    """
    blocks = F.ceil(F.col("size") / block).cast("int")
    sizes = baskets.groupBy("customer").agg(F.count("*").alias("size")).select("customer", blocks.alias("blocks"))
    dealt = baskets.join(sizes, "customer").withColumn("own", F.pmod(F.xxhash64("product"), F.col("blocks")).cast("int"))
    upper = F.explode(F.sequence("own", F.col("blocks") - 1))
    lower = F.explode(F.sequence(F.lit(0), "own"))
    left = dealt.select("customer", F.col("own").alias("low"), upper.alias("high"), F.col("product").alias("a"))
    right = dealt.select("customer", lower.alias("low"), F.col("own").alias("high"), F.col("product").alias("b"))
    pairs = left.join(right, ["customer", "low", "high"]).where("low < high or a < b")
    return pairs.groupBy(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y")).agg(F.count("*").alias("n"))


def products_bought_together(wh) -> DataFrame:
    """Every pair of products that a customer bought both of, with its lift.

    ``lift`` is how many times more customers bought both than would if the purchases had nothing to do
    with each other. Counts are of customers: how often or how much they bought doesn't matter.
    """
    baskets = written(_baskets(wh), "baskets")
    n_customers = baskets.select("customer").distinct().count()
    buyers = baskets.groupBy("product").agg(F.count("*").alias("buyers"))
    names = wh["dim_product"].groupBy("product_name").agg(F.min("product_key").alias("product"))
    products = names.join(buyers, "product")
    named = pair_counts(baskets)
    for side in ("x", "y"):
        named = named.join(products.select(F.col("product").alias(side), F.struct("product_name", "buyers").alias(f"{side}_is")), side)
    ordered = named.select(F.least("x_is", "y_is").alias("a"), F.greatest("x_is", "y_is").alias("b"), "n")
    lift = F.col("n").cast("double") * n_customers / (F.col("a.buyers").cast("double") * F.col("b.buyers"))
    return ordered.select(
        F.col("a.product_name").alias("product_a"), F.col("b.product_name").alias("product_b"),
        F.col("a.buyers").alias("customers_a"), F.col("b.buyers").alias("customers_b"),
        F.col("n").alias("customers_both"), lift.alias("lift"))


def product_demand_forecast(wh, first_month: datetime.date | None = None) -> DataFrame:
    """Units of each product expected to sell in ``first_month`` and the two months after it.

    A product's level is its monthly mean over the year before, or since its first sale if that is
    later. The season is the same for all products: a calendar month's share of all units in up to
    three whole years, which single products sell too little to tell. With less than a year of sales
    there is no season. ``actual_quantity`` is what was sold, NULL after the latest month with a sale.
    By default the last three months with sales are forecast from those before them.
    """
    month = F.trunc("full_date", "month").alias("month")
    sold = written(
        wh["fact_sales"].select("date_key", "product_key", "sale_quantity")
        .join(wh["dim_date"].select("date_key", "full_date"), "date_key")
        .groupBy("product_key", month).agg(F.sum("sale_quantity").alias("units"))
        .join(wh["dim_product"].select("product_key", "product_name"), "product_key")
        .groupBy("product_name", "month").agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units")), "monthly-units")
    first, latest = sold.agg(F.min("month"), F.max("month")).first()
    start = F.trunc(F.lit(first_month), "month") if first_month else F.add_months(F.lit(latest).cast("date"), 1 - AHEAD)
    past = sold.where(F.col("month") < start)
    ago = F.months_between(start, "month")  # 1 for the month before the first forecast

    years = F.least(F.floor(F.months_between(start, F.lit(first).cast("date")) / 12), F.lit(SEASON_YEARS))
    seasons = (past.where(ago <= 12 * years).groupBy(F.month("month").alias("calendar_month"))
               .agg(F.sum("units").alias("units")))
    everything = seasons.agg(F.sum("units").alias("everything"))
    seasons = seasons.join(F.broadcast(everything)).select(  # one row beside at most twelve
        "calendar_month", F.when(F.col("everything") > 0, 12 * F.col("units") / F.col("everything")).alias("season"))

    levels = past.groupBy("product_name").agg(
        F.coalesce(F.sum(F.when(ago <= RECENT, F.col("units"))), F.lit(0)).alias("recent"), F.max(ago).alias("age"))
    months = F.explode(F.array(*[F.add_months(start, k) for k in range(AHEAD)]))
    expected = levels.select("product_name", (F.col("recent") / F.least("age", F.lit(RECENT))).alias("level"),
                             months.alias("month_start")).withColumn("calendar_month", F.month("month_start"))
    actual = sold.where(F.col("month") >= start).withColumnRenamed("month", "month_start")
    return (expected.join(F.broadcast(seasons), "calendar_month", "left")
            .join(actual, ["product_name", "month_start"], "left").select(
        "product_name", "month_start",
        F.greatest(F.col("level") * F.coalesce("season", F.lit(1.0)), F.lit(0.0)).alias("forecast_quantity"),
        F.when(F.col("month_start") <= F.lit(latest), F.coalesce("units", F.lit(0))).alias("actual_quantity")))
