"""Revenue over calendar periods: compared with the period before, and split into trend and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kibble.operators import reports as P
from kibble.operators import rollups as R
from kibble.schema import MONEY_SUM
from kibble.sources.tables import written

_STEP_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def revenue_period_comparison(wh, grain: str = "month", offset: int = 1) -> DataFrame:
    """Revenue per period with the revenue of the period ``offset`` steps earlier.

    The prior period is found by a join on its start date, not by ``lag``,
    so a gap (a period without sales) gives a NULL prior instead of carrying an
    older period over. Both sides are per-period aggregates, tiny next to the fact.
    """
    if grain not in _STEP_MONTHS:
        raise ValueError(f"grain must be one of {sorted(_STEP_MONTHS)}")
    periods = (P.date_sales(wh)
               .groupBy(F.trunc("full_date", grain).alias("period_start"))
               .agg(R.revenue().alias("revenue")))
    prior = periods.select(
        F.add_months("period_start", _STEP_MONTHS[grain] * offset).alias("period_start"),
        F.col("revenue").alias("prior_revenue"))
    change = (F.col("revenue") - F.col("prior_revenue")).cast("decimal(21,2)")
    pct = F.when(F.col("prior_revenue") != 0,
                 F.lit(100.0) * change.cast("double") / F.col("prior_revenue").cast("double"))
    return (periods.join(prior, "period_start", "left")
            .select("period_start", "revenue", "prior_revenue", change.alias("change"),
                    pct.alias("change_pct"))
            .orderBy("period_start"))


def revenue_month_over_month(wh) -> DataFrame:
    return revenue_period_comparison(wh, "month")


def revenue_quarter_over_quarter(wh) -> DataFrame:
    return revenue_period_comparison(wh, "quarter")


def revenue_year_over_year(wh) -> DataFrame:
    return revenue_period_comparison(wh, "year")


def revenue_trend_and_seasonality(wh) -> DataFrame:
    """Monthly revenue with its yearly trend, its seasonal index and revenue without the season.

    ``trend`` is the mean of the year around a month: eleven whole months and half of the two at the
    ends. A calendar month's index is its usual share of the trend, scaled so that indices average 1.
    Months without sales count as 0. The windows run over one row per calendar month of the range.
    """
    sold = P.date_sales(wh).groupBy(F.trunc("full_date", "month").alias("month_start")).agg(R.revenue().alias("sold"))
    limits = sold.agg(F.min("month_start").alias("first"), F.max("month_start").alias("last")).where("first is not null")
    months = limits.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month_start"))
    series = months.join(sold, "month_start", "left").select(
        "month_start", F.coalesce("sold", F.lit(0)).cast(MONEY_SUM).alias("revenue"))
    by_month = Window.orderBy("month_start")
    ends = F.lag("revenue", 6).over(by_month) + F.lead("revenue", 6).over(by_month)
    inner = F.sum("revenue").over(by_month.rowsBetween(-5, 5))
    trend = (ends + 2 * inner).cast("double") / 24
    series = series.withColumn("trend", trend).withColumn("calendar_month", F.month("month_start"))
    usual = series.where("trend != 0").groupBy("calendar_month").agg(
        F.avg(F.col("revenue").cast("double") / F.col("trend")).alias("share"))
    index = usual.select("calendar_month", F.try_divide("share", F.avg("share").over(Window.partitionBy())).alias("seasonal_index"))
    return series.join(index, "calendar_month", "left").select(
        "month_start", "revenue", "trend", "seasonal_index",
        F.try_divide(F.col("revenue").cast("double"), F.col("seasonal_index")).alias("adjusted_revenue"))


def revenue_change_drivers(wh) -> DataFrame:
    """Why each category's revenue changed from one year to the next.

    A product sold in both years adds the units it gained, at the earlier year's average price, to
    ``volume_effect`` and the rest of its change to ``price_effect``. Products sold in one of the years
    only, or without units in one of them, add their whole change to ``assortment_effect``. The three
    add up to ``revenue_change``. Sales without a quantity or an amount tell neither units nor price and
    are left out. A year has rows only if the year before has sales too.
    """
    sales = wh["fact_sales"].where("sale_quantity is not null and sale_total_price is not null")
    sold = (sales.join(wh["dim_date"].select("date_key", "year"), "date_key")
            .groupBy("product_key", "year").agg(F.sum("sale_quantity").alias("q"), F.sum("sale_total_price").alias("r")))
    categories = wh["dim_product_category"].select("category_key", F.col("category_name").alias("product_category"))
    sold = written(sold.join(wh["dim_product"].select("product_key", "category_key"), "product_key")
                   .join(categories, "category_key", "left"), "yearly-products")
    years = sold.select("year").distinct()
    compared = years.join(years.select((F.col("year") + 1).alias("year")), "year").withColumnRenamed("year", "sale_year")

    # Each total is one year's own and the next year's earlier one.
    sides = F.explode(F.array(F.struct(F.col("year").alias("sale_year"), F.lit(True).alias("own")),
                              F.struct((F.col("year") + 1).alias("sale_year"), F.lit(False).alias("own"))))

    def total(column: str, own: bool):
        return F.coalesce(F.sum(F.when(F.col("own") == own, F.col(column))), F.lit(0))

    pairs = (sold.select("product_key", "product_category", "q", "r", sides.alias("s")).select("*", "s.*")
             .groupBy("product_key", "product_category", "sale_year")
             .agg(total("q", True).alias("q"), total("r", True).alias("r"),
                  total("q", False).alias("q0"), total("r", False).alias("r0")))
    change = F.col("r") - F.col("r0")
    both = (F.col("q") > 0) & (F.col("q0") > 0)
    price = F.when(both, F.col("r0").cast("double") / F.col("q0"))

    def effect(amount):
        return F.coalesce(F.sum(amount), F.lit(0.0))

    return pairs.join(F.broadcast(compared), "sale_year").groupBy("sale_year", "product_category").agg(
        F.sum(change).cast("decimal(21,2)").alias("revenue_change"),
        effect((F.col("q") - F.col("q0")) * price).alias("volume_effect"),
        effect(F.col("r").cast("double") - F.col("q") * price).alias("price_effect"),
        effect(F.when(~both, change.cast("double"))).alias("assortment_effect"))
