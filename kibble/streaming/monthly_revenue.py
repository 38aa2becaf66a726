"""Monthly revenue kept current while sales arrive as a stream, late sales included.

The sales stream (fact rows landing as Parquet files) is joined to the static
date dimension and aggregated per (year, month, month_name). There is no
watermark on purpose: a sale dated months before the rows already seen still
updates its own month, and no row is dropped for lateness. The state is one
partial sum per month, so it stays small however long the stream runs; it
lives in the checkpoint, so a restart neither loses nor double-counts rows.

Each micro-batch emits the complete table (``complete`` output mode, a few
hundred rows at most) and ``foreachBatch`` replaces the published table with
it, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kibble.schema import FACT_SCHEMA, MONEY_SUM


def sales_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 4) -> DataFrame:
    """Fact rows landing in ``landing_dir`` as Parquet files, oldest file first."""
    return (spark.readStream.schema(FACT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(landing_dir))


def monthly_revenue(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue per calendar month of sale; works on a stream or a static fact alike."""
    dates = dim_date.select("date_key", "year", "month", "month_name")
    return (sales.select("date_key", "sale_total_price").join(dates, "date_key", "inner")
            .groupBy("year", "month", "month_name")
            .agg(F.sum("sale_total_price").cast(MONEY_SUM).alias("monthly_revenue")))


class MonthlyRevenueStream:
    """Publishes monthly revenue to ``output_dir`` after every micro-batch."""

    def __init__(self, spark: SparkSession, landing_dir: str, dim_date: DataFrame,
                 output_dir: str, checkpoint_dir: str, files_per_batch: int = 4):
        self.spark = spark
        self.landing_dir = landing_dir
        self.dim_date = dim_date
        self.output_dir = output_dir
        self.checkpoint_dir = checkpoint_dir
        self.files_per_batch = files_per_batch

    def _publish(self, totals: DataFrame, batch_id: int) -> None:
        totals.orderBy("year", "month").write.mode("overwrite").parquet(self.output_dir)

    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        agg = monthly_revenue(sales_stream(self.spark, self.landing_dir, self.files_per_batch),
                              self.dim_date)
        writer = (agg.writeStream.outputMode("complete").foreachBatch(self._publish)
                  .option("checkpointLocation", self.checkpoint_dir))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.output_dir).select(
            "year", "month", "month_name", "monthly_revenue")
