"""Means of equal ratings are equal, however many sales carry them."""

from pyspark.sql import functions as F

from kibble.operators.rollups import mean_rating


def test_equal_ratings_have_equal_means(spark):
    rows = spark.range(1, 200).select(F.col("id").alias("n_sales"), F.lit("4.1").cast("decimal(3,1)").alias("rating"))
    means = {r[0] for r in rows.groupBy("n_sales").agg(mean_rating().alias("m")).select("m").collect()}
    assert means == {4.1}


def test_mean_of_unrated_sales_is_null(spark):
    rows = spark.sql("select 3L n_sales, cast(null as decimal(3,1)) rating")
    assert rows.agg(mean_rating()).first()[0] is None
