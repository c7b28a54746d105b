"""Spending segments of buying shoppers by k-means clustering.

Each buying shopper (a shopper with current lines) is described by three
spend features: distinct orders, units and line revenue.  The features are
log-scaled (spend is heavy-tailed) and standardised, then clustered with
MLlib's distributed k-means.  Segments are numbered by ascending mean
revenue, so segment 0 is always the lightest spenders whatever the random
start.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import cents_to_amount, line_revenue_cents
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import Star

SEGMENTS = 4
SEED = 7


def shopper_spend(star: Star) -> DataFrame:
    """Orders, units and revenue per buying shopper known to the shopper table."""
    lines = star.lines().select("customerkey", "orderkey", "quantity",
                                line_revenue_cents().alias("revenue_c"))
    spend = lines.groupBy("customerkey").agg(
        F.count_distinct("orderkey").alias("orders"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        F.coalesce(F.sum("revenue_c"), F.lit(0)).alias("revenue_c"))
    return spend.join(star.shoppers.select("customerkey"), "customerkey", "left_semi")


def customer_spend_segments(star: Star, k: int = SEGMENTS, seed: int = SEED,
                            max_iter: int = 30) -> DataFrame:
    """One row per buying shopper: its spend features and its segment (0 = lightest)."""
    spend = shopper_spend(star)
    logged = spend.select(
        "customerkey", "orders", "units", "revenue_c",
        F.log1p(F.col("orders").cast("double")).alias("f_orders"),
        F.log1p(F.greatest(F.col("units"), F.lit(0)).cast("double")).alias("f_units"),
        F.log1p(F.greatest(F.col("revenue_c"), F.lit(0)).cast("double") / 100.0).alias("f_revenue"))
    # The features feed the scaler fit, every k-means pass and the labelled
    # output; written once to the shared checkpoint folder, the line
    # reduction behind them runs once instead of for each of those reads.
    checkpoint_dir(spend.sparkSession)
    logged = logged.checkpoint(eager=True)
    assembled = VectorAssembler(inputCols=["f_orders", "f_units", "f_revenue"],
                                outputCol="raw").transform(logged)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled)
    # Renumber clusters by mean revenue: k rows reach this window.
    order = (clustered.groupBy("cluster").agg(F.avg("revenue_c").alias("mean_revenue"))
             .withColumn("segment", (F.row_number().over(Window.orderBy("mean_revenue", "cluster")) - 1)
                         .cast("int"))
             .select("cluster", "segment"))
    return (clustered.join(F.broadcast(order), "cluster")
            .select("customerkey", "segment", "orders", "units",
                    cents_to_amount("revenue_c").alias("revenue")))
