"""What is bought together in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import Star


def product_affinity(star: Star) -> DataFrame:
    """Pairs of products held by the same orders, and their lift over chance.

    An order becomes the set of its products, built by a partial aggregate: an
    order with a large share of all lines still holds each product once.  Every
    set then yields its pairs, its single products and itself, told apart by
    NULLs, so one aggregate counts pairs, products and orders together.
    """
    lines = star.lines().select("orderkey", "productkey").join(star.products.select("productkey"), "productkey")
    orders = lines.groupBy("orderkey").agg(F.collect_set("productkey").alias("products"))
    nothing = F.array(F.lit(None).cast("long"))
    first = orders.select("products", F.explode(F.concat(nothing, "products")).alias("product_a"))
    second = F.when(F.col("product_a").isNull(), F.concat(nothing, "products")).otherwise(
        F.filter("products", lambda other: other > F.col("product_a")))
    counts = first.select("product_a", F.explode(second).alias("product_b")).groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders"))
    # One row per product, and one with the number of all orders.
    singles = counts.where("product_a is null").select(
        F.col("product_b").alias("product"), F.col("orders").alias("held"),
        F.max(F.when(F.col("product_b").isNull(), F.col("orders"))).over(Window.partitionBy()).alias("all_orders"))
    a = singles.select(F.col("product").alias("product_a"), F.col("held").alias("orders_a"), "all_orders")
    b = singles.select(F.col("product").alias("product_b"), F.col("held").alias("orders_b"))
    lift = (F.col("orders_both").cast("double") * F.col("all_orders")
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return counts.withColumnRenamed("orders", "orders_both").join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "orders_a", "orders_b", "orders_both", lift.alias("lift"))
