"""How buyers come back and what they are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index, month_start
from tillroll.functions.money import cents_to_amount, line_revenue_cents
from tillroll.sources.tables import Star


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """``customerkey, month, revenue_c``: one row per buyer and month with lines; months are numbered."""
    return lines.where(F.col("customerkey").isNotNull()).select(
        "customerkey", month_index("orderdate").alias("month"),
        F.coalesce(line_revenue_cents(), F.lit(0)).alias("revenue_c")).groupBy("customerkey", "month").agg(
        F.sum("revenue_c").alias("revenue_c"))


def buyer_retention(star: Star) -> DataFrame:
    """Per month of first order and months since: buyers still ordering, their revenue and value so far.

    Lines shrink to a row per buyer and month before buyers are put into
    cohorts; what follows has a row per pair of months.
    """
    months = monthly_revenue(star.lines()).withColumn(
        "first_month", F.min("month").over(Window.partitionBy("customerkey")))
    cohorts = months.groupBy("first_month", (F.col("month") - F.col("first_month")).cast("int").alias("months_since")).agg(
        F.count("*").alias("active_buyers"), F.sum("revenue_c").alias("revenue_c"))
    so_far = Window.partitionBy("first_month").orderBy("months_since").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # All buyers of a cohort order in its first month.
    buyers = F.first("active_buyers").over(so_far)
    return cohorts.select(
        month_start("first_month").alias("first_month"), "months_since", buyers.alias("buyers"), "active_buyers",
        (F.col("active_buyers") / buyers).alias("retention"), cents_to_amount("revenue_c").alias("revenue"),
        (cents_to_amount(F.sum("revenue_c").over(so_far)) / buyers).alias("value_per_buyer")).orderBy(
        "first_month", "months_since")
