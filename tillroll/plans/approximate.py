"""Approximate reports: distinct buyers, profit quantiles and frequent products.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task
builds a fixed-size sketch of its rows and only sketches cross the
network, so a hot store or month costs the same as any other.  With
``lg_k = 14`` (16,384 registers) the standard error is about 0.8%, so the
stated 5% bound sits beyond six standard errors; small groups are counted
exactly by the sketch's sparse mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import cents_to_amount
from tillroll.operators.measures import rounded_micros, total_micros, with_line_measures, with_unit_measures
from tillroll.plans.stores import ONLINE, open_store_areas
from tillroll.sources.tables import Star

LG_K = 14
QUANTILE_ACCURACY = 10_000          # rank error at most N / 10,000
PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
HEAVY_SHARE = 0.01


def estimated_distinct(col: str, lg_k: int = LG_K) -> F.Column:
    """Sketch-based estimate of the distinct non-NULL values of ``col``, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("double")


def approx_buyers_by_store_country(star: Star, lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct buyers per store country (the web store's 'Online' is one row)."""
    stores = star.stores.select("storekey", "countryname")
    return (star.lines().select("storekey", "customerkey").join(stores, "storekey")
            .groupBy("countryname").agg(estimated_distinct("customerkey", lg_k).alias("estimated_buyers")))


def approx_geoarea_reach(star: Star, online: str = ONLINE, lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct buyers and exact unit profit per area with an open physical store."""
    stores = star.stores.select("storekey", "geoareakey")
    measures = (with_unit_measures(star.lines()).join(stores, "storekey").groupBy("geoareakey")
                .agg(estimated_distinct("customerkey", lg_k).alias("estimated_buyers"),
                     total_micros("margin_m")))
    areas = open_store_areas(star, online).drop("stores")
    return (areas.join(measures, "geoareakey", "left")
            .select("geoareakey", "countryname", "state", "estimated_buyers",
                    rounded_micros("margin_m").alias("store_sales_profit")))


def approx_monthly_buyers(star: Star, lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct buyers and exact line count per order month."""
    return (star.lines().select(F.trunc("orderdate", "month").alias("month"), "customerkey")
            .groupBy("month").agg(estimated_distinct("customerkey", lg_k).alias("estimated_buyers"),
                                  F.count(F.lit(1)).alias("lines"))
            .orderBy("month"))


def approx_profit_quantiles(star: Star, probabilities=PROBABILITIES,
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of line profit; each is a profit that occurs, within
    ``N / accuracy`` ranks of its target, from one mergeable summary per task."""
    probs = list(probabilities)
    summary = (with_line_measures(star.lines()).where(F.col("profit_c").isNotNull())
               .agg(F.percentile_approx("profit_c", probs, accuracy).alias("q")))
    return summary.select(F.posexplode("q").alias("i", "profit_c")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("probability"),
        cents_to_amount("profit_c").alias("profit"))


def approx_top_products(star: Star, share: float = HEAVY_SHARE) -> DataFrame:
    """Products holding at least ``share`` of current lines.

    Candidates come from Spark's frequent-items summary (a bounded
    counter set per task, merged), run at nine tenths of the share so that
    no product at the share can be missed; the candidates, at most
    ``1 / (0.9 * share)`` keys, are then counted exactly in one broadcast
    pass and kept when they reach the share.
    """
    lines = star.lines().select("productkey")
    support = 0.9 * share
    candidates = (lines.where(F.col("productkey").isNotNull()).freqItems(["productkey"], support)
                  .select(F.explode("productkey_freqItems").alias("productkey")))
    # One pass: candidate lines are counted per product, all others in a
    # single NULL group, so the grand total comes with the counts.
    flagged = candidates.withColumn("candidate", F.lit(True))
    counts = (lines.join(F.broadcast(flagged), "productkey", "left")
              .groupBy(F.when(F.col("candidate"), F.col("productkey")).alias("productkey"))
              .agg(F.count(F.lit(1)).alias("lines")))
    # At most 1 / support + 1 rows reach this unpartitioned window.
    total = F.sum("lines").over(Window.partitionBy())
    return (counts.withColumn("n", total)
            .where(F.col("productkey").isNotNull() & (F.col("lines") >= F.col("n") * share))
            .select("productkey", F.col("lines").cast("double").alias("estimated_lines")))
