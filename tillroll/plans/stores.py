"""Store reports: floor area, store and area performance, size versus sales.

Lines are always reduced per store first (a partial aggregate that absorbs
the web store's large share of lines map-side); only those per-store rows
are joined to the store table.  Floor area is summed on the store table
alone, never after a join to sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.bands import cohort_bucket, guarded_margin
from tillroll.functions.money import micros_to_cents
from tillroll.operators.measures import rounded_micros, total_micros, unit_parts, with_unit_measures
from tillroll.operators.stats import least_squares, pearson
from tillroll.sources.tables import Star

ONLINE = "Online"


def store_sales(star: Star) -> DataFrame:
    """Per storekey: lines, unit-price and unit-margin sums (micros) and units."""
    return with_unit_measures(star.lines()).groupBy("storekey").agg(*unit_parts())


def floor_area_by_country(star: Star) -> DataFrame:
    """Floor area per store country, web store and closed stores included."""
    return (star.stores.groupBy("countryname", "countrycode")
            .agg(F.sum("squaremeters").alias("total_squaremeters_by_country"))
            .orderBy(F.desc_nulls_first("total_squaremeters_by_country"), "countryname", "countrycode"))


def country_area_vs_sales(star: Star, online: str = ONLINE) -> DataFrame:
    """Per physical store country: floor area beside unit revenue and profit.

    The area and the sales side are each aggregated on their own and then
    joined on the country name alone.
    """
    area = floor_area_by_country(star)
    stores = star.stores.select("storekey", "countryname", "countrycode")
    sales = (store_sales(star).join(stores, "storekey")
             .groupBy("countryname", "countrycode")
             .agg(F.sum("price_m").alias("price_m"), F.sum("margin_m").alias("margin_m"))
             .select(F.col("countryname").alias("sales_country"),
                     rounded_micros("price_m").alias("total_revenue"),
                     rounded_micros("margin_m").alias("total_profit")))
    joined = area.join(sales, area["countryname"] == sales["sales_country"])
    return (joined.where(F.col("countryname") != online)
            .select("countryname", "countrycode", "total_squaremeters_by_country",
                    "total_revenue", "total_profit")
            .orderBy(F.desc_nulls_first("total_revenue"), "countryname", "countrycode"))


def _physical_store_measures(star: Star, online: str) -> DataFrame:
    stores = (star.stores.where(F.col("countryname") != online)
              .select("storekey", "countryname", "state", "squaremeters"))
    sales = store_sales(star).select(
        "storekey",
        micros_to_cents(F.col("price_m")).alias("revenue_c"),
        micros_to_cents(F.col("margin_m")).alias("profit_c"),
        F.col("units").cast("long").alias("total_items_sold"))
    return stores.join(sales, "storekey", "left")


def largest_stores(star: Star, n: int | None = 50, online: str = ONLINE) -> DataFrame:
    """The ``n`` largest physical stores with unit revenue, profit, units and margin.

    Stores without sales stay, with NULL measures.  Area descending with
    NULL first, then storekey.
    """
    stores = _physical_store_measures(star, online)
    out = (stores.select(
        "storekey", "countryname", "state", "squaremeters",
        (F.col("revenue_c") / 100.0).alias("revenue"),
        (F.col("profit_c") / 100.0).alias("profit"),
        "total_items_sold",
        guarded_margin("profit_c", "revenue_c", 4).alias("profit_margin"))
        .orderBy(F.desc_nulls_first("squaremeters"), "storekey"))
    return out if n is None else out.limit(n)


def store_profit_ranking(star: Star) -> DataFrame:
    """Unit profit of every store that has one, web store included."""
    sales = store_sales(star).where(F.col("margin_m").isNotNull())
    stores = star.stores.select("storekey", "countryname", "state")
    return (stores.join(sales, "storekey")
            .select("storekey", "countryname", "state",
                    rounded_micros("margin_m").alias("store_sales_profit"))
            .orderBy(F.desc("store_sales_profit"), "storekey"))


def open_store_areas(star: Star, online: str = ONLINE) -> DataFrame:
    """Distinct (area, country, state) holding an open physical store, with its store count."""
    return (star.stores.where(F.col("closedate").isNull() & (F.col("countryname") != online))
            .groupBy("geoareakey", "countryname", "state")
            .agg(F.count(F.lit(1)).alias("stores")))


def area_sales(star: Star) -> DataFrame:
    """Lines joined to every store of their area (closed and web stores included)."""
    stores = star.stores.select("storekey", "geoareakey")
    return with_unit_measures(star.lines()).join(stores, "storekey")


def geoarea_reach(star: Star, online: str = ONLINE) -> DataFrame:
    """Distinct buyers and unit profit per area that has an open physical store."""
    measures = (area_sales(star).groupBy("geoareakey")
                .agg(F.count_distinct("customerkey").alias("total_customers"),
                     total_micros("margin_m")))
    areas = open_store_areas(star, online).drop("stores")
    return (areas.join(measures, "geoareakey", "left")
            .select("geoareakey", "countryname", "state", "total_customers",
                    rounded_micros("margin_m").alias("store_sales_profit"))
            .orderBy(F.desc_nulls_first("total_customers"), "geoareakey", "countryname", "state"))


def _store_size_pairs(star: Star, online: str) -> DataFrame:
    stores = _physical_store_measures(star, online)
    return (stores.select(F.col("squaremeters").alias("x"), (F.col("revenue_c") / 100.0).alias("y"))
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))


def size_revenue_correlation_by_store(star: Star, online: str = ONLINE) -> DataFrame:
    """Pearson's r between floor area and unit revenue over physical stores with sales."""
    return pearson(_store_size_pairs(star, online), "x", "y")


def size_revenue_correlation_by_country(star: Star, online: str = ONLINE) -> DataFrame:
    """Pearson's r between country floor area and country unit revenue."""
    pairs = (country_area_vs_sales(star, online)
             .select(F.col("total_squaremeters_by_country").alias("x"), F.col("total_revenue").alias("y"))
             .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    return pearson(pairs, "x", "y")


def store_size_revenue_regression(star: Star, online: str = ONLINE) -> DataFrame:
    """Least-squares line of a physical store's unit revenue on its floor area."""
    return least_squares(_store_size_pairs(star, online), "x", "y")



def store_cohort_mix(star: Star, online: str = ONLINE) -> DataFrame:
    """Per physical store and shopper start-year cohort: lines, unit revenue
    and the cohort's share of the store's unit revenue.

    Lines are reduced per (store, shopper) before the shopper table is
    joined, so the join sees one row per store for even the busiest
    shopper; the per-store window then sees at most one row per cohort.
    Shoppers outside the cohort spans, or missing from the shopper table,
    form the NULL cohort, so a store's shares always add up to one.
    """
    per_shopper = (with_unit_measures(star.lines())
                   .groupBy("storekey", "customerkey")
                   .agg(F.count(F.lit(1)).alias("n"), total_micros("price_m")))
    cohorts = star.shoppers.select("customerkey", cohort_bucket("startdt").alias("cohort_bucket"))
    per_cohort = (per_shopper.join(cohorts, "customerkey", "left")
                  .groupBy("storekey", "cohort_bucket")
                  .agg(F.sum("n").alias("n"), F.sum("price_m").alias("price_m")))
    physical = (star.stores.where(F.col("countryname") != online)
                .select("storekey", "countryname", "state"))
    store = Window.partitionBy("storekey")
    share = F.try_divide(F.col("price_m").cast("double"),
                         F.sum("price_m").over(store).cast("double"))
    return (physical.join(per_cohort, "storekey")
            .select("storekey", "countryname", "state", "cohort_bucket",
                    F.col("n").cast("long").alias("total_items"),
                    rounded_micros("price_m").alias("total_revenue"),
                    share.alias("revenue_share"))
            .orderBy("storekey", F.asc_nulls_last("cohort_bucket")))


LATE_DELIVERY_DAYS = 7


def delivery_lag_by_store(star: Star, late_after_days: int = LATE_DELIVERY_DAYS) -> DataFrame:
    """Per store and order month: lines, lines with a delivery date, mean and
    longest days from order to delivery, and lines delivered more than
    ``late_after_days`` after their order, to compare fulfilment across stores.

    Days are counted as delivered, so a delivery dated before its order
    shows as a negative lag rather than being hidden.  Lines are reduced per
    (store, month) before the store table is joined; lines of stores missing
    from it are left out, as in the other store reports.
    """
    lag = F.datediff("deliverydate", "orderdate")
    per_store = (star.lines()
                 .groupBy("storekey", F.trunc("orderdate", "month").alias("order_month"))
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.count("deliverydate").alias("delivered_lines"),
                      F.avg(lag).alias("avg_lag_days"),
                      F.max(lag).alias("max_lag_days"),
                      F.count_if(lag > late_after_days).alias("late_lines")))
    stores = star.stores.select("storekey", "countryname")
    return (stores.join(per_store, "storekey")
            .select("storekey", "countryname", "order_month", F.col("lines").cast("long"),
                    F.col("delivered_lines").cast("long"), "avg_lag_days", "max_lag_days",
                    F.col("late_lines").cast("long"))
            .orderBy("storekey", "order_month"))
