"""Store revenue of all countries in one reporting currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import MICROS_PER_CENT, MICROS_PER_UNIT, cents_to_amount, micros, shift_round
from tillroll.operators.asof import latest_known
from tillroll.operators.measures import rounded_micros, total_micros
from tillroll.sources.tables import Star

PRICE_CURRENCY = "USD"


def reporting_currency_revenue(star: Star, currency: str = "EUR") -> DataFrame:
    """Revenue and profit per store country and month in ``currency``, at the rate of the order day.

    A day without a rate takes the latest one before it (``carried_lines``).
    Lines before the first rate count as ``unrated_lines`` and add nothing to
    revenue and profit.  All lines of a day share one rate, so they are summed
    exactly per country and day first, and only those sums meet the rates.
    """
    quantity = F.col("quantity").cast("long")
    lines = star.lines().select("storekey", "orderdate", (micros("netprice") * quantity).alias("revenue_m"),
                                ((micros("netprice") - micros("unitcost")) * quantity).alias("profit_m"))
    per_store = lines.groupBy("storekey", "orderdate").agg(
        F.count("*").alias("lines"), total_micros("revenue_m"), total_micros("profit_m"))
    per_day = per_store.join(star.stores.select("storekey", "countryname"), "storekey").groupBy(
        "countryname", "orderdate").agg(*[F.sum(c).alias(c) for c in ("lines", "revenue_m", "profit_m")])
    rates = star.fx_rates.where((F.col("fromcurrency") == PRICE_CURRENCY) & (F.col("tocurrency") == currency)).select(
        "rate_date", micros("exchange_rate").alias("rate_m"))
    rated = latest_known(per_day, "orderdate", rates, "rate_date", "rate_m")

    def converted(name):
        # Millionths times millionths, whole numbers of at most 38 digits.
        return F.sum(F.col(name).cast("decimal(27,0)") * F.col("rate_m").cast("decimal(11,0)")).alias(f"{name}_converted")

    totals = rated.groupBy("countryname", F.trunc("orderdate", "month").alias("month")).agg(
        F.sum("lines").alias("lines"), F.sum("revenue_m").alias("revenue_m"),
        converted("revenue_m"), converted("profit_m"),
        F.sum(F.when(F.col("rate_date") < F.col("orderdate"), F.col("lines")).otherwise(0)).alias("carried_lines"),
        F.sum(F.when(F.col("rate_m").isNull(), F.col("lines")).otherwise(0)).alias("unrated_lines"))

    def amount(name):
        return cents_to_amount(shift_round(F.col(f"{name}_converted"), MICROS_PER_CENT * MICROS_PER_UNIT))

    return totals.select("countryname", "month", "lines", rounded_micros("revenue_m").alias("revenue_usd"),
                         amount("revenue_m").alias("revenue"), amount("profit_m").alias("profit"),
                         "carried_lines", "unrated_lines").orderBy("countryname", "month")
