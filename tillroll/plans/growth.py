"""What drives revenue and profit from one year to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index, month_start
from tillroll.functions.money import cents_to_amount, line_revenue_cents, micros
from tillroll.operators.measures import exact_micros, rounded_micros, total_micros
from tillroll.sources.tables import Star

WEB_COUNTRY = "Online"


def comparable_store_growth(star: Star) -> DataFrame:
    """Monthly revenue per country against the year before, over physical stores open all that time.

    A store counts in a month if it opened by the first day of the month a
    year earlier and hasn't closed by the month's last day.  Lines shrink to a
    row per store and month, and each such row counts twice: for its own month
    and as the prior revenue of the month a year later.
    """
    stores = star.stores.where(F.col("countryname") != WEB_COUNTRY)
    days = star.calendar_days.select(F.col("calendar_date").alias("orderdate"))
    sold = star.lines().select("storekey", "orderdate", line_revenue_cents().alias("revenue_c")).join(
        days, "orderdate").join(stores.select("storekey"), "storekey").groupBy(
        "storekey", month_index("orderdate").alias("month")).agg(F.sum("revenue_c").alias("revenue_c"))
    nothing = F.lit(None).cast("long")
    both = sold.select("storekey", F.explode(F.array(
        F.struct("month", F.col("revenue_c").alias("now_c"), nothing.alias("before_c")),
        F.struct((F.col("month") + 12).alias("month"), nothing.alias("now_c"), F.col("revenue_c").alias("before_c"))
    )).alias("part")).groupBy("storekey", "part.month").agg(
        F.max("part.now_c").alias("now_c"), F.max("part.before_c").alias("before_c"))
    first, last = (sold.agg(f("month")).scalar() for f in (F.min, F.max))
    months = F.when(first + 12 <= last, F.sequence(first + 12, last))
    comparable = stores.select("storekey", "countryname", "opendate", "closedate", F.explode(months).alias("month")).where(
        (F.col("opendate") <= month_start(F.col("month") - 12))
        & (F.col("closedate").isNull() | (F.col("closedate") >= month_start(F.col("month") + 1))))
    totals = comparable.join(both, ["storekey", "month"], "left").groupBy("countryname", "month").agg(
        F.count("*").alias("stores"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("now_c", "before_c")])
    return totals.select(
        "countryname", month_start("month").alias("month"), "stores", cents_to_amount("now_c").alias("revenue"),
        cents_to_amount("before_c").alias("prior_revenue"),
        (F.try_divide(F.col("now_c").cast("double"), F.col("before_c").cast("double")) - 1).alias("growth")).orderBy(
        "countryname", "month")


def category_profit_bridge(star: Star) -> DataFrame:
    """Each category's profit change from year to year, split into what caused it.

    Products sold in both years change profit by their volume, their prices
    and their costs; others were gained or dropped.  Lines shrink to a row per
    product and year, which is matched with the year before by counting it
    once for its own year and once for the next.
    """
    quantity = F.col("quantity").cast("long")
    lines = star.lines().where("quantity > 0 and netprice is not null and unitcost is not null").select(
        "productkey", "orderdate", quantity.alias("units"), (micros("netprice") * quantity).alias("revenue_m"),
        (micros("unitcost") * quantity).alias("cost_m"))
    days = star.calendar_days.select(F.col("calendar_date").alias("orderdate"), "year")
    per_product = lines.join(days, "orderdate").groupBy("productkey", "year").agg(
        F.sum("units").alias("units"), total_micros("revenue_m"), total_micros("cost_m"))
    measures = ("units", "revenue_m", "cost_m")

    def of(year, suffix, other):
        return F.struct(year.alias("year"), *[F.col(m).alias(f"{m}{suffix}") for m in measures],
                        *[F.lit(None).cast(per_product.schema[m].dataType).alias(f"{m}{other}") for m in measures])

    names = ["year", *[f"{m}{i}" for i in (1, 0) for m in measures]]
    parts = F.array(*[F.struct(*[part[n].alias(n) for n in names]) for part in (
        of(F.col("year"), 1, 0), of(F.col("year") + 1, 0, 1))])
    pairs = per_product.select("productkey", F.explode(parts).alias("part")).groupBy("productkey", "part.year").agg(
        *[F.max(f"part.{n}").alias(n) for n in names[1:]])
    q1, r1, c1, q0, r0, c0 = (exact_micros(n) if "units" not in n else F.col(n).cast("double") for n in names[1:])
    in_both = F.col("units1").isNotNull() & F.col("units0").isNotNull()

    def effect(amount, when=in_both):
        return F.round(F.sum(F.when(when, amount).otherwise(0.0)), 2)

    profit1, profit0 = (F.col(f"revenue_m{i}") - F.col(f"cost_m{i}") for i in (1, 0))
    categories = star.products.select("productkey", "categoryname")
    bridge = pairs.withColumns({"profit1": profit1, "profit0": profit0}).join(categories, "productkey").groupBy(
        "categoryname", "year").agg(
        F.sum("profit0").alias("profit0"), effect((q1 - q0) * (r0 - c0) / q0).alias("volume_effect"),
        effect(r1 - q1 * r0 / q0).alias("price_effect"), effect(q1 * c0 / q0 - c1).alias("cost_effect"),
        effect(r1 - c1, F.col("units0").isNull()).alias("gained_products"),
        effect(c0 - r0, F.col("units1").isNull()).alias("dropped_products"), F.sum("profit1").alias("profit1"))
    return bridge.where("profit0 is not null and profit1 is not null").select(
        "categoryname", "year", rounded_micros("profit0").alias("prior_profit"), "volume_effect", "price_effect",
        "cost_effect", "gained_products", "dropped_products", rounded_micros("profit1").alias("profit")).orderBy(
        "categoryname", "year")
