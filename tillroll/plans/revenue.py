"""Revenue and profitability reports: lines, categories, segments, seasons.

All measures are exact per-line cents (see ``tillroll.functions.money``).
Small dimensions (products, the calendar) are joined as they are and Spark
chooses a broadcast from their size; the shopper table grows with the
business, so line measures are first reduced per shopper and only the
reduced rows meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.bands import MARGIN_EDGES, margin_band
from tillroll.functions.money import cents_to_amount
from tillroll.operators.measures import (LINE_PARTS, line_parts, merge_parts, profit_columns,
                                         with_line_measures)
from tillroll.operators.topk import rank_all, top_per_group
from tillroll.sources.tables import Star

DEFAULT_CATEGORY = "Computers"
DEFAULT_SUBCATEGORY = "Desktops"
DEFAULT_COUNTRY = "United States"
DEFAULT_YEARS = tuple(range(2016, 2024))


def _measured(star: Star) -> DataFrame:
    return with_line_measures(star.lines())


def loss_making_lines(star: Star, limit: int | None = 10) -> DataFrame:
    """The first ``limit`` lines by key with ``profit <= 0`` (break-even included)."""
    lines = _measured(star).where(F.col("profit_c") <= 0)
    out = lines.select(
        "orderkey", "linenumber", "productkey", "quantity", "unitprice", "netprice",
        "unitcost", "exchangerate",
        cents_to_amount("revenue_c").alias("revenue"),
        cents_to_amount("cost_c").alias("cost"),
        cents_to_amount("profit_c").alias("profit"),
    ).orderBy("orderkey", "linenumber")
    return out if limit is None else out.limit(limit)


def profit_range(star: Star) -> DataFrame:
    """Lowest and highest line profit."""
    return (_measured(star)
            .agg(F.min("profit_c").alias("lo"), F.max("profit_c").alias("hi"))
            .select(cents_to_amount("lo").alias("min_profit"), cents_to_amount("hi").alias("max_profit")))


def margin_band_distribution(star: Star, edges=MARGIN_EDGES) -> DataFrame:
    """Current lines per margin band; a NULL band counts its own row."""
    lines = _measured(star).withColumn("margin_band", margin_band("revenue_c", "profit_c", edges))
    return (lines.groupBy("margin_band").agg(F.count(F.lit(1)).alias("item_count"))
            .orderBy("margin_band"))


def _with_product(star: Star, *cols, products: DataFrame | None = None) -> DataFrame:
    prods = (products if products is not None else star.products).select("productkey", *cols)
    return _measured(star).join(prods, "productkey")


def category_profitability(star: Star) -> DataFrame:
    """Lines, revenue, cost, profit and mean line margin per category."""
    lines = _with_product(star, "categoryname")
    return (lines.groupBy("categoryname").agg(*line_parts())
            .select("categoryname", *profit_columns())
            .orderBy(F.desc_nulls_first("total_profit"), "categoryname"))


def _revenue_report(lines: DataFrame, key: str) -> DataFrame:
    agg = lines.groupBy(key).agg(F.count(F.lit(1)).alias("total_items"),
                                 F.sum("revenue_c").alias("revenue_c"),
                                 F.count("revenue_c").alias("revenue_n"))
    return (agg.select(key, "total_items",
                       cents_to_amount("revenue_c").alias("total_revenue"),
                       (F.col("revenue_c") / F.col("revenue_n") / 100.0).alias("avg_revenue_per_item"))
            .orderBy(F.desc_nulls_first("total_revenue"), key))


def category_revenue(star: Star) -> DataFrame:
    """Lines, revenue and mean line revenue per category."""
    return _revenue_report(_with_product(star, "categoryname"), "categoryname")


def _category_products(star: Star, category: str) -> DataFrame:
    return star.products.where(F.col("categoryname") == category)


def subcategory_profitability(star: Star, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Profit measures per subcategory of one category."""
    lines = _with_product(star, "subcategoryname", products=_category_products(star, category))
    return (lines.groupBy("subcategoryname").agg(*line_parts())
            .select("subcategoryname", *profit_columns())
            .orderBy(F.desc_nulls_first("total_profit"), "subcategoryname"))


def subcategory_revenue(star: Star, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Revenue measures per subcategory of one category."""
    lines = _with_product(star, "subcategoryname", products=_category_products(star, category))
    return _revenue_report(lines, "subcategoryname")


def segment_products(star: Star, category: str, subcategory: str) -> DataFrame:
    return (star.products.where((F.col("categoryname") == category)
                                & (F.col("subcategoryname") == subcategory))
            .select("productkey"))


def segment_profit_by_country(star: Star, category: str = DEFAULT_CATEGORY,
                              subcategory: str = DEFAULT_SUBCATEGORY) -> DataFrame:
    """Profit measures of one subcategory per buyer country.

    The segment's lines are reduced per shopper first; only those partial
    sums are joined to the shopper table, so a shopper with many lines
    costs one row in the join.
    """
    lines = _measured(star).join(segment_products(star, category, subcategory), "productkey", "left_semi")
    per_shopper = lines.groupBy("customerkey").agg(*line_parts())
    shoppers = star.shoppers.select("customerkey", F.col("countryfull").alias("country"))
    return (per_shopper.join(shoppers, "customerkey")
            .groupBy("country").agg(*merge_parts(LINE_PARTS))
            .select("country", *profit_columns())
            .orderBy(F.desc_nulls_first("total_profit"), "country"))


def segment_lines(star: Star, category: str = DEFAULT_CATEGORY, subcategory: str = DEFAULT_SUBCATEGORY,
                  country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Measured current lines of one product segment bought in one shopper country,
    with their calendar attributes (lines dated outside the calendar drop)."""
    buyers = star.shoppers.where(F.col("countryfull") == country).select("customerkey")
    cal = star.calendar_days.select(F.col("calendar_date").alias("orderdate"), "year", "monthnumber",
                                    "month", "monthshort", "yearmonthshort")
    return (_measured(star)
            .join(segment_products(star, category, subcategory), "productkey", "left_semi")
            .join(buyers, "customerkey", "left_semi")
            .join(cal, "orderdate"))


def segment_monthly_profit(star: Star, category: str = DEFAULT_CATEGORY,
                           subcategory: str = DEFAULT_SUBCATEGORY,
                           country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The segment's profit measures per year and month."""
    lines = segment_lines(star, category, subcategory, country)
    return (lines.groupBy("year", "yearmonthshort").agg(*line_parts())
            .select("year", F.col("yearmonthshort").alias("month"), *profit_columns(items=False))
            .orderBy(F.desc_nulls_first("total_profit"), "year", "month"))


def segment_seasonality(star: Star, category: str = DEFAULT_CATEGORY,
                        subcategory: str = DEFAULT_SUBCATEGORY,
                        country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The segment's revenue and profit per calendar month over all years, ranked by profit."""
    lines = segment_lines(star, category, subcategory, country)
    months = (lines.groupBy("monthnumber", "month")
              .agg(F.sum("revenue_c").alias("revenue_c"), F.sum("profit_c").alias("profit_c"))
              .select(F.col("month").alias("month_name"), F.col("monthnumber").alias("month_number"),
                      cents_to_amount("revenue_c").alias("total_revenue"),
                      cents_to_amount("profit_c").alias("total_profit")))
    # At most twelve rows reach this unpartitioned window.
    return rank_all(months, F.desc_nulls_first("total_profit"), "profit_rank").orderBy("month_number")


def segment_profit_matrix(star: Star, category: str = DEFAULT_CATEGORY,
                          subcategory: str = DEFAULT_SUBCATEGORY, country: str = DEFAULT_COUNTRY,
                          years=DEFAULT_YEARS) -> DataFrame:
    """The segment's profit as a month-by-year matrix, one conditional sum per year.

    Months sold only outside ``years`` still get a row, with NULL cells.
    """
    lines = segment_lines(star, category, subcategory, country)
    cells = [F.sum(F.when(F.col("year") == y, F.col("profit_c"))).alias(f"c{y}") for y in years]
    grid = lines.groupBy("monthnumber", "monthshort").agg(*cells)
    return (grid.orderBy("monthnumber")
            .select(F.col("monthshort").alias("month"),
                    *[cents_to_amount(f"c{y}").alias(f"y{y}") for y in years]))


def product_profitability(star: Star) -> DataFrame:
    """Lines, units and profit measures per product."""
    per_product = _measured(star).groupBy("productkey").agg(
        *line_parts(), F.sum("quantity").cast("long").alias("units"))
    prods = star.products.select("productkey", "productname", "categoryname", "subcategoryname")
    return (per_product.join(prods, "productkey")
            .select("productkey", "productname", "categoryname", "subcategoryname",
                    F.col("n").alias("total_items"), "units", *profit_columns(items=False)))


def top_products_by_category(star: Star, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue products of each category, ties at the cut kept."""
    per_product = (_measured(star).groupBy("productkey").agg(F.sum("revenue_c").alias("revenue_c"))
                   .where(F.col("revenue_c").isNotNull()))
    prods = star.products.select("productkey", "productname", "categoryname")
    ranked = top_per_group(per_product.join(prods, "productkey"), "categoryname",
                           F.desc("revenue_c"), k, rank_col="revenue_rank", keep_rank=True)
    return (ranked.select("categoryname", "productkey", "productname",
                          cents_to_amount("revenue_c").alias("revenue"),
                          F.col("revenue_rank").cast("int"))
            .orderBy("categoryname", "revenue_rank", "productkey"))


def category_country_profit(star: Star) -> DataFrame:
    """Lines, revenue and profit per category and buyer country.

    Reduced per (shopper, category) before the shopper table is joined.
    """
    lines = _with_product(star, "categoryname")
    parts = ("n", "revenue_c", "profit_c")
    per_shopper = lines.groupBy("customerkey", "categoryname").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue_c").alias("revenue_c"),
        F.sum("profit_c").alias("profit_c"))
    shoppers = star.shoppers.select("customerkey", "countryfull")
    return (per_shopper.join(shoppers, "customerkey")
            .groupBy("categoryname", "countryfull").agg(*merge_parts(parts))
            .select("categoryname", "countryfull", F.col("n").alias("lines"),
                    cents_to_amount("revenue_c").alias("total_revenue"),
                    cents_to_amount("profit_c").alias("total_profit")))


def category_scorecard(star: Star) -> DataFrame:
    """Per category: profit measures, share of all revenue and profit rank."""
    cats = _with_product(star, "categoryname").groupBy("categoryname").agg(*line_parts())
    # One row per category reaches these unpartitioned windows.
    everything = Window.partitionBy()
    scored = cats.withColumn(
        "revenue_share", F.try_divide(F.col("revenue_c").cast("double"), F.sum("revenue_c").over(everything)))
    scored = scored.select("categoryname", *profit_columns(cost=False), "revenue_share")
    # A category without a profit total is listed first and pushes no other down.
    ranked = rank_all(scored, F.desc_nulls_last("total_profit"), "profit_rank")
    rank = F.when(F.col("total_profit").isNull(), F.lit(1)).otherwise(F.col("profit_rank"))
    return (ranked.withColumn("profit_rank", rank.cast(ranked.schema["profit_rank"].dataType))
            .orderBy("profit_rank", "categoryname"))


def category_monthly_share(star: Star) -> DataFrame:
    """Per order month and product category: lines, revenue and the
    category's share of that month's revenue, to show each category's
    seasonal peaks.

    Lines are first reduced per (product, month), so a product sold on a
    large share of lines reaches the product join as one row per month; the
    month window then sees at most one row per category.  Lines of unknown
    products are left out of both the category and the month totals, as in
    the other category reports.
    """
    per_product = (_measured(star)
                   .groupBy("productkey", F.year("orderdate").alias("year"),
                            F.month("orderdate").alias("monthnumber"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("revenue_c").alias("revenue_c")))
    per_category = (per_product.join(star.products.select("productkey", "categoryname"), "productkey")
                    .groupBy("year", "monthnumber", "categoryname")
                    .agg(F.sum("n").alias("n"), F.sum("revenue_c").alias("revenue_c")))
    month = Window.partitionBy("year", "monthnumber")
    share = F.try_divide(F.col("revenue_c").cast("double"),
                         F.sum("revenue_c").over(month).cast("double"))
    return (per_category.select("year", "monthnumber", "categoryname",
                                F.col("n").cast("long").alias("total_items"),
                                cents_to_amount("revenue_c").alias("total_revenue"),
                                share.alias("revenue_share"))
            .orderBy("year", "monthnumber", F.desc_nulls_first("total_revenue"), "categoryname"))


def category_order_reach(star: Star) -> DataFrame:
    """Per order year and product category: the orders with at least one line
    of the category, their share of all orders of the year, and the mean
    lines of the category per such order, to see which categories pull orders.

    An order of a year is an order key with a current line dated that year.
    Lines are reduced per (year, category, order) with a partial aggregate,
    so a very large order costs one row per category; the year's order
    count is a distinct count of its own.  Lines of unknown products count
    toward the year's orders but toward no category.
    """
    lines = star.lines().select("orderkey", "productkey", F.year("orderdate").alias("order_year"))
    per_order = (lines.join(star.products.select("productkey", "categoryname"), "productkey")
                 .groupBy("order_year", "categoryname", "orderkey").agg(F.count(F.lit(1)).alias("n")))
    per_category = (per_order.groupBy("order_year", "categoryname")
                    .agg(F.count(F.lit(1)).alias("orders"), F.sum("n").alias("lines")))
    per_year = lines.groupBy("order_year").agg(F.count_distinct("orderkey").alias("year_orders"))
    return (per_category.join(per_year, "order_year")
            .select("order_year", "categoryname", F.col("orders").cast("long"),
                    F.col("year_orders").cast("long"),
                    (F.col("orders") / F.col("year_orders")).alias("order_share"),
                    (F.col("lines") / F.col("orders")).alias("lines_per_order"))
            .orderBy("order_year", F.desc("orders"), "categoryname"))
