"""One table that answers every drill-down by product, buyer geography and time.

Lines are read once and reduced to the finest labels.  All coarser levels are
sums of those rows, so the cost of the 27 combinations depends on the number
of labels, not on the number of lines.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import converted_value
from tillroll.operators.measures import (LINE_PARTS, line_parts, merge_parts, profit_columns, rounded_micros,
                                         total_micros, with_line_measures, with_unit_measures)
from tillroll.sources.tables import Star

#: Each hierarchy with its labels, the coarse one first.  A level is the number of labels in use.
HIERARCHIES = {
    "product_level": ("categoryname", "subcategoryname"),
    "buyer_level": ("countryfull", "statefull"),
    "time_level": ("year", "monthnumber"),
}
LABELS = [label for labels in HIERARCHIES.values() for label in labels]
PARTS = (*LINE_PARTS, "price_m", "converted")


def _finest(star: Star) -> DataFrame:
    """Mergeable sums per subcategory, buyer state and month.

    Lines are reduced per buyer before they meet the shopper table, so a buyer
    with a large share of the lines costs a row per subcategory and month.
    """
    lines = with_unit_measures(with_line_measures(star.lines())).withColumn("converted", converted_value())
    products = star.products.select("productkey", *HIERARCHIES["product_level"])
    days = star.calendar_days.select(F.col("calendar_date").alias("orderdate"), *HIERARCHIES["time_level"])
    per_buyer = lines.join(products, "productkey").join(days, "orderdate").groupBy(
        "customerkey", *HIERARCHIES["product_level"], *HIERARCHIES["time_level"]).agg(
        *line_parts(), total_micros("price_m"), F.sum("converted").alias("converted"))
    buyers = star.shoppers.select("customerkey", *HIERARCHIES["buyer_level"])
    return per_buyer.join(buyers, "customerkey").groupBy(*LABELS).agg(*merge_parts(PARTS))


def profit_cube(star: Star) -> DataFrame:
    """Revenue, cost and profit at every level of product, buyer geography and time.

    Labels below a row's level are NULL.  A NULL state is a group of its own at
    the state level; ``buyer_level`` tells it from a total.
    """
    sets = [[*p, *b, *t] for p, b, t in product(*[[labels[:n] for n in range(3)] for labels in HIERARCHIES.values()])]
    levels = [(2 - F.grouping(coarse) - F.grouping(fine)).cast("int").alias(level)
              for level, (coarse, fine) in HIERARCHIES.items()]
    cube = _finest(star).groupingSets(sets, *LABELS).agg(*levels, *merge_parts(PARTS))
    return cube.select(*HIERARCHIES, *LABELS, F.col("n").cast("long").alias("lines"), *profit_columns(items=False),
                       rounded_micros("price_m").alias("unit_revenue"),
                       F.col("converted").cast("double").alias("converted_revenue"))


def publish_profit_cube(star: Star, target: str) -> DataFrame:
    """Write the cube to ``target``, in place of an earlier one, and return what was written.

    Every combination of levels is a folder of its own, so a look-up reads no other.
    """
    cube = profit_cube(star)
    cube.hint("rebalance", *HIERARCHIES).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *HIERARCHIES).parquet(target)
    return star.order_lines.sparkSession.read.schema(cube.schema).parquet(target).select(*cube.columns)


def look_up(cube: DataFrame, product_level: int = 0, buyer_level: int = 0, time_level: int = 0, **labels) -> DataFrame:
    """The cube's rows of one combination of levels, narrowed to the given labels.

    ``look_up(cube, 2, 1, subcategoryname="Laptops")`` splits a subcategory by
    buyer country.  Labels that the levels don't use are left out.
    """
    levels = {"product_level": product_level, "buyer_level": buyer_level, "time_level": time_level}
    used = [label for level, n in levels.items() for label in HIERARCHIES[level][:n]]
    if unused := set(labels) - set(used):
        raise ValueError(f"not in use at these levels: {', '.join(sorted(unused))}")
    for name, value in (levels | labels).items():
        cube = cube.where(F.col(name).eqNullSafe(F.lit(value)))
    return cube.select(*used, *[c for c in cube.columns if c not in LABELS and c not in HIERARCHIES])
