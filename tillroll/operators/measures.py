"""Decomposable line measures and their totals.

Reports sum per-line values in exact cents or micros.  Every measure here
is a sum or a count, so it can be computed partially (per customer, per
store, per product), shipped through a join, and merged again: the
pre-aggregation that keeps hot customers and the web store from skewing a
shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.bands import line_ratio
from tillroll.functions.money import (MICROS_PER_UNIT, cents_to_amount, line_cost_cents,
                                      line_profit_cents, line_revenue_cents, micros, micros_to_amount,
                                      micros_to_cents, unit_margin_micros)


def with_line_measures(lines: DataFrame) -> DataFrame:
    """Add exact per-line ``revenue_c``, ``cost_c``, ``profit_c`` (cents) and ``ratio``."""
    return (lines.withColumns({
        "revenue_c": line_revenue_cents(),
        "cost_c": line_cost_cents(),
        "profit_c": line_profit_cents(),
    }).withColumn("ratio", line_ratio("profit_c", "revenue_c")))


def with_unit_measures(lines: DataFrame) -> DataFrame:
    """Add exact per-unit ``price_m`` and ``margin_m`` (micros), quantity not applied."""
    return lines.withColumns({"price_m": micros("netprice"), "margin_m": unit_margin_micros()})


# Partial sums of the line measures.  ``n`` counts lines; ``ratio_sum`` and
# ``ratio_n`` carry the mean of line margins through a merge.
LINE_PARTS = ("n", "revenue_c", "cost_c", "profit_c", "ratio_sum", "ratio_n")


def line_parts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum("revenue_c").alias("revenue_c"),
        F.sum("cost_c").alias("cost_c"),
        F.sum("profit_c").alias("profit_c"),
        F.sum("ratio").alias("ratio_sum"),
        F.count("ratio").alias("ratio_n"),
    ]


def merge_parts(names=LINE_PARTS) -> list[Column]:
    """Merge partial sums (``count`` parts become sums of counts)."""
    return [F.sum(name).alias(name) for name in names]


def total_micros(name: str) -> Column:
    """Sum of a per-line micros column, as a decimal that no number of lines overflows.

    Whole units and the rest are summed apart, both in longs.  Add such
    totals up with a plain ``sum``.
    """
    units = F.call_function("div", F.col(name), F.lit(MICROS_PER_UNIT))
    whole = F.sum(units).cast("decimal(31,0)") * F.lit(MICROS_PER_UNIT).cast("decimal(7,0)")
    return (whole + F.sum(F.col(name) % MICROS_PER_UNIT)).cast("decimal(38,0)").alias(name)


def split_micros(name: str) -> list[Column]:
    """Sum of a per-line micros column as two longs, whole units and the rest.

    Cheaper than :func:`total_micros` where there are many groups; merge such
    parts with :func:`merged_micros`.
    """
    return [F.sum(F.call_function("div", F.col(name), F.lit(MICROS_PER_UNIT))).alias(f"{name}_units"),
            F.sum(F.col(name) % MICROS_PER_UNIT).alias(f"{name}_rest")]


def merged_micros(name: str) -> Column:
    """The total of parts made by :func:`split_micros`, as an exact decimal."""
    whole = F.sum(f"{name}_units").cast("decimal(31,0)") * F.lit(MICROS_PER_UNIT).cast("decimal(7,0)")
    return (whole + F.sum(f"{name}_rest")).cast("decimal(38,0)").alias(name)


def unit_parts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        total_micros("price_m"),
        total_micros("margin_m"),
        F.sum("quantity").alias("units"),
    ]


def profit_columns(items: bool = True, cost: bool = True, margin: bool = True) -> list[Column]:
    """Final report columns from merged line parts."""
    cols = []
    if items:
        cols.append(F.col("n").cast("long").alias("total_items"))
    cols.append(cents_to_amount("revenue_c").alias("total_revenue"))
    if cost:
        cols.append(cents_to_amount("cost_c").alias("total_cost"))
    cols.append(cents_to_amount("profit_c").alias("total_profit"))
    if margin:
        cols.append((F.col("ratio_sum") / F.col("ratio_n")).alias("avg_margin"))
    return cols


def rounded_micros(name: str) -> Column:
    """A micros sum rounded half away from zero to cents, as a double amount."""
    return cents_to_amount(micros_to_cents(F.col(name)))


def exact_micros(name: str) -> Column:
    """A micros sum as an unrounded double amount."""
    return micros_to_amount(F.col(name))
