"""As-of joins: the latest known value at a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_known(rows: DataFrame, day: str, values: DataFrame, value_day: str, value: str,
                 keys: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with the latest ``value`` on or before their ``day``, and the day it is from.

    Both sides are merged in order of time and the last value seen is carried
    on, which takes one sort and no range join.  ``values`` hold one row per
    ``keys`` and day.  Without keys all rows pass through one task: use it for
    rows already reduced to days.  Adds ``value`` and ``value_day``, both NULL
    where nothing was known yet.
    """
    known = values.where(F.col(value).isNotNull()).select(
        *keys, F.col(value_day).alias("_at"), F.struct(F.col(value_day), F.col(value)).alias("_known"))
    asked = rows.select(*keys, F.col(day).alias("_at"), F.struct(*rows.columns).alias("_row"))
    merged = known.unionByName(asked, allowMissingColumns=True)
    # NULL rows sort first, so a value counts from its own day on.
    order = Window.partitionBy(*keys).orderBy("_at", F.col("_row").isNotNull())
    carried = merged.withColumn("_known", F.last("_known", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return carried.where(F.col("_row").isNotNull()).select("_row.*", f"_known.{value_day}", f"_known.{value}")
