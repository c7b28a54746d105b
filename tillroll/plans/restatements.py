"""How revenue changed after the fact, as late lines and corrections arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import utc_month
from tillroll.functions.money import cents_to_amount, line_revenue_cents
from tillroll.sources.schemas import LINE_KEY
from tillroll.sources.tables import Star


def revenue_changes(star: Star) -> DataFrame:
    """The feed as a log of changes: ``order_month, load_month, lines, revenue_c``.

    Every version of a line adds itself to its order month, and takes the
    version before it away from that one's.  The versions of a line come as one
    set from a partial aggregate, so a line delivered many times reaches its
    reducer as its different versions only.
    """
    versions = star.order_lines.select(*LINE_KEY, F.struct(
        "loaded_at", F.trunc("orderdate", "month").alias("order_month"),
        F.coalesce(line_revenue_cents(), F.lit(0)).alias("revenue_c")).alias("version"))
    per_line = versions.groupBy(*LINE_KEY).agg(F.array_sort(F.collect_set("version")).alias("versions"))

    def change(version, load, sign):
        return F.struct(version["order_month"].alias("order_month"), utc_month(load["loaded_at"]).alias("load_month"),
                        F.lit(sign).alias("lines"), (version["revenue_c"] * sign).alias("revenue_c"))

    added = F.transform("versions", lambda v: change(v, v, 1))
    replaced = F.transform(F.filter("versions", lambda _, i: i > 0),
                           lambda v, i: change(F.get("versions", i), v, -1))
    return per_line.select(F.explode(F.concat(added, replaced)).alias("change")).select("change.*")


def revenue_restatements(star: Star) -> DataFrame:
    """Lines and revenue of each order month as known at the end of each month that changed them."""
    changes = revenue_changes(star).groupBy("order_month", "load_month").agg(
        F.sum("lines").alias("lines"), F.sum("revenue_c").alias("revenue_c"))
    so_far = Window.partitionBy("order_month").orderBy("load_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return changes.select("order_month", "load_month", F.sum("lines").over(so_far).alias("lines_known"),
                          cents_to_amount(F.sum("revenue_c").over(so_far)).alias("revenue_known"),
                          cents_to_amount("revenue_c").alias("revenue_change")).orderBy("order_month", "load_month")
