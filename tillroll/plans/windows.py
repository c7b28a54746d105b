"""Per-buyer window reports: each line beside its buyer's mean, rank and running total.

Both reports return only the first ``limit`` lines in buyer order, but
their measures cover every line of those buyers.  A plain window
partitioned by buyer would shuffle the whole table and put a hot buyer in a
single task.  Instead:

1. the first ``limit`` lines come from a top-k (each partition keeps its
   own best ``limit`` rows, then one merge: no shuffle of the table); these
   at most ``limit`` rows are fetched once, like a scalar;
2. they are broadcast back, so the statistics for their buyers are
   computed by a broadcast join against all lines and a partial aggregate,
   which stays even when one buyer holds a third of all rows.

The joins match buyer keys null-safely: lines without a buyer form one
group, as in a window.  ``limit=None`` uses plain windows over all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import converted_value
from tillroll.sources.tables import Star


VALUE_INPUTS = ("quantity", "netprice", "exchangerate")


def _valued(star: Star, *extra) -> DataFrame:
    """Current lines with the columns the value needs; ``net`` is added where the rows are few."""
    return star.lines().select("orderkey", "linenumber", "customerkey", *extra, *VALUE_INPUTS)


def _with_net(df: DataFrame) -> DataFrame:
    return df.withColumn("net", converted_value()).drop(*VALUE_INPUTS)


def _first_lines(lines: DataFrame, order, limit: int) -> DataFrame:
    """The first ``limit`` lines in ``order``, fetched once and returned as a small local table."""
    first = lines.orderBy(*order).limit(limit)
    spark = lines.sparkSession
    return spark.createDataFrame(first.collect(), first.schema)


def customer_line_average(star: Star, limit: int | None = 10) -> DataFrame:
    """First lines by (buyer, order, line), each with its value and the buyer's mean line value."""
    lines = _valued(star)
    order = [F.asc_nulls_last("customerkey"), "orderkey", "linenumber"]
    if limit is None:
        w = Window.partitionBy("customerkey")
        return (_with_net(lines).withColumn("avg_net", F.avg("net").over(w)).orderBy(*order)
                .select("customerkey", "orderkey", "linenumber",
                        F.col("net").cast("double").alias("net_revenue"),
                        F.col("avg_net").cast("double").alias("avg_revenue_per_unit")))
    first = _with_net(_first_lines(lines, order, limit))
    buyers = first.select(F.col("customerkey").alias("buyer")).distinct()
    means = (_with_net(lines.join(F.broadcast(buyers), lines["customerkey"].eqNullSafe(buyers["buyer"])))
             .groupBy("buyer").agg(F.avg("net").alias("avg_net")))
    return (first.join(F.broadcast(means), first["customerkey"].eqNullSafe(means["buyer"]))
            .orderBy(*order)
            .select("customerkey", "orderkey", "linenumber",
                    F.col("net").cast("double").alias("net_revenue"),
                    F.col("avg_net").cast("double").alias("avg_revenue_per_unit")))


def customer_running_revenue(star: Star, limit: int | None = 10) -> DataFrame:
    """First lines by (buyer, order date descending), each with its value rank
    within the buyer and the buyer's running total up to its order date.

    The rank orders a buyer's lines by value descending (NULL first), ties by
    order and line; the running total covers every line dated on or before
    this one, so lines of one day share it.
    """
    lines = _valued(star, "orderdate")
    order = [F.asc_nulls_last("customerkey"), F.desc("orderdate"), "orderkey", "linenumber"]
    if limit is None:
        by_value = Window.partitionBy("customerkey").orderBy(
            F.desc_nulls_first("net"), "orderkey", "linenumber")
        by_date = (Window.partitionBy("customerkey").orderBy("orderdate")
                   .rangeBetween(Window.unboundedPreceding, Window.currentRow))
        ranked = _with_net(lines).withColumns({"row_rank": F.row_number().over(by_value),
                                    "running": F.sum("net").over(by_date)})
        return ranked.orderBy(*order).select(
            F.col("customerkey").alias("customer"), "orderdate",
            F.col("net").cast("double").alias("net_revenue"), F.col("row_rank").cast("int"),
            F.col("running").cast("double").alias("customer_runningtotal"))

    first = _with_net(_first_lines(lines, order, limit))
    t = first.select(*[F.col(c).alias(f"t_{c}") for c in first.columns])
    pairs = _with_net(lines.join(F.broadcast(t), lines["customerkey"].eqNullSafe(t["t_customerkey"])))
    ahead_by_key = ((F.col("orderkey") < F.col("t_orderkey"))
                    | ((F.col("orderkey") == F.col("t_orderkey"))
                       & (F.col("linenumber") < F.col("t_linenumber"))))
    ahead = (F.when(F.col("net").isNull() & F.col("t_net").isNull(), ahead_by_key)
             .when(F.col("net").isNull(), F.lit(True))
             .when(F.col("t_net").isNull(), F.lit(False))
             .when(F.col("net") > F.col("t_net"), F.lit(True))
             .when(F.col("net") == F.col("t_net"), ahead_by_key)
             .otherwise(F.lit(False)))
    stats = (pairs.groupBy("t_orderkey", "t_linenumber")
             .agg(F.count_if(ahead).alias("ahead"),
                  F.sum(F.when(F.col("orderdate") <= F.col("t_orderdate"), F.col("net"))).alias("running")))
    joined = t.join(stats, ["t_orderkey", "t_linenumber"])
    return (joined.orderBy(F.asc_nulls_last("t_customerkey"), F.desc("t_orderdate"),
                           "t_orderkey", "t_linenumber")
            .select(F.col("t_customerkey").alias("customer"), F.col("t_orderdate").alias("orderdate"),
                    F.col("t_net").cast("double").alias("net_revenue"),
                    (F.col("ahead") + 1).cast("int").alias("row_rank"),
                    F.col("running").cast("double").alias("customer_runningtotal")))
