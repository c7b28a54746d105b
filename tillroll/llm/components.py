"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored


def _stars(links: DataFrame, small: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest node around it.

    The large star moves a node's larger neighbours, the small star its
    smaller ones and the node itself.
    """
    both = links if small else links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")).withColumn(
        "least", F.least("node", "least"))
    around = both.join(least, both["high"] == least["node"])
    moved = around.select(F.col("low").alias("high"), F.col("least").alias("low"), "node")
    if small:
        moved = moved.select("high", "low").unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
    else:
        moved = moved.where("high > node").select("high", "low")
    return moved.where("low < high").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node but the smallest of each component.

    ``links`` has the columns ``low < high``; a component is named by its
    smallest node.  Large and small stars alternate until nothing changes,
    which takes a number of rounds logarithmic in the graph's size.
    """
    links = stored(links.where("low < high").distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
        links = stored(_stars(_stars(links, small=False), small=True), "links")
