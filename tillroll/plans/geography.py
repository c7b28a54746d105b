"""One spelling per country and state in the shopper table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import clean_label
from tillroll.sources.tables import Star

LABELS = ("countryfull", "statefull")


def _spellings(shoppers: DataFrame, column: str) -> DataFrame:
    """Every stored value of ``column`` with the spelling that most shoppers of its label have.

    Values are counted first, so text is cleaned once per different value.  A
    tie goes to the last spelling in code point order, whatever the row order.
    """
    values = shoppers.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("shoppers")).withColumn(
        "clean", clean_label(column)).withColumn("label", F.lower("clean"))
    forms = values.groupBy("label", "clean").agg(F.sum("shoppers").alias("shoppers"))
    chosen = forms.groupBy("label").agg(F.max(F.struct("shoppers", "clean"))["clean"].alias("spelling"))
    return values.join(chosen, "label").select(F.col(column).alias("stored"), "spelling")


def conformed_shoppers(star: Star) -> DataFrame:
    """All shoppers with one spelling per country and state; other columns and NULLs stay as they are.

    Case, surrounding white space and Unicode form don't make a new label;
    accents and inner spaces do.
    """
    shoppers = star.shoppers
    columns = shoppers.columns
    for column in LABELS:
        spellings = _spellings(star.shoppers, column)
        shoppers = shoppers.join(spellings, shoppers[column] == spellings["stored"], "left").withColumn(
            column, F.col("spelling")).select(*columns)
    return shoppers


def conform_shopper_geography(star: Star, target: str) -> DataFrame:
    """Write the conformed shopper table to ``target`` and return its keys, countries and states."""
    conformed_shoppers(star).write.mode("overwrite").parquet(target)
    return star.shoppers.sparkSession.read.parquet(target).select("customerkey", *LABELS)
