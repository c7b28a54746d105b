"""Ordering helpers: top rows per group with ties, and rank columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(df: DataFrame, group, order: Column, k: int = 1, rank_col: str = "_rank",
                  keep_rank: bool = False) -> DataFrame:
    """Rows whose rank within ``group`` by ``order`` is at most ``k``, ties kept.

    Rank is ``1 +`` the number of rows of the group strictly ahead, so every
    row tied at the cut stays.  Filtering on the rank lets Spark insert a
    partial group limit before the shuffle.  Meant for aggregated input
    whose groups are bounded (categories, cohorts).
    """
    groups = [group] if isinstance(group, (str, Column)) else list(group)
    w = Window.partitionBy(*groups).orderBy(order)
    ranked = df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)
    return ranked if keep_rank else ranked.drop(rank_col)


def rank_all(df: DataFrame, order: Column, rank_col: str) -> DataFrame:
    """Unpartitioned rank; only for small aggregated input (a dozen months, a few categories)."""
    return df.withColumn(rank_col, F.rank().over(Window.orderBy(order)).cast("int"))
