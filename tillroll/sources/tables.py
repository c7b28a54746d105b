"""Readers for the delivered tables and the ``Star`` bundle."""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one delivered table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Star:
    """The retail star: the order line feed and its five reference tables.

    ``order_lines`` is the feed as delivered (every version of every line).
    Reports use :meth:`lines`, the current version of each line, which is
    derived once per bundle; ``with_current`` swaps in a table that was
    already reduced (for example the clean table written by a load job).
    """

    order_lines: DataFrame
    shoppers: DataFrame
    products: DataFrame
    stores: DataFrame
    calendar_days: DataFrame
    fx_rates: DataFrame
    current: DataFrame | None = None

    def lines(self) -> DataFrame:
        if self.current is not None:
            return self.current
        from tillroll.operators.versions import current_lines
        return current_lines(self.order_lines)

    def with_current(self, current: DataFrame) -> "Star":
        return replace(self, current=current)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_star(spark: SparkSession, root: str) -> Star:
    """Read the six tables stored under ``root``."""
    return Star(**{name: read_table(spark, root, name) for name in SCHEMAS})
