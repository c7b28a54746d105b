"""Reading corpus tables and storing intermediate ones."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import remove_folder, scratch_path


_owned: list[str] | None = None


@contextmanager
def owned_tables(paths: list[str]) -> Iterator[None]:
    """Put the folders of all tables that :func:`stored` writes meanwhile on the caller's list."""
    global _owned
    before, _owned = _owned, paths
    try:
        yield
    finally:
        _owned = before


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps then survive the loss of executors and read only the columns
    they need.  The folder stays until its owner removes it with
    :func:`drop_tables`, or whoever clears the scratch space does.
    """
    path = scratch_path(rows.sparkSession, name)
    if _owned is not None:
        _owned.append(path)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def broadcast_if_small(table: DataFrame, most: int = 200_000) -> DataFrame:
    """A stored table of narrow rows, to be sent to all executors if it has no more than ``most`` rows."""
    return F.broadcast(table) if table.count() <= most else table


def drop_tables(spark: SparkSession, paths: list[str]) -> None:
    """Remove the tables on a list that :func:`owned_tables` filled, once nothing reads them any more."""
    while paths:
        remove_folder(spark, paths.pop())
