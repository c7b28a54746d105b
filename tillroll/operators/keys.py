"""Key and completeness checks on whole tables, one aggregate per table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_summary(df: DataFrame, table_name: str, keys) -> DataFrame:
    """One row: rows, rows with a NULL key part, distinct complete keys, extra rows.

    ``count(DISTINCT k1, k2)`` skips keys with a NULL part, which is exactly
    the count of distinct complete keys; Spark computes it with a partial
    aggregate on the key, so no key group is ever gathered in one place.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    stats = df.agg(F.count(F.lit(1)).alias("row_count"),
                   F.count_if(any_null).alias("null_keys"),
                   F.count_distinct(*[F.col(k) for k in keys]).alias("distinct_keys"))
    return stats.select(
        F.lit(table_name).alias("table_name"), "row_count", "null_keys", "distinct_keys",
        (F.col("row_count") - F.col("null_keys") - F.col("distinct_keys")).alias("extra_rows"))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table, column, rows and NULL count, from a single scan."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
    return wide.selectExpr(f"'{table_name}' AS table_name", "_rows AS row_count",
                           f"stack({len(cols)}, {pairs}) AS (column_name, null_count)") \
               .select("table_name", "column_name", "row_count", "null_count")
