"""Version handling for the order line feed.

The feed delivers every version of an order line: exact repeats, and
corrections that reuse the natural key ``(orderkey, linenumber)`` with a
later ``loaded_at``.  The current line is the version with the latest
``loaded_at``; rows equal in key and ``loaded_at`` are copies, so any one of
them will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.schemas import LINE_KEY

_VERSION = "_version_rank"


def latest_per_key(df: DataFrame, keys=LINE_KEY, *order_cols: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``order_cols`` (``loaded_at`` unless given).

    Planned as a window with Spark's per-key group limit: each map
    partition first keeps only its latest row per key (a sort and a partial
    limit, no shuffle), then one hash shuffle on the key and a final limit.
    A key delivered many times, even a third of the feed, therefore sends at
    most one row per map task to its reducer.  The result is always one
    whole delivered row, and because the window needs only the columns that
    later steps read, Catalyst prunes the rest at the scan.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order_cols or ("loaded_at",)])
    return (df.withColumn(_VERSION, F.row_number().over(w))
              .where(F.col(_VERSION) == 1)
              .drop(_VERSION))


def current_lines(order_lines: DataFrame) -> DataFrame:
    """The current version of every order line (latest ``loaded_at`` per key)."""
    return latest_per_key(order_lines, LINE_KEY, "loaded_at")
