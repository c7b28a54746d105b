"""Line versions that a micro-batch supersedes, for retracting old contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.versions import latest_per_key
from tillroll.plans.loading import BUCKET_WIDTH, touched_buckets
from tillroll.sources.schemas import LINE_COLUMNS, LINE_KEY


def superseded(spark: SparkSession, batch: DataFrame, keyed_table: str,
               width: int = BUCKET_WIDTH) -> tuple[DataFrame, DataFrame | None]:
    """Split a batch against the keyed table of current versions.

    Returns ``(incoming, outgoing)``: the batch's versions that become
    current (later than what is stored, or new keys), and the stored
    versions they replace.  Exact repeats and stale rows appear in
    neither.  Only the touched key buckets of the stored table are read.
    """
    new = latest_per_key(batch.select(*LINE_COLUMNS), LINE_KEY, "loaded_at")
    stored = touched_buckets(spark, batch, keyed_table, width)
    if stored is None:
        return new, None
    old = (stored.join(new.select(*LINE_KEY), list(LINE_KEY), "left_semi")
           .select(*[F.col(c).alias(f"old_{c}") for c in LINE_COLUMNS]))
    cond = [new[k] == old[f"old_{k}"] for k in LINE_KEY]
    paired = new.join(old, cond, "left")
    wins = paired.where(F.col("old_loaded_at").isNull() | (F.col("loaded_at") > F.col("old_loaded_at")))
    incoming = wins.select(*LINE_COLUMNS)
    outgoing = (wins.where(F.col("old_loaded_at").isNotNull())
                .select(*[F.col(f"old_{c}").alias(c) for c in LINE_COLUMNS]))
    return incoming, outgoing


def signed(incoming: DataFrame, outgoing: DataFrame | None, contribution) -> DataFrame:
    """``contribution(rows)`` of incoming rows with sign +1 and of outgoing rows with sign -1."""
    plus = contribution(incoming).withColumn("sign", F.lit(1))
    if outgoing is None:
        return plus
    return plus.unionByName(contribution(outgoing).withColumn("sign", F.lit(-1)))
