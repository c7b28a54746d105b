"""Streaming reads of the order line feed and exactly-once sinks.

Sinks are written from ``foreachBatch`` and keyed by the micro-batch id:
a batch that is replayed after a failure finds its output already
committed and skips it, so a restart never applies a batch twice.  Small
result tables (totals per day, per band, per country) are kept as one
version per committed batch, ``<sink>/v=<batch id>``, with a log of
committed ids in ``<sink>/_log``; readers take the latest logged version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.loading import read_if_present
from tillroll.session import remove_folder
from tillroll.sources.schemas import ORDER_LINES


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The order line feed at ``path`` as a stream with the fixed schema.

    ``path`` is normally a landing folder that receives new Parquet files;
    a single local file is streamed by watching its folder for that name.
    """
    reader = spark.readStream.schema(ORDER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if "://" not in path and os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path)


def drain(writer, checkpoint: str) -> None:
    """Run a stream until all input available now is processed, then return.

    Progress lives in ``checkpoint``: running again later resumes after the
    last committed micro-batch and picks up only files that arrived since.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def committed_versions(spark: SparkSession, sink: str) -> list[int]:
    log = read_if_present(spark, f"{sink}/_log")
    if log is None:
        return []
    return sorted(r["batch_id"] for r in log.select("batch_id").distinct().collect())


def latest_version(spark: SparkSession, sink: str) -> DataFrame | None:
    """The newest committed version of a versioned sink, or None before the first batch."""
    versions = committed_versions(spark, sink)
    if not versions:
        return None
    return spark.read.parquet(f"{sink}/v={versions[-1]}")


def commit_version(spark: SparkSession, sink: str, batch_id: int, build) -> bool:
    """Write ``build(previous)`` as version ``batch_id`` unless it is already committed.

    ``previous`` is the latest committed version before this batch (or None).
    Returns False when the batch had been committed before (a replay).
    """
    versions = committed_versions(spark, sink)
    if batch_id in versions:
        return False
    earlier = [v for v in versions if v < batch_id]
    previous = spark.read.parquet(f"{sink}/v={earlier[-1]}") if earlier else None
    build(previous).write.mode("overwrite").parquet(f"{sink}/v={batch_id}")
    (spark.createDataFrame([(batch_id,)], "batch_id BIGINT").coalesce(1)
     .write.mode("append").parquet(f"{sink}/_log"))
    return True


def unix_micros_at_day(date_col, days: int = 0):
    """Microseconds since the epoch at UTC midnight starting ``date + days``."""
    return (F.unix_date(date_col).cast("long") + days) * 86_400_000_000


class RunVersions:
    """A versioned sink as written by one run of a stream.

    Commits go through :func:`commit_version`.  Versions written by this run
    are removed once ``keep`` newer ones exist, so a long-running stream
    does not keep a full copy of its totals per micro-batch; a reader of the
    newest version always finds it, and versions left by earlier runs are
    never touched.
    """

    def __init__(self, spark: SparkSession, sink: str, keep: int = 2):
        self.spark, self.sink, self.keep = spark, sink, max(1, keep)
        self.written: list[int] = []

    def commit(self, batch_id: int, build) -> bool:
        if not commit_version(self.spark, self.sink, batch_id, build):
            return False
        self.written.append(batch_id)
        while len(self.written) > self.keep:
            remove_folder(self.spark, f"{self.sink}/v={self.written.pop(0)}")
        return True
