"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time (dates and timestamps are
# stored in UTC), adaptive execution with skew-join splitting, and no web UI.
# The per-key limit for ``row_number() = 1`` filters stays on (Spark's
# default threshold, pinned here): it keeps the latest row of every key in
# each map partition before the shuffle, so a key whose copies make up a
# large share of the feed reaches the reducer as one row per map task.
SESSION_DEFAULTS = {
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tillroll", extra: dict | None = None) -> SparkSession:
    """Return a session with the package defaults.

    On a cluster the master and the shuffle width come from the deployment;
    pass them only for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at storage every executor can
    reach, and it is required there: a folder on one machine would not
    survive the loss of that machine.  Only a local session without the
    setting gets a fresh scratch folder, registered so that
    ``DataFrame.checkpoint()`` works there too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tillroll-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder path under the checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{os.getpid()}-{os.urandom(4).hex()}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder through the Hadoop file system that holds it (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
