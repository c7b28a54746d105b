"""Streaming jobs over the order line feed.

Every job reads the feed with its fixed schema, keeps its progress in a
checkpoint folder and writes through an idempotent ``foreachBatch`` sink,
so it can be stopped at any point and started again without losing or
repeating rows.  Jobs that must withdraw a corrected line's earlier
contribution keep the current version of every line in a keyed table
(``<target>/lines``, partitioned by order-key range): each batch is split
into the versions it makes current and the stored ones they replace, and
the difference is added to the totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.bands import margin_band
from tillroll.functions.money import cents_to_amount, line_profit_cents, line_revenue_cents
from tillroll.plans.loading import BUCKET_WIDTH, open_keyed_table, upsert_keyed_table
from tillroll.sources.schemas import LINE_COLUMNS
from tillroll.streaming.changes import signed, superseded
from tillroll.streaming.feed import RunVersions, drain, latest_version, read_feed_stream, unix_micros_at_day

LATE_AFTER_DAYS = 3


def _paths(target: str) -> dict:
    return {"lines": f"{target}/lines", "totals": f"{target}/totals",
            "checkpoint": f"{target}/_checkpoint"}


# --- keyed upsert ---------------------------------------------------------------

def stream_order_lines_upsert(spark: SparkSession, source: str, target: str,
                              width: int = BUCKET_WIDTH, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``<target>/lines`` holding the latest version of every line as the feed streams in.

    A row replaces the stored one only if its ``loaded_at`` is later, so late
    or replayed rows never undo a newer version, and applying a batch twice
    changes nothing.
    """
    paths = _paths(target)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed_table(spark, batch, paths["lines"], width)

    stream = read_feed_stream(spark, source, max_files_per_trigger)
    drain(stream.writeStream.foreachBatch(apply), paths["checkpoint"])
    return spark.read.parquet(paths["lines"]).select(*LINE_COLUMNS)


# --- totals with retraction -------------------------------------------------------

def _retracting_stream(spark: SparkSession, source: str, target: str, contribution, merge,
                       width: int, max_files_per_trigger: int | None) -> None:
    """Run a stream whose totals are ``merge(previous, signed contributions)`` per batch."""
    paths = _paths(target)
    sink = RunVersions(spark, paths["totals"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        stored_width = open_keyed_table(spark, paths["lines"], width)
        incoming, outgoing = superseded(spark, batch, paths["lines"], stored_width)
        delta = signed(incoming, outgoing, contribution)
        # Totals first, keyed by batch id; the idempotent line upsert second.
        sink.commit(batch_id, lambda previous: merge(previous, delta))
        upsert_keyed_table(spark, batch, paths["lines"], width)

    stream = read_feed_stream(spark, source, max_files_per_trigger)
    drain(stream.writeStream.foreachBatch(apply), paths["checkpoint"])


def _merge_sums(keys, sums, keep):
    def merge(previous: DataFrame | None, delta: DataFrame) -> DataFrame:
        signed_delta = delta.select(*keys, *[(F.col(c) * F.col("sign")).alias(c) for c in sums])
        rows = signed_delta if previous is None else previous.select(*keys, *sums).unionByName(signed_delta)
        merged = rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
        return merged.where(keep)
    return merge


def stream_store_daily_profit(spark: SparkSession, source: str, target: str, width: int = BUCKET_WIDTH,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Per store and order day: current lines, revenue and profit, kept up to date as lines stream in.

    A correction withdraws its earlier version from that version's store
    and day.  NULL-valued measures are counted apart so a day whose lines
    all lack a value reports NULL rather than 0.
    """
    def contribution(rows: DataFrame) -> DataFrame:
        rev, prof = line_revenue_cents(), line_profit_cents()
        return rows.select("storekey", "orderdate", F.lit(1).alias("lines"),
                           F.coalesce(rev, F.lit(0)).alias("revenue_c"),
                           rev.isNotNull().cast("long").alias("revenue_n"),
                           F.coalesce(prof, F.lit(0)).alias("profit_c"),
                           prof.isNotNull().cast("long").alias("profit_n"))

    merge = _merge_sums(["storekey", "orderdate"], ["lines", "revenue_c", "revenue_n", "profit_c", "profit_n"],
                        F.col("lines") != 0)
    _retracting_stream(spark, source, target, contribution, merge, width, max_files_per_trigger)
    return store_daily_profit_result(spark, target)


def store_daily_profit_result(spark: SparkSession, target: str) -> DataFrame:
    totals = latest_version(spark, _paths(target)["totals"])
    return totals.select(
        "storekey", "orderdate", F.col("lines").cast("long"),
        F.when(F.col("revenue_n") > 0, cents_to_amount("revenue_c")).alias("revenue"),
        F.when(F.col("profit_n") > 0, cents_to_amount("profit_c")).alias("profit"))


def stream_margin_band_counts(spark: SparkSession, source: str, target: str, width: int = BUCKET_WIDTH,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines per margin band, kept current as lines stream in; a correction moves its line."""
    def contribution(rows: DataFrame) -> DataFrame:
        band = margin_band(line_revenue_cents(), line_profit_cents())
        return rows.select(band.alias("margin_band"), F.lit(1).alias("item_count"))

    merge = _merge_sums(["margin_band"], ["item_count"], F.col("item_count") != 0)
    _retracting_stream(spark, source, target, contribution, merge, width, max_files_per_trigger)
    totals = latest_version(spark, _paths(target)["totals"])
    return totals.select("margin_band", F.col("item_count").cast("long"))


# --- event-time jobs ---------------------------------------------------------------

def _late(days: int = LATE_AFTER_DAYS):
    """True when a row arrived at or after UTC midnight starting ``orderdate + days``."""
    return F.unix_micros(F.col("loaded_at")) >= unix_micros_at_day(F.col("orderdate"), days)


def _distinct_rows(stream: DataFrame) -> DataFrame:
    """Drop exact repeats; rows equal in key and ``loaded_at`` are copies.

    Every key is remembered for good: a watermark would discard rows of files
    that land late.
    """
    return stream.dropDuplicates(["orderkey", "linenumber", "loaded_at"])


def stream_late_arrivals(spark: SparkSession, source: str, target: str,
                         days: int = LATE_AFTER_DAYS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per order day: distinct rows that arrived on time and late, and the longest delay in days."""
    paths = _paths(target)
    sink = RunVersions(spark, paths["totals"])
    rows = _distinct_rows(read_feed_stream(spark, source, max_files_per_trigger))
    delay_days = (F.floor(F.unix_micros(F.col("loaded_at")) / 86_400_000_000).cast("long")
                  - F.unix_date(F.col("orderdate")))
    counts = rows.groupBy("orderdate").agg(
        F.count_if(~_late(days)).alias("on_time_rows"),
        F.count_if(_late(days)).alias("late_rows"),
        F.max(delay_days).cast("int").alias("max_delay_days"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        sink.commit(batch_id, lambda previous: batch)

    drain(counts.writeStream.outputMode("complete").foreachBatch(apply), paths["checkpoint"])
    return latest_version(spark, paths["totals"]).select(
        "orderdate", F.col("on_time_rows").cast("long"), F.col("late_rows").cast("long"), "max_delay_days")


def stream_windowed_daily_revenue(spark: SparkSession, source: str, target: str,
                                  close_after_days: int = LATE_AFTER_DAYS,
                                  width: int = BUCKET_WIDTH,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily line revenue where each order day's window closes ``close_after_days`` after it starts.

    A row counts only if it arrived before its order day's window closed;
    among a line's accepted versions the latest counts.  Rows arriving after
    the close are dropped and counted per day.
    """
    paths = _paths(target)
    sink = RunVersions(spark, paths["totals"])
    rows = _distinct_rows(read_feed_stream(spark, source, max_files_per_trigger))
    window_end = unix_micros_at_day(F.col("orderdate"), close_after_days)
    marked = rows.withColumn("accepted", F.unix_micros(F.col("loaded_at")) < window_end)

    def contribution(lines: DataFrame) -> DataFrame:
        rev = line_revenue_cents()
        return lines.select("orderdate", F.lit(1).alias("lines"), F.coalesce(rev, F.lit(0)).alias("revenue_c"),
                            rev.isNotNull().cast("long").alias("revenue_n"), F.lit(0).alias("dropped_rows"))

    merge = _merge_sums(["orderdate"], ["lines", "revenue_c", "revenue_n", "dropped_rows"],
                        (F.col("lines") != 0) | (F.col("dropped_rows") != 0))

    def apply(batch: DataFrame, batch_id: int) -> None:
        accepted = batch.where(F.col("accepted")).select(*LINE_COLUMNS)
        stored_width = open_keyed_table(spark, paths["lines"], width)
        incoming, outgoing = superseded(spark, accepted, paths["lines"], stored_width)
        dropped = (batch.where(~F.col("accepted"))
                   .select("orderdate", F.lit(0).alias("lines"), F.lit(0).cast("long").alias("revenue_c"),
                           F.lit(0).cast("long").alias("revenue_n"), F.lit(1).alias("dropped_rows"),
                           F.lit(1).alias("sign")))
        delta = signed(incoming, outgoing, contribution).unionByName(dropped)
        sink.commit(batch_id, lambda previous: merge(previous, delta))
        upsert_keyed_table(spark, accepted, paths["lines"], width)

    drain(marked.writeStream.foreachBatch(apply), paths["checkpoint"])
    totals = latest_version(spark, paths["totals"])
    return totals.select("orderdate", F.col("lines").cast("long"),
                         F.when(F.col("revenue_n") > 0, cents_to_amount("revenue_c")).alias("revenue"),
                         F.col("dropped_rows").cast("long"))


def stream_approx_buyers_by_store_country(spark: SparkSession, source: str, stores: DataFrame, target: str,
                                          lg_k: int = 14, max_files_per_trigger: int | None = None) -> DataFrame:
    """Estimated distinct buyers per store country over every streamed row.

    The per-country HyperLogLog sketches are the stream's aggregation state,
    kept in the checkpoint, so a restart resumes them instead of recounting.
    """
    paths = _paths(target)
    sink = RunVersions(spark, paths["totals"])
    rows = read_feed_stream(spark, source, max_files_per_trigger).select("storekey", "customerkey")
    sketches = (rows.join(stores.select("storekey", "countryname"), "storekey")
                .groupBy("countryname").agg(F.hll_sketch_agg("customerkey", lg_k).alias("sketch")))

    def apply(batch: DataFrame, batch_id: int) -> None:
        sink.commit(batch_id, lambda previous: batch)

    drain(sketches.writeStream.outputMode("complete").foreachBatch(apply), paths["checkpoint"])
    return latest_version(spark, paths["totals"]).select(
        "countryname", F.hll_sketch_estimate("sketch").cast("double").alias("estimated_buyers"))
