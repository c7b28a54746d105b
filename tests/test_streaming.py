"""Streaming jobs: stopping and restarting between arrivals loses and repeats nothing.

The feed is landed in several files by arrival year; the stream first sees
only the early files, stops, and is restarted after the rest arrive.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of
from tests.star_builder import frame
from tillroll.plans import revenue
from tillroll.sources.tables import table_path
from tillroll.streaming import jobs as streams
from tillroll.streaming.feed import committed_versions


@pytest.fixture(scope="module")
def landed(spark, small, tmp_path_factory):
    """The smallest feed split into one landing file per arrival year."""
    base = tmp_path_factory.mktemp("landing")
    years = sorted(r.y for r in small.order_lines.select(F.year("loaded_at").alias("y")).distinct().collect())
    files = []
    for i, year in enumerate(years):
        part = small.order_lines.where(F.year("loaded_at") == year).coalesce(1)
        out = str(base / f"year={year}")
        part.write.parquet(out)
        name = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        files.append((os.path.join(out, name), f"{i:03d}-{year}.parquet"))
    return files


def _land(files, folder, upto):
    os.makedirs(folder, exist_ok=True)
    for src, name in files[:upto]:
        dst = os.path.join(folder, name)
        if not os.path.exists(dst):
            os.link(src, dst)


def _run_twice(landed, tmp_path, job):
    folder = str(tmp_path / "feed")
    target = str(tmp_path / "out")
    half = len(landed) // 2
    _land(landed, folder, half)
    job(folder, target)
    _land(landed, folder, len(landed))
    first = job(folder, target)
    again = job(folder, target)          # nothing new: a rerun changes nothing
    assert_same_rows(rows_of(first), rows_of(again))
    return first


def test_store_daily_profit_stream_equals_batch(spark, small, landed, tmp_path):
    got = _run_twice(landed, tmp_path, lambda src, out: streams.stream_store_daily_profit(
        spark, src, out, max_files_per_trigger=1))
    from tillroll.operators.measures import with_line_measures
    batch = (with_line_measures(small.lines()).groupBy("storekey", "orderdate")
             .agg(F.count(F.lit(1)).alias("lines"), (F.sum("revenue_c") / 100).alias("revenue"),
                  (F.sum("profit_c") / 100).alias("profit")))
    assert_same_rows(rows_of(got), rows_of(batch))


def test_margin_band_stream_equals_batch(spark, small, landed, tmp_path):
    got = _run_twice(landed, tmp_path, lambda src, out: streams.stream_margin_band_counts(
        spark, src, out, max_files_per_trigger=1))
    assert_same_rows(rows_of(got), rows_of(revenue.margin_band_distribution(small)))
    # One file per micro-batch; each of the two runs keeps only its last two versions.
    sink = str(tmp_path / "out" / "totals")
    kept = sorted(int(name[2:]) for name in os.listdir(sink) if name.startswith("v="))
    half, total = len(landed) // 2, len(landed)
    assert kept == [half - 2, half - 1, total - 2, total - 1]
    assert committed_versions(spark, sink) == list(range(total))


def test_late_arrivals_count_every_distinct_row(spark, small, landed, tmp_path):
    got = _run_twice(landed, tmp_path, lambda src, out: streams.stream_late_arrivals(
        spark, src, out, max_files_per_trigger=1))
    total = sum(r.on_time_rows + r.late_rows for r in got.collect())
    assert total == small.order_lines.distinct().count()


def test_windowed_revenue_drops_rows_after_the_close(spark, small, landed, tmp_path):
    got = _run_twice(landed, tmp_path, lambda src, out: streams.stream_windowed_daily_revenue(
        spark, src, out, max_files_per_trigger=1))
    rows = small.order_lines.distinct()
    late = rows.where(F.col("loaded_at") >= F.to_utc_timestamp(F.date_add("orderdate", 3).cast("timestamp"), "UTC"))
    assert sum(r.dropped_rows for r in got.collect()) == late.count()


def test_stream_buyers_estimate_within_five_percent(spark, small, landed, tmp_path):
    got = _run_twice(landed, tmp_path, lambda src, out: streams.stream_approx_buyers_by_store_country(
        spark, src, small.stores, out, max_files_per_trigger=1))
    st = small.stores.select("storekey", "countryname")
    exact = {r.countryname: r.n for r in small.order_lines.join(st, "storekey").groupBy("countryname")
             .agg(F.count_distinct("customerkey").alias("n")).collect()}
    est = {r.countryname: r.estimated_buyers for r in got.collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_single_file_feed_is_streamed(spark, small, tmp_path):
    import tests.conftest as c
    got = streams.stream_margin_band_counts(spark, table_path(c.sample("sf0.001"), "order_lines"),
                                            str(tmp_path / "bands"))
    assert_same_rows(rows_of(got), rows_of(revenue.margin_band_distribution(small)))


def test_corrections_count_once_when_the_bucket_width_changes(spark, tmp_path):
    folder, target = str(tmp_path / "feed"), str(tmp_path / "out")

    def arrive(hour, price):
        frame(spark, "order_lines", [{
            "orderkey": 5000, "linenumber": 0, "orderdate": dt.date(2020, 1, 1), "quantity": 1, "netprice": price,
            "loaded_at": dt.datetime(2020, 1, 1, hour)}]).coalesce(1).write.mode("append").parquet(folder)

    arrive(1, 10.0)
    streams.stream_windowed_daily_revenue(spark, folder, target, width=512)
    arrive(2, 12.0)
    assert [tuple(r) for r in streams.stream_windowed_daily_revenue(spark, folder, target).collect()] == [
        (dt.date(2020, 1, 1), 1, 12.0, 0)]
