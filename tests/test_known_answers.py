"""Hand-made cases with known answers: large totals, constant columns, late files."""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from tests.test_streaming import _land, landed
from tillroll.functions.bands import guarded_margin
from tillroll.functions.money import micros_to_cents
from tillroll.functions.text import clean_code
from tillroll.operators.measures import rounded_micros, total_micros
from tillroll.operators.stats import least_squares, pearson
from tillroll.plans import quality
from tillroll.streaming import jobs as streams


def test_large_totals_round_exactly(spark):
    df = spark.createDataFrame([(20_000_000_000_014_999,), (-15_000,), (-14_999,), (None,)], "m long")
    assert [r[0] for r in df.select(micros_to_cents("m")).collect()] == [2_000_000_000_001, -2, -1, None]


def test_totals_beyond_a_long_stay_exact(spark):
    df = spark.createDataFrame([(1, 9_000_000_000_000_014_999), (1, 9_000_000_000_000_000_001), (1, None),
                                (2, -15_000), (2, None), (3, None)], "k int, m long")
    parts = df.groupBy("k", F.spark_partition_id().alias("part")).agg(total_micros("m"))
    totals = parts.groupBy("k").agg(F.sum("m").alias("m"))
    assert {r.k: r.m for r in totals.collect()} == {1: 18_000_000_000_000_015_000, 2: -15_000, 3: None}
    assert {r[0]: r[1] for r in totals.select("k", rounded_micros("m")).collect()} == {
        1: 18_000_000_000_000.02, 2: -0.02, 3: None}


def test_integrity_report_counts_calendar_gaps_as_the_coverage_does(odd):
    found = {(r.check_name, r.subject): r.violations for r in quality.integrity_report(odd).collect()}
    gaps = quality.calendar_coverage(odd).where("role = 'order'").agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]
    assert found["calendar", "order_lines.orderdate"] == found["foreign_key", "order_lines.orderdate"] == gaps
    assert found["exchange_rate", "order_lines.exchangerate"] == quality.exchange_rate_check(odd).count()


def test_constant_columns_have_no_correlation(spark):
    df = spark.createDataFrame([(5.0, 1.0), (5.0, 2.0)], "x double, y double")
    assert pearson(df, "x", "y").first().correlation is None
    assert least_squares(df, "y", "x").first().r2 is None


def test_zero_revenue_margin_is_zero_without_a_profit(spark):
    df = spark.createDataFrame([(None, 0), (None, 5), (1, 4)], "p long, r long")
    assert [r[0] for r in df.select(guarded_margin("p", "r")).collect()] == [0.0, None, 0.25]


def test_codes_lose_any_surrounding_white_space(spark):
    assert spark.createDataFrame([(" usd\t",)], "c string").select(clean_code("c")).first()[0] == "USD"


def test_files_landing_out_of_order_lose_no_rows(spark, small, landed, tmp_path):
    folder, target = str(tmp_path / "feed"), str(tmp_path / "out")
    for step in range(2):
        _land(landed[::-1], folder, len(landed) * (step + 1) // 2)
        got = streams.stream_late_arrivals(spark, folder, target, max_files_per_trigger=1)
    total = got.agg(F.sum(F.col("on_time_rows") + F.col("late_rows"))).first()[0]
    assert total == small.order_lines.dropDuplicates(["orderkey", "linenumber", "loaded_at"]).count()
