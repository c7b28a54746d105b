"""Batch jobs that write: resuming after a stop, CSV round trip, keyed merge."""

from __future__ import annotations

import os

import pytest

from tests.conftest import rows_of, sample
from tillroll import jobs
from tillroll.plans import reports, revenue


def test_csv_export_round_trip_keeps_text_exactly(spark, odd, tmp_path):
    report = revenue.category_profitability(odd)
    back = reports.export_report_csv(spark, report, str(tmp_path / "csv"))
    expected = {r.categoryname: r for r in report.collect()}
    got = {r.categoryname: r for r in back.collect()}
    assert set(got) == set(expected)
    assert any(name.endswith(" ") for name in got) and any("," in name for name in got)
    for name, r in got.items():
        e = expected[name]
        assert r.total_items == str(e.total_items)
        assert float(r.total_revenue) == e.total_revenue and float(r.total_profit) == e.total_profit
        assert (r.avg_margin is None) == (e.avg_margin is None)
    first = open(next((tmp_path / "csv").glob("part-*.csv"))).readline()
    assert first.startswith('"categoryname","total_items"')


def test_run_all_reports_resumes_and_counts_rows(spark, small, tmp_path):
    target = str(tmp_path / "all")
    subset = dict(list(reports.REPORTS.items())[:3])
    reports.run_all_reports(spark, small, target, reports=subset)      # a run stopped early
    log = {r.report: r.row_count for r in reports.run_all_reports(spark, small, target).collect()}
    assert set(log) == set(reports.REPORTS)
    for name, fn in reports.REPORTS.items():
        assert log[name] == fn(small).count()


def test_a_failed_report_is_not_logged_and_a_rerun_finishes_it(spark, small, tmp_path):
    target = str(tmp_path / "failing")
    subset = dict(list(reports.REPORTS.items())[:4])

    def broken(star):
        raise RuntimeError("report failed")

    with pytest.raises(RuntimeError):
        reports.run_all_reports(spark, small, target, reports={**subset, "broken": broken}, parallelism=3)
    logged = set(reports._committed(spark, f"{target}/_committed"))
    assert "broken" not in logged
    log = {r.report: r.row_count for r in reports.run_all_reports(spark, small, target, reports=subset).collect()}
    assert set(log) == set(subset)
    for name, fn in subset.items():
        assert log[name] == fn(small).count()


def test_csv_keeps_null_line_breaks_and_quotes(spark, tmp_path):
    rows = [("a\nb", None), (' x "q", ', "é "), (None, '""')]
    df = spark.createDataFrame(rows, "a string, b string")
    reports.export_csv(df, str(tmp_path / "csv"))
    assert sorted(map(str, map(tuple, reports.read_csv_text(spark, str(tmp_path / "csv"), df.columns).collect()))) == sorted(
        map(str, rows))
    reports.export_csv(df.union(spark.createDataFrame([("", None)], df.schema)), str(tmp_path / "apart"), null_text="\\N")
    back = reports.read_csv_text(spark, str(tmp_path / "apart"), df.columns, null_text="\\N")
    assert ("", None) in [tuple(r) for r in back.collect()]


def test_jobs_go_on_in_a_folder_of_the_caller(spark, tmp_path):
    target = str(tmp_path / "bands")
    first = rows_of(jobs.stream_margin_band_counts(spark, sample("sf0.001"), target))
    files = {f for f in (tmp_path / "bands" / "_checkpoint" / "commits").iterdir()}
    assert rows_of(jobs.stream_margin_band_counts(spark, sample("sf0.001"), target)) == first
    assert {f for f in (tmp_path / "bands" / "_checkpoint" / "commits").iterdir()} == files
