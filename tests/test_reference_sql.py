"""Every report with reference SQL returns the same rows as that SQL.

Run on the odd sample (NULLs, repeated rows, corrected versions, orphan
keys, odd text) and on the smallest sample.
"""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, normalise, rows_of, sample, sort_key
from tillroll import jobs
from tillroll.plans.sql import available, reference_sql

SLOW = {"incremental_order_lines"}
NAMES = [n for n in available() if n not in SLOW]


def _compare(spark, name: str, root: str):
    report = getattr(jobs, name)(spark, root)
    con = duck(root)
    result = con.execute(reference_sql(name))
    columns = [d[0] for d in result.description]
    expected = sorted((tuple(normalise(v) for v in r) for r in result.fetchall()), key=sort_key)
    assert report.columns == columns
    assert_same_rows(rows_of(report), expected)


@pytest.mark.parametrize("name", NAMES)
def test_odd_sample(spark, name):
    _compare(spark, name, sample("odd"))


@pytest.mark.parametrize("name", NAMES)
def test_smallest_sample(spark, name):
    _compare(spark, name, sample("sf0.001"))


def test_incremental_load_matches_full_load(spark):
    _compare(spark, "incremental_order_lines", sample("sf0.001"))
