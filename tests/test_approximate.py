"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.operators.measures import with_line_measures
from tillroll.plans import approximate, stores


def test_buyers_by_store_country_within_five_percent(medium):
    est = {r.countryname: r.estimated_buyers for r in approximate.approx_buyers_by_store_country(medium).collect()}
    st = medium.stores.select("storekey", "countryname")
    exact = {r.countryname: r.n for r in medium.lines().join(st, "storekey").groupBy("countryname")
             .agg(F.count_distinct("customerkey").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_monthly_buyers_within_five_percent(medium):
    got = approximate.approx_monthly_buyers(medium).collect()
    exact = {r.month: (r.n, r.lines) for r in medium.lines().groupBy(F.trunc("orderdate", "month").alias("month"))
             .agg(F.count_distinct("customerkey").alias("n"), F.count(F.lit(1)).alias("lines")).collect()}
    assert len(got) == len(exact)
    for r in got:
        n, lines = exact[r.month]
        assert r.lines == lines and abs(r.estimated_buyers - n) <= 0.05 * n


def test_geoarea_reach_matches_exact_report_within_five_percent(medium):
    exact = {r.geoareakey: r for r in stores.geoarea_reach(medium).collect()}
    for r in approximate.approx_geoarea_reach(medium).collect():
        e = exact[r.geoareakey]
        assert r.store_sales_profit == e.store_sales_profit
        if e.total_customers is None:
            assert r.estimated_buyers is None
        else:
            assert abs(r.estimated_buyers - e.total_customers) <= 0.05 * e.total_customers


def test_profit_quantiles_within_rank_error(medium):
    profits = sorted(r.p for r in with_line_measures(medium.lines()).where(F.col("profit_c").isNotNull())
                     .select((F.col("profit_c") / 100).alias("p")).collect())
    n = len(profits)
    got = approximate.approx_profit_quantiles(medium).orderBy("probability").collect()
    assert [r.probability for r in got] == list(approximate.PROBABILITIES)
    last = None
    for r in got:
        lo = sum(1 for p in profits if p < r.profit)
        hi = sum(1 for p in profits if p <= r.profit)
        assert hi > lo, "value must occur"
        target = r.probability * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n
        assert last is None or r.profit >= last
        last = r.profit


def test_top_products_report_every_heavy_product(odd):
    lines = odd.lines()
    n = lines.count()
    exact = {r.productkey: r.c for r in lines.groupBy("productkey").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.productkey: r.estimated_lines for r in approximate.approx_top_products(odd).collect()}
    for key, c in exact.items():
        if key is not None and c >= 0.01 * n:
            assert key in got
        if key in got:
            assert c >= 0.009 * n and abs(got[key] - c) <= 0.001 * n
    assert None not in got
