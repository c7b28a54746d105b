"""Hand-made rows with known answers: rounding, band edges, zero revenue,
ties, NULL ordering, versions and running totals.

All rows below are invented for the test.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.star_builder import calendar_rows, make_star
from tillroll.plans import  quality, revenue, stores, windows

T0 = dt.datetime(2021, 6, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2021, 6, 2, tzinfo=dt.timezone.utc)


def _line(orderkey, linenumber, orderdate, customerkey, storekey, productkey, quantity, netprice,
          unitcost, rate, loaded_at=T1):
    return {"orderkey": orderkey, "linenumber": linenumber, "orderdate": dt.date.fromisoformat(orderdate),
            "customerkey": customerkey, "storekey": storekey, "productkey": productkey,
            "quantity": quantity, "unitprice": netprice, "netprice": netprice, "unitcost": unitcost,
            "currencycode": "USD", "exchangerate": rate, "loaded_at": loaded_at}


LINES = [
    _line(1, 1, "2016-02-01", 1, 10, 1, 3, 1.005, 0.501, 1.0),
    _line(1, 2, "2016-02-01", 1, 10, 2, 1, 100.0, 75.0, 1.0),
    _line(2, 1, "2017-02-10", 1, 11, 1, 1, 100.0, 65.0, 1.0),
    _line(3, 1, "2015-03-05", 2, 10, 1, 1, 100.0, 25.0, 1.0),
    _line(3, 2, "2015-03-05", 2, 10, 2, 2, 100.0, 10.0, 1.0),
    _line(4, 1, "2020-07-01", 3, 99, 1, 1, 50.0, 50.0, 1.0),
    _line(5, 1, "2021-01-15", 4, 20, 3, 1, 10.0, 10.005, 0.9),
    _line(6, 1, "2021-01-16", 4, 30, 4, 1, 0.0, 5.0, 0.9),
]
# An earlier version of line (1, 2), superseded, and an exact repeat of (2, 1).
VERSIONS = [_line(1, 2, "2016-02-01", 1, 30, 2, 9, 500.0, 1.0, 1.0, loaded_at=T0), LINES[2]]

SHOPPERS = [
    {"customerkey": 1, "countryfull": "United States", "statefull": "California", "startdt": dt.date(1985, 12, 31)},
    {"customerkey": 2, "countryfull": "United States", "statefull": "California", "startdt": dt.date(1986, 1, 1)},
    {"customerkey": 3, "countryfull": "United States", "statefull": "California", "startdt": dt.date(1979, 6, 1)},
    {"customerkey": 4, "countryfull": "Germany", "statefull": "Berlin", "startdt": dt.date(2020, 12, 31)},
    {"customerkey": 5, "countryfull": "United States", "statefull": "Texas", "startdt": None},
]
PRODUCTS = [
    {"productkey": 1, "productname": "Tower", "categoryname": "Computers", "subcategoryname": "Desktops"},
    {"productkey": 2, "productname": "Lens", "categoryname": "Cameras ", "subcategoryname": "Parts"},
    {"productkey": 3, "productname": "Slate", "categoryname": "Computers", "subcategoryname": "Laptops"},
    {"productkey": 4, "productname": "Gift", "categoryname": "Toys, Gifts", "subcategoryname": "Samples"},
]
STORES = [
    {"storekey": 10, "geoareakey": 1, "countrycode": "US", "countryname": "United States", "state": "California",
     "squaremeters": 2000.0, "closedate": None},
    {"storekey": 11, "geoareakey": 1, "countrycode": "US", "countryname": "United States", "state": "California",
     "squaremeters": 1000.0, "closedate": dt.date(2018, 1, 1)},
    {"storekey": 12, "geoareakey": 2, "countrycode": "US", "countryname": "United States", "state": "Texas",
     "squaremeters": None, "closedate": None},
    {"storekey": 20, "geoareakey": 3, "countrycode": "DE", "countryname": "Germany", "state": "Berlin",
     "squaremeters": 2000.0, "closedate": None},
    {"storekey": 30, "geoareakey": 3, "countrycode": "DE", "countryname": "Germany", "state": "Berlin",
     "squaremeters": 500.0, "closedate": None},
    {"storekey": 99, "geoareakey": -1, "countrycode": "--", "countryname": "Online", "state": "Online",
     "squaremeters": None, "closedate": None},
]


@pytest.fixture(scope="module")
def star(spark):
    return make_star(spark, order_lines=LINES + VERSIONS, shoppers=SHOPPERS, products=PRODUCTS, stores=STORES,
                     calendar_days=calendar_rows(dt.date(2015, 1, 1), dt.date(2021, 12, 31)))


def _by_key(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_loss_lines_and_profit_range(star):
    keys = [(r.orderkey, r.linenumber) for r in revenue.loss_making_lines(star).collect()]
    assert keys == [(4, 1), (5, 1), (6, 1)]
    assert tuple(revenue.profit_range(star).first()) == (-5.0, 180.0)


def test_margin_bands_put_edges_in_the_lower_band(star):
    got = {r.margin_band: r.item_count for r in revenue.margin_band_distribution(star).collect()}
    assert got == {"25% - 35%": 2, "45% - 55%": 1, "65% - 75%": 1, "< 25%": 2, "> 75%": 1, "No Revenue": 1}


def test_zero_revenue_category_has_null_margin(star):
    got = _by_key(revenue.category_profitability(star), "categoryname")
    assert got["Toys, Gifts"].total_profit == -5.0 and got["Toys, Gifts"].avg_margin is None
    assert "Cameras " in got   # text kept exactly


def test_profit_matrix_keeps_months_sold_outside_the_years(star):
    got = _by_key(revenue.segment_profit_matrix(star), "month")
    assert got["Feb"].y2016 == 1.51 and got["Feb"].y2017 == 35.0
    assert all(v is None for v in list(got["Mar"].asDict().values())[1:])
    assert got["Jul"].y2020 == 0.0


def test_largest_stores_order_and_margin(star):
    rows = stores.largest_stores(star).collect()
    assert [r.storekey for r in rows] == [12, 10, 20, 11, 30]
    margins = {r.storekey: r.profit_margin for r in rows}
    assert margins[12] is None and margins[10] == 0.6329 and margins[30] == 0.0


def test_store_profit_ranking_and_area_reach(star):
    got = {r.storekey: r.store_sales_profit for r in stores.store_profit_ranking(star).collect()}
    assert got == {10: 190.5, 11: 35.0, 99: 0.0, 20: -0.01, 30: -5.0}
    reach = {r.geoareakey: (r.total_customers, r.store_sales_profit) for r in stores.geoarea_reach(star).collect()}
    assert reach == {2: (None, None), 1: (2, 225.5), 3: (1, -5.01)}


def test_running_total_is_shared_by_lines_of_one_day(star):
    rows = [r for r in windows.customer_running_revenue(star, limit=None).collect() if r.customer == 1]
    totals = {(r.orderdate, round(r.net_revenue, 6)): r.customer_runningtotal for r in rows}
    assert totals[(dt.date(2016, 2, 1), 3.015)] == pytest.approx(103.015)
    assert totals[(dt.date(2016, 2, 1), 100.0)] == pytest.approx(103.015)
    assert totals[(dt.date(2017, 2, 10), 100.0)] == pytest.approx(203.015)
    capped = windows.customer_running_revenue(star, limit=10).collect()
    full = windows.customer_running_revenue(star, limit=None).collect()
    assert [tuple(r) for r in capped] == [tuple(r) for r in full][:10]


def test_line_average_with_limit_matches_full_window(star):
    capped = windows.customer_line_average(star, limit=3).collect()
    full = windows.customer_line_average(star, limit=None).collect()
    assert [tuple(r) for r in capped] == [tuple(r) for r in full][:3]


def test_duplicate_lines_report_versions_and_repeats(star):
    got = _by_key(quality.duplicate_order_lines(star), "orderkey", "linenumber")
    assert (got[(1, 2)].versions, got[(1, 2)].repeats) == (2, 0)
    assert (got[(2, 1)].versions, got[(2, 1)].repeats) == (1, 1)


def test_versions_are_told_apart_without_holding_whole_rows(spark):
    same = {"orderkey": 1, "linenumber": 1, "loaded_at": dt.datetime(2021, 1, 1)}
    star = make_star(spark, order_lines=[same | {"customerkey": 5}, same | {"storekey": 5}, same | {"storekey": 5}])
    report = quality.duplicate_order_lines(star)
    assert [(r.versions, r.repeats) for r in report.collect()] == [(2, 1)]
    assert "struct(" not in report._jdf.queryExecution().executedPlan().toString()


def test_generated_calendar_matches_the_delivered_one(medium):
    from tillroll.plans.calendar import calendar_dimension
    gen = calendar_dimension(medium)
    cal = medium.calendar_days
    joined = gen.alias("g").join(cal.alias("c"), "calendar_date")
    assert joined.count() > 3000
    for c in cal.columns:
        if c != "calendar_date":
            assert joined.where(F.col(f"g.{c}") != F.col(f"c.{c}")).count() == 0, c


def test_a_hot_key_of_copies_and_versions_keeps_its_latest_row(spark):
    # One line key makes up half the feed: 200 exact copies of an old
    # version and 100 copies of the newest, spread over eight partitions.
    t2 = dt.datetime(2021, 6, 3, tzinfo=dt.timezone.utc)
    hot_old = [_line(9, 1, "2021-06-01", 1, 10, 1, 1, 5.0, 1.0, 1.0, loaded_at=T0)] * 200
    hot_new = [_line(9, 1, "2021-06-01", 1, 10, 1, 4, 5.0, 1.0, 1.0, loaded_at=t2)] * 100
    cold = [_line(100 + i, 1, "2021-06-01", 2, 10, 1, 1, 1.0, 0.5, 1.0) for i in range(300)]
    hot_star = make_star(spark, order_lines=hot_old + cold + hot_new)
    feed = hot_star.order_lines.repartition(8)
    current = dataclasses.replace(hot_star, order_lines=feed).lines()
    rows = current.where("orderkey = 9").collect()
    assert len(rows) == 1 and rows[0]["quantity"] == 4
    assert rows[0]["loaded_at"] == t2.replace(tzinfo=None)
    assert current.count() == 301


def test_store_cohort_mix_shares_add_up_per_store(star):
    rows = stores.store_cohort_mix(star).collect()
    assert {r.storekey for r in rows} == {10, 11, 20, 30}           # the web store (99) is left out
    for key in {10, 11, 20}:
        assert sum(r.revenue_share for r in rows if r.storekey == key) == pytest.approx(1.0)
    # Store 30 sells only at a price of zero: its shares are unknown, not a division error.
    assert [r.revenue_share for r in rows if r.storekey == 30] == [None]
    store_10 = {r.cohort_bucket: r for r in rows if r.storekey == 10}
    # Shopper 1 starts in 1985 and shopper 2 in 1986; only current versions count,
    # and unit prices 1.005 + 100.0 round once, at the end, to 101.01.
    assert store_10["1980 - 1985"].total_items == 2 and store_10["1980 - 1985"].total_revenue == 101.01
    assert store_10["1986 - 1990"].total_items == 2 and store_10["1986 - 1990"].total_revenue == 200.0


def test_category_monthly_share_splits_each_month(star):
    rows = revenue.category_monthly_share(star).collect()
    months = {(r.year, r.monthnumber) for r in rows}
    for month in months:
        shares = [r.revenue_share for r in rows if (r.year, r.monthnumber) == month]
        assert sum(s for s in shares if s is not None) == pytest.approx(1.0) or all(s is None for s in shares)
    feb_2016 = {r.categoryname: r for r in rows if (r.year, r.monthnumber) == (2016, 2)}
    assert feb_2016["Computers"].total_revenue == 3.02 and feb_2016["Cameras "].total_revenue == 100.0


def test_delivery_lag_counts_late_missing_and_early_deliveries(spark):
    def delivered(orderkey, days):
        row = _line(orderkey, 1, "2021-03-10", 1, 10, 1, 1, 10.0, 5.0, 1.0)
        if days is not None:
            row["deliverydate"] = row["orderdate"] + dt.timedelta(days=days)
        return row
    lag_star = make_star(spark, order_lines=[delivered(1, 2), delivered(2, 9), delivered(3, None), delivered(4, -1)],
                         stores=STORES)
    rows = stores.delivery_lag_by_store(lag_star).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.storekey, r.order_month, r.lines, r.delivered_lines) == (10, dt.date(2021, 3, 1), 4, 3)
    assert r.avg_lag_days == pytest.approx(10 / 3) and r.max_lag_days == 9 and r.late_lines == 1


def test_category_order_reach_shares_orders_per_year(star):
    rows = {(r.order_year, r.categoryname): r for r in revenue.category_order_reach(star).collect()}
    # 2016 has one order holding a Computers line and a "Cameras " line.
    assert rows[(2016, "Computers")].order_share == 1.0 and rows[(2016, "Cameras ")].order_share == 1.0
    # 2021 has two orders, one with a Computers line and one with a "Toys, Gifts" line.
    r = rows[(2021, "Computers")]
    assert (r.orders, r.year_orders, r.order_share, r.lines_per_order) == (1, 2, 0.5, 1.0)
