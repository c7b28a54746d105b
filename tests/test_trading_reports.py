"""Hand-made rows with known answers for the cube, restatements, currencies, baskets and buyers."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, rows_of
from tests.star_builder import calendar_rows, make_star
from tillroll.plans import baskets, buyers, consolidation, cube, restatements, revenue

D, T = dt.date, dt.datetime


def line(order, number=0, day=D(2020, 1, 10), loaded=None, **more) -> dict:
    return {"orderkey": order, "linenumber": number, "orderdate": day, "customerkey": 1, "storekey": 1, "productkey": 1,
            "quantity": 1, "netprice": 10.0, "unitcost": 4.0, "exchangerate": 1.0, "currencycode": "USD",
            "loaded_at": loaded or T(day.year, day.month, day.day, 12)} | more


def test_cube_levels_add_up_and_a_missing_state_is_no_total(spark, tmp_path):
    star = make_star(
        spark, calendar_days=calendar_rows(D(2020, 1, 1), D(2021, 1, 31)),
        order_lines=[line(1), line(2, customerkey=2, day=D(2021, 1, 5), netprice=1.005, quantity=3),
                     line(3, customerkey=2, productkey=2, netprice=None), line(4, customerkey=9), line(5, productkey=9),
                     line(6, day=D(2022, 1, 1))],
        products=[{"productkey": 1, "categoryname": "A", "subcategoryname": "x"},
                  {"productkey": 2, "categoryname": "A", "subcategoryname": "y"}],
        shoppers=[{"customerkey": 1, "countryfull": "Chile", "statefull": "S"},
                  {"customerkey": 2, "countryfull": "Chile", "statefull": None}])
    target = str(tmp_path / "cube")
    for _ in range(2):
        written = cube.publish_profit_cube(star, target)
    # 1.005 * 3 rounds to 3.02; the difference to its cost of 12, -8.985, to -8.99.
    assert [tuple(r) for r in cube.look_up(written).collect()] == [
        (3, 13.02, 20.0, -2.99, pytest.approx((0.6 - 8.99 / 3.02) / 2), 11.01, pytest.approx(13.015))]
    states = {r.statefull: r.lines for r in cube.look_up(written, buyer_level=2).collect()}
    assert states == {"S": 1, None: 2}
    assert cube.look_up(written, buyer_level=2, statefull=None).first().lines == 2
    assert written.select("product_level", "buyer_level", "time_level").distinct().count() == 27
    for row in written.groupBy("product_level", "buyer_level", "time_level").sum("lines", "total_revenue").collect():
        assert row[3] == 3 and row[4] == pytest.approx(13.02)
    with pytest.raises(ValueError, match="statefull"):
        cube.look_up(written, buyer_level=1, statefull="S")


def test_cube_answers_the_separate_drill_downs(small):
    whole = cube.profit_cube(small)
    separate = revenue.segment_profit_by_country(small, subcategory="Laptops")
    looked_up = cube.look_up(whole, 2, 1, subcategoryname="Laptops")
    assert_same_rows(rows_of(looked_up.select("countryfull", "total_profit")),
                     rows_of(separate.select(separate.columns[0], "total_profit")))


def test_restatements_follow_late_lines_corrections_and_moved_orders(spark):
    first, late = T(2020, 1, 20), T(2020, 3, 1)
    feed = [line(1, loaded=first), line(1, loaded=first),                     # delivered twice
            line(2, loaded=first), line(2, loaded=late, netprice=7.0),        # corrected in March
            line(3, loaded=T(2020, 2, 29, 23, 59, 59)),                       # late, in February
            line(4, loaded=first), line(4, loaded=late, day=D(2020, 2, 2)),   # moved to February in March
            line(5, loaded=first, netprice=None),
            line(6, loaded=late), line(6, loaded=T(2020, 3, 2), netprice=1.0)]  # known in March only as 1
    rows = [tuple(r) for r in restatements.revenue_restatements(make_star(spark, order_lines=feed[::-1])).collect()]
    jan, feb, mar = D(2020, 1, 1), D(2020, 2, 1), D(2020, 3, 1)
    assert rows == [(jan, jan, 4, 30.0, 30.0), (jan, feb, 5, 40.0, 10.0), (jan, mar, 5, 28.0, -12.0),
                    (feb, mar, 1, 10.0, 10.0)]


def test_reporting_currency_bridges_days_without_a_rate(spark):
    star = make_star(
        spark, stores=[{"storekey": 1, "countryname": "Chile"}, {"storekey": 2, "countryname": "Peru"}],
        fx_rates=[{"rate_date": D(2020, 1, d), "fromcurrency": "USD", "tocurrency": to, "exchange_rate": rate}
                  for d, to, rate in ((5, "EUR", 0.5), (12, "EUR", 0.25), (5, "GBP", 9.0))],
        order_lines=[line(1, day=D(2020, 1, 5)), line(2, day=D(2020, 1, 11), currencycode="CLP", exchangerate=800.0),
                     line(3, day=D(2020, 1, 12), quantity=2), line(4, day=D(2020, 1, 4)),
                     line(5, day=D(2020, 2, 1), netprice=0.02, unitcost=0.0), line(6, storekey=9),
                     line(7, storekey=2, netprice=None)])
    rows = [tuple(r) for r in consolidation.reporting_currency_revenue(star).collect()]
    assert rows == [("Chile", D(2020, 1, 1), 4, 50.0, 15.0, 9.0, 1, 1),
                    ("Chile", D(2020, 2, 1), 1, 0.02, 0.01, 0.01, 1, 0),
                    ("Peru", D(2020, 1, 1), 1, None, None, None, 1, 0)]
    assert [r.revenue for r in consolidation.reporting_currency_revenue(star, "XXX").collect()] == [None] * 3


def test_affinity_counts_orders_not_lines(spark):
    held = {1: [1, 2, 2, 3], 2: [1, 2], 3: [1], 4: [3, 9], 5: [9]}
    star = make_star(spark, products=[{"productkey": p} for p in (1, 2, 3)],
                     order_lines=[line(o, n, productkey=p) for o, ps in held.items() for n, p in enumerate(ps)])
    assert rows_of(baskets.product_affinity(star)) == [(1, 2, 3, 2, 2, round(2 * 4 / 6, 6)), (1, 3, 3, 2, 1, round(4 / 6, 6)),
                                                       (2, 3, 2, 2, 1, 1.0)]


def test_a_large_order_yields_each_pair_once(spark):
    star = make_star(spark, products=[{"productkey": p} for p in range(300)],
                     order_lines=[line(1, n, productkey=n % 300) for n in range(900)])
    pairs = baskets.product_affinity(star)
    assert pairs.count() == 300 * 299 // 2 and pairs.where("orders_both <> 1 or lift <> 1").isEmpty()


def test_retention_follows_cohorts_over_the_turn_of_a_year(spark):
    nov, dec, jan = D(2020, 11, 30), D(2020, 12, 1), D(2021, 1, 31)
    star = make_star(spark, order_lines=[
        line(1, day=nov), line(2, day=nov, customerkey=2), line(3, day=jan), line(4, day=jan, netprice=None),
        line(5, day=dec, customerkey=3), line(6, day=dec, customerkey=None)])
    assert [tuple(r) for r in buyers.buyer_retention(star).collect()] == [
        (D(2020, 11, 1), 0, 2, 2, 1.0, 20.0, 10.0), (D(2020, 11, 1), 2, 2, 1, 0.5, 10.0, 15.0),
        (dec, 0, 1, 1, 1.0, 10.0, 10.0)]
