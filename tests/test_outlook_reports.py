"""Known answers for growth, forecasts, predictions, cohorts' margins and place names, on hand-made rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of, sample
from tests.star_builder import calendar_rows, frame, make_star
from tests.test_trading_reports import line
from tillroll import load_star
from tillroll.functions.bands import cohort_bucket, margin_band
from tillroll.plans import calendar, forecasts, geography, growth
from tillroll.sources.tables import Star

D = dt.date
DAYS = calendar_rows(D(2018, 1, 1), D(2021, 12, 31))


def test_growth_leaves_out_stores_that_opened_or_closed(spark):
    stores = [{"storekey": 1, "countryname": "Chile", "opendate": D(2018, 1, 1)},
              {"storekey": 2, "countryname": "Chile", "opendate": D(2018, 1, 2)},             # a day late for January
              {"storekey": 3, "countryname": "Chile", "opendate": D(2010, 1, 1), "closedate": D(2019, 2, 28)},
              {"storekey": 4, "countryname": "Peru", "opendate": D(2010, 1, 1)},              # never sells
              {"storekey": 5, "countryname": "Online", "opendate": D(2010, 1, 1)}]
    sales = [(1, D(2018, 1, 5), 10.0), (2, D(2018, 1, 5), 99.0), (3, D(2018, 1, 5), 30.0), (1, D(2019, 1, 31), 5.0),
             (3, D(2019, 1, 5), 25.0), (2, D(2019, 2, 1), 7.0), (3, D(2018, 2, 1), 50.0), (5, D(2021, 1, 1), 1.0)]
    star = make_star(spark, stores=stores, calendar_days=DAYS, order_lines=[
        line(i, storekey=s, day=d, netprice=p) for i, (s, d, p) in enumerate(sales)])
    jan, feb = D(2019, 1, 1), D(2019, 2, 1)
    assert [tuple(r) for r in growth.comparable_store_growth(star).collect()] == [
        ("Chile", jan, 2, 30.0, 40.0, -0.25), ("Chile", feb, 2, 7.0, 0.0, None),
        ("Peru", jan, 1, 0.0, 0.0, None), ("Peru", feb, 1, 0.0, 0.0, None)]


def test_bridge_effects_add_up_to_the_change(spark):
    old, new = D(2018, 5, 1), D(2019, 5, 1)
    star = make_star(spark, calendar_days=DAYS, products=[{"productkey": p, "categoryname": "A"} for p in (1, 2, 3)], order_lines=[
        line(1, day=old, quantity=10), line(2, day=new, quantity=12, netprice=11.0, unitcost=5.0),
        line(3, day=old, productkey=2), line(4, day=new, productkey=3, quantity=2), line(5, day=new, netprice=None),
        line(6, day=new, quantity=0), line(7, day=D(2021, 1, 1))])
    # 2 more at a margin of 6; 12 at 1 more; 12 at 1 dearer; one product gained, one dropped.  Nothing sold in 2020.
    assert [tuple(r) for r in growth.category_profit_bridge(star).collect()] == [
        ("A", 2019, 66.0, 12.0, 12.0, -12.0, 12.0, -6.0, 84.0)]


def test_forecast_continues_a_line_with_a_season(spark):
    def sold(month):  # 100, 110, ... with 50 more in December
        return 100.0 + 10 * month + (50 if month % 12 == 11 else 0)

    lines = [line(m, day=D(2018 + m // 12, m % 12 + 1, 3), netprice=sold(m)) for m in range(30)]
    star = make_star(spark, calendar_days=DAYS, order_lines=lines + [line(99, productkey=2, day=D(2019, 1, 1))],
                     products=[{"productkey": 1, "categoryname": "A"}, {"productkey": 2, "categoryname": "B"}])
    rows = forecasts.forecast_category_revenue(star).collect()
    a = [r for r in rows if r.categoryname == "A"]
    assert [r.month for r in a][:7] == [D(2020, m, 1) for m in range(7, 13)] + [D(2021, 1, 1)]
    assert [r.forecast for r in a] == pytest.approx([sold(m) for m in range(30, 42)])
    assert all(r.typical_error == pytest.approx(0, abs=1e-6) for r in a)
    assert len(rows) == 24 and min(r.forecast for r in rows if r.categoryname == "B") < 1
    short = make_star(spark, calendar_days=DAYS, order_lines=lines[:23], products=[{"productkey": 1, "categoryname": "A"}])
    assert forecasts.forecast_category_revenue(short).isEmpty()


@pytest.mark.parametrize("name", ["odd", "sf0.001", "sf0.01"])
def test_predictions_explain_most_of_the_last_year(spark, name):
    rows = forecasts.predict_buyer_revenue(load_star(spark, sample(name))).collect()
    mean = sum(r.actual_revenue for r in rows) / len(rows)
    missed = sum((r.actual_revenue - r.predicted_revenue) ** 2 for r in rows)
    assert missed <= 0.5 * sum((r.actual_revenue - mean) ** 2 for r in rows)


def test_predictions_see_nothing_of_the_year_they_predict(spark, small, tmp_path):
    last = small.lines().join(small.calendar_days, F.col("orderdate") == F.col("calendar_date")).agg(F.max("orderdate")).first()[0]
    cut = D(last.year - 1, last.month % 12 + 1, 1) if last.month < 12 else D(last.year, 1, 1)
    dearer = small.order_lines.withColumn("netprice", F.when(F.col("orderdate") >= F.lit(cut), F.col("netprice") * 7)
                                          .otherwise(F.col("netprice")))
    changed = Star(**{**small.__dict__, "order_lines": dearer})
    before = {r.customerkey: r for r in forecasts.predict_buyer_revenue(small, str(tmp_path / "next")).collect()}
    after = {r.customerkey: r for r in forecasts.predict_buyer_revenue(changed).collect()}
    assert before.keys() == after.keys()
    assert all(math.isclose(before[k].predicted_revenue, after[k].predicted_revenue, rel_tol=1e-9) for k in before)
    assert sum(r.actual_revenue for r in after.values()) > 6 * sum(r.actual_revenue for r in before.values())
    coming = spark.read.parquet(str(tmp_path / "next"))
    assert coming.columns == ["customerkey", "predicted_revenue"] and coming.count() >= len(before)


def test_short_histories_repeat_and_empty_feeds_predict_nothing(spark):
    star = make_star(spark, calendar_days=DAYS, order_lines=[line(1, day=D(2018, 12, 1)), line(2, day=D(2019, 12, 1)),
                                                            line(3, day=D(2019, 12, 1), customerkey=2)])
    assert [tuple(r) for r in forecasts.predict_buyer_revenue(star).collect()] == [(1, 10.0, 10.0)]
    assert forecasts.predict_buyer_revenue(make_star(spark)).isEmpty()


def test_bands_and_cohorts_take_other_edges(spark):
    rows = spark.createDataFrame([(1000, 124), (1000, 125), (1000, 500), (1000, 501), (-1000, -125), (0, 5), (None, 1)],
                                 "revenue_c long, profit_c long")
    assert [r[0] for r in rows.select(margin_band(edges=(0.125, 0.5))).collect()] == [
        "< 12.5%", "12.5% - 50%", "12.5% - 50%", "> 50%", "12.5% - 50%", "No Revenue", None]
    with pytest.raises(ValueError, match="ascend"):
        margin_band(edges=(0.5, 0.25))
    days = frame(spark, "shoppers", [{"startdt": D(y, 6, 1)} for y in (1999, 2000, 2009, 2010)] + [{}])
    assert [r[0] for r in days.select(cohort_bucket(ranges=((2000, 2009),))).collect()] == [
        None, "2000 - 2009", "2000 - 2009", None, None]


def test_places_get_the_spelling_of_most_shoppers(spark, tmp_path):
    countries = ["Germany", "GERMANY", "germany ", "Peru", "PERU", "PERU", None, "Nuevo León", "Nuevo León", "Nuevo Leon"]
    star = make_star(spark, shoppers=[{"customerkey": i, "countryfull": c, "statefull": " x " if i == 1 else None,
                                       "city": " as it was "} for i, c in enumerate(countries)])
    rows = sorted(geography.conform_shopper_geography(star, str(tmp_path / "once")).collect())
    assert [r.countryfull for r in rows] == ["germany"] * 3 + ["PERU"] * 3 + [None] + ["Nuevo León"] * 2 + ["Nuevo Leon"]
    assert [r.statefull for r in rows] == [None, "x"] + [None] * 8
    written = spark.read.parquet(str(tmp_path / "once"))
    assert written.columns == star.shoppers.columns and written.where("city = ' as it was '").count() == len(countries)
    again = Star(**{**star.__dict__, "shoppers": written})
    assert_same_rows(rows_of(geography.conformed_shoppers(again)), rows_of(written))


def test_calendar_goes_on_from_the_delivered_one(small):
    delivered = small.calendar_days
    same = calendar.calendar_dimension(small, D(2015, 1, 1), D(2024, 12, 31))
    assert_same_rows(rows_of(same), rows_of(delivered))
    around = {r.calendar_date: r.workingdaynumber for r in calendar.calendar_dimension(
        small, D(2014, 12, 26), D(2025, 1, 6)).collect()}
    last = delivered.agg(F.max("workingdaynumber")).first()[0]
    assert around[D(2025, 1, 1)] == last + 1 and around[D(2025, 1, 6)] == last + 4
    assert around[D(2014, 12, 31)] == around[D(2015, 1, 1)] - 1
    assert calendar.calendar_dimension(small, D(2020, 1, 2), D(2020, 1, 1)).isEmpty()


def test_a_first_calendar_counts_from_its_first_day(spark):
    star = make_star(spark, order_lines=[line(1, day=D(2020, 1, 3)), line(2, day=D(2020, 1, 6))])
    assert [r.workingdaynumber for r in calendar.calendar_dimension(star).orderBy("calendar_date").collect()] == [1, 1, 1, 2]
