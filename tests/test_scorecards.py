"""Combined reports agree with the single reports they bundle."""

from __future__ import annotations

import pytest

from tillroll.plans import reports, revenue, segments, stores


def _close(a, b):
    return a == b or (a is not None and b is not None and a == pytest.approx(b, rel=1e-9, abs=1e-6))


def test_drilldown_levels_match_the_single_reports(medium):
    rows = reports.segment_drilldown(medium).collect()
    by_level = {}
    for r in rows:
        by_level.setdefault(r.level, {})[r.member] = r
    cats = {r.categoryname: r for r in revenue.category_profitability(medium).collect()}
    assert _close(by_level["category"]["Computers"].total_profit, cats["Computers"].total_profit)
    for r in revenue.subcategory_profitability(medium).collect():
        got = by_level["subcategory"][r.subcategoryname]
        assert got.lines == r.total_items and _close(got.total_revenue, r.total_revenue)
        assert _close(got.avg_margin, r.avg_margin)
    for r in revenue.segment_profit_by_country(medium).collect():
        assert _close(by_level["country"][r.country].total_profit, r.total_profit)
    for r in revenue.segment_monthly_profit(medium).collect():
        assert _close(by_level["year_month"][r.month].total_profit, r.total_profit)
    for r in revenue.segment_seasonality(medium).collect():
        assert _close(by_level["season"][r.month_name].total_revenue, r.total_revenue)


def test_store_scorecard_matches_the_store_reports(medium):
    card = {r.storekey: r for r in reports.store_scorecard(medium).collect()}
    for r in stores.store_profit_ranking(medium).collect():
        assert _close(card[r.storekey].profit, r.store_sales_profit)
    for r in stores.largest_stores(medium, n=None).collect():
        assert _close(card[r.storekey].revenue, r.revenue)
        assert card[r.storekey].units == r.total_items_sold
    reach = {r.geoareakey: r.total_customers for r in stores.geoarea_reach(medium).collect()}
    for key, customers_n in reach.items():
        got = {c.area_buyers for c in card.values() if c.geoareakey == key}
        assert got == {customers_n}


def test_segments_cover_every_buying_shopper_and_are_ordered(small):
    seg = segments.customer_spend_segments(small)
    rows = seg.collect()
    spend = segments.shopper_spend(small)
    assert len(rows) == spend.count() == len({r.customerkey for r in rows})
    means = {}
    for r in rows:
        means.setdefault(r.segment, []).append(r.revenue)
    order = [sum(v) / len(v) for _, v in sorted(means.items())]
    assert order == sorted(order) and set(means) <= set(range(segments.SEGMENTS))
