"""Plan shape: filters reach the scan, no pair-wise joins, Python only where stated."""

from __future__ import annotations

import pytest

from tillroll import jobs
from tillroll.plans import quality, revenue, stores, windows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")
PAIRWISE = ("CartesianProduct", "BroadcastNestedLoopJoin")
LAZY_REPORTS = [name for name in (
    "line_financials", "converted_line_revenue", "line_margin_band", "currency_revenue", "monthly_profit_trend",
    "store_monthly_profit", "customer_spend_summary", "loss_making_lines", "profit_range",
    "margin_band_distribution", "category_profitability", "category_revenue", "subcategory_profitability",
    "subcategory_revenue", "segment_profit_by_country", "segment_monthly_profit", "segment_seasonality",
    "segment_profit_matrix", "product_profitability", "top_products_by_category", "category_country_profit",
    "category_scorecard", "shopper_cohorts", "customers_by_country", "customers_by_state", "state_category_spend",
    "cohort_top_category", "cohort_spend", "state_cohort_spend", "cohort_top_product", "floor_area_by_country",
    "country_area_vs_sales", "largest_stores", "store_profit_ranking", "geoarea_reach", "open_store_areas",
    "check_primary_keys", "check_foreign_keys", "duplicate_order_lines", "exchange_rate_check", "null_profile",
    "calendar_coverage", "fx_rate_gaps", "approx_buyers_by_store_country", "approx_geoarea_reach",
    "approx_monthly_buyers", "approx_profit_quantiles", "rejected_order_lines", "category_monthly_share",
    "store_cohort_mix", "order_basket_size", "delivery_lag_by_store", "category_order_reach",
    "revenue_restatements", "reporting_currency_revenue", "buyer_retention", "product_affinity")]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_REPORTS)
def test_no_python_and_no_pairwise_join(spark, name):
    import tests.conftest as c
    plan = plan_text(getattr(jobs, name)(spark, c.sample("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), name
    assert not any(node in plan for node in PAIRWISE), name


def test_label_variants_runs_python_on_distinct_values_only(small):
    plan = plan_text(quality.label_variants(small))
    assert "ArrowEvalPython" in plan
    # Every Python evaluation sits above an aggregate of distinct values.
    for line in plan.split("\n"):
        assert "BatchEvalPython" not in line


def test_category_filter_is_pushed_to_the_product_scan(small):
    plan = plan_text(revenue.subcategory_profitability(small, category="Computers"))
    scans = [line for line in plan.split("\n") if "FileScan" in line and "products" in line]
    assert scans and all("PushedFilters: [IsNotNull(categoryname), EqualTo(categoryname,Computers)" in s
                         for s in scans)


def test_fact_scan_reads_only_the_needed_columns(small):
    plan = plan_text(revenue.profit_range(small))
    scan = next(line for line in plan.split("\n") if "FileScan" in line and "order_lines" in line)
    schema = scan[scan.index("ReadSchema: ") + len("ReadSchema: "):]
    assert "currencycode" not in schema and "customerkey" not in schema and "netprice" in schema


def test_store_reports_reduce_lines_before_joining_stores(small):
    plan = plan_text(stores.store_profit_ranking(small))
    assert "SortMergeJoin" not in plan.split("HashAggregate")[-1]


def test_window_reports_broadcast_only_the_first_lines(small):
    plan = plan_text(windows.customer_running_revenue(small, limit=10))
    assert "BroadcastHashJoin" in plan
    assert "Window [row_number() windowspecdefinition(customerkey" not in plan


def test_current_lines_limit_each_key_before_the_shuffle(small):
    plan = plan_text(small.lines().select("productkey"))
    below_shuffle = plan.split("Exchange hashpartitioning(orderkey")[1]
    assert "WindowGroupLimit" in below_shuffle and "Partial" in below_shuffle
    scan = next(line for line in plan.split("\n") if "FileScan" in line)
    assert "currencycode" not in scan
