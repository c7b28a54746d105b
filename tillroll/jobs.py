"""Every report as a job over a folder of delivered tables.

Each job takes a Spark session and the folder holding the tables
(``<root>/<table>.parquet``), reads them with their fixed schemas and
returns the report as a lazy DataFrame with the default parameters.  The
report functions themselves take a :class:`tillroll.sources.tables.Star`
and keyword parameters; use those to change a parameter or to run over a
table that was already reduced to current lines.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import (approximate, baskets, buyers, calendar, consolidation, cube, customers, lines, loading,
                            forecasts, geography, growth, quality, reports, restatements, revenue, segments, stores,
                            windows)
from tillroll.session import scratch_path
from tillroll.sources.tables import load_star, read_table, table_path
from tillroll.streaming import jobs as streams


def at_root(report):
    """Turn ``report(star, **params)`` into ``job(spark, root, **params)``."""
    @wraps(report)
    def job(spark: SparkSession, root: str, **params) -> DataFrame:
        return report(load_star(spark, root), **params)
    return job


# Line-level views and roll-ups
line_financials = at_root(lines.line_financials)
converted_line_revenue = at_root(lines.converted_line_revenue)
line_margin_band = at_root(lines.line_margin_band)
currency_revenue = at_root(lines.currency_revenue)
monthly_profit_trend = at_root(lines.monthly_profit_trend)
store_monthly_profit = at_root(lines.store_monthly_profit)
customer_spend_summary = at_root(lines.customer_spend_summary)

# Revenue and profitability
loss_making_lines = at_root(revenue.loss_making_lines)
profit_range = at_root(revenue.profit_range)
margin_band_distribution = at_root(revenue.margin_band_distribution)
category_profitability = at_root(revenue.category_profitability)
category_revenue = at_root(revenue.category_revenue)
subcategory_profitability = at_root(revenue.subcategory_profitability)
subcategory_revenue = at_root(revenue.subcategory_revenue)
segment_profit_by_country = at_root(revenue.segment_profit_by_country)
segment_monthly_profit = at_root(revenue.segment_monthly_profit)
segment_seasonality = at_root(revenue.segment_seasonality)
segment_profit_matrix = at_root(revenue.segment_profit_matrix)
product_profitability = at_root(revenue.product_profitability)
top_products_by_category = at_root(revenue.top_products_by_category)
category_country_profit = at_root(revenue.category_country_profit)
category_scorecard = at_root(revenue.category_scorecard)
category_monthly_share = at_root(revenue.category_monthly_share)
category_order_reach = at_root(revenue.category_order_reach)

# Shoppers and cohorts
shopper_cohorts = at_root(customers.shopper_cohorts)
customers_by_country = at_root(customers.customers_by_country)
customers_by_state = at_root(customers.customers_by_state)
state_category_spend = at_root(customers.state_category_spend)
cohort_top_category = at_root(customers.cohort_top_category)
cohort_spend = at_root(customers.cohort_spend)
state_cohort_spend = at_root(customers.state_cohort_spend)
order_basket_size = at_root(customers.order_basket_size)
cohort_top_product = at_root(customers.cohort_top_product)

# Buyers and baskets
buyer_retention = at_root(buyers.buyer_retention)
product_affinity = at_root(baskets.product_affinity)
cohort_margin_bands = at_root(customers.cohort_margin_bands)

# Growth and what is to come
comparable_store_growth = at_root(growth.comparable_store_growth)
category_profit_bridge = at_root(growth.category_profit_bridge)
forecast_category_revenue = at_root(forecasts.forecast_category_revenue)

# Revenue as it was known, and in one currency
revenue_restatements = at_root(restatements.revenue_restatements)
reporting_currency_revenue = at_root(consolidation.reporting_currency_revenue)

# Per-buyer windows
customer_line_average = at_root(windows.customer_line_average)
customer_running_revenue = at_root(windows.customer_running_revenue)

# Stores
floor_area_by_country = at_root(stores.floor_area_by_country)
country_area_vs_sales = at_root(stores.country_area_vs_sales)
largest_stores = at_root(stores.largest_stores)
store_profit_ranking = at_root(stores.store_profit_ranking)
geoarea_reach = at_root(stores.geoarea_reach)
store_cohort_mix = at_root(stores.store_cohort_mix)
delivery_lag_by_store = at_root(stores.delivery_lag_by_store)
open_store_areas = at_root(stores.open_store_areas)
size_revenue_correlation_by_store = at_root(stores.size_revenue_correlation_by_store)
size_revenue_correlation_by_country = at_root(stores.size_revenue_correlation_by_country)
store_size_revenue_regression = at_root(stores.store_size_revenue_regression)

# Data health
check_primary_keys = at_root(quality.check_primary_keys)
check_foreign_keys = at_root(quality.check_foreign_keys)
duplicate_order_lines = at_root(quality.duplicate_order_lines)
exchange_rate_check = at_root(quality.exchange_rate_check)
null_profile = at_root(quality.null_profile)
calendar_coverage = at_root(quality.calendar_coverage)
fx_rate_gaps = at_root(quality.fx_rate_gaps)
label_variants = at_root(quality.label_variants)
integrity_report = at_root(quality.integrity_report)

# Approximate reports and segments
approx_buyers_by_store_country = at_root(approximate.approx_buyers_by_store_country)
approx_geoarea_reach = at_root(approximate.approx_geoarea_reach)
approx_monthly_buyers = at_root(approximate.approx_monthly_buyers)
approx_profit_quantiles = at_root(approximate.approx_profit_quantiles)
approx_top_products = at_root(approximate.approx_top_products)
customer_spend_segments = at_root(segments.customer_spend_segments)

# Combined scorecards
segment_drilldown = at_root(reports.segment_drilldown)
store_scorecard = at_root(reports.store_scorecard)
cohort_report = at_root(reports.cohort_report)

# Validation without writing
rejected_order_lines = at_root(loading.rejected_order_lines)

# Calendar for the order-date span of the lines
calendar_dimension = at_root(calendar.calendar_dimension)


# --- jobs that write tables ---------------------------------------------------------
# Each returns the written result read back.  With a ``target`` of the caller, a
# rerun replaces the earlier output, and jobs that log their progress go on
# after it; without one, every run writes to a new folder inside the shared
# checkpoint folder.

def load_order_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate the feed and write the clean table partitioned by order year; returns the clean table."""
    written = loading.load_order_lines(load_star(spark, root), target or scratch_path(spark, "load_order_lines"))
    return loading.read_clean(spark, written["clean"])


def merge_order_line_versions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert every delivered row into a keyed table; returns the table."""
    return loading.merge_into_table(spark, load_star(spark, root), target or scratch_path(spark, "merged_lines"))


def incremental_order_lines(spark: SparkSession, root: str, days_per_commit: int = 366, target: str | None = None) -> DataFrame:
    """Load the feed day by day (a year of days per write) and return the clean side."""
    written = loading.incremental_load(spark, load_star(spark, root), target or scratch_path(spark, "incremental"),
                                       days_per_commit=days_per_commit)
    return loading.incremental_clean(spark, written["lines"])


def load_dimension_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the five reference tables and report their keys."""
    return loading.load_dimension_tables(load_star(spark, root), target or scratch_path(spark, "dimensions"))


def enrich_order_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the wide line table partitioned by order year and return it."""
    path = loading.enrich_order_lines(load_star(spark, root), target or scratch_path(spark, "enriched"))
    return spark.read.parquet(path).drop("order_year")


def export_report_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export category profitability as CSV and return the files read back as text."""
    report = revenue.category_profitability(load_star(spark, root))
    return reports.export_report_csv(spark, report, target or scratch_path(spark, "category_profitability_csv"))


def publish_profit_cube(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write profit at every level of product, buyer geography and time; returns the written cube."""
    return cube.publish_profit_cube(load_star(spark, root), target or scratch_path(spark, "profit_cube"))


def conform_shopper_geography(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the shopper table with one spelling per country and state; returns its keys and labels."""
    return geography.conform_shopper_geography(load_star(spark, root), target or scratch_path(spark, "shoppers"))


def predict_buyer_revenue(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write each buyer's predicted revenue for the next year; returns last year's predictions and actuals."""
    return forecasts.predict_buyer_revenue(load_star(spark, root), target or scratch_path(spark, "buyer_revenue"))


def run_all_reports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write every standard report to its own folder; returns (report, row_count)."""
    return reports.run_all_reports(spark, load_star(spark, root), target or scratch_path(spark, "reports"))


def stream_order_lines_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return streams.stream_order_lines_upsert(spark, table_path(root, "order_lines"),
                                             target or scratch_path(spark, "stream_upsert"))


def stream_store_daily_profit(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return streams.stream_store_daily_profit(spark, table_path(root, "order_lines"),
                                             target or scratch_path(spark, "stream_store_daily"))


def stream_margin_band_counts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return streams.stream_margin_band_counts(spark, table_path(root, "order_lines"),
                                             target or scratch_path(spark, "stream_bands"))


def stream_late_arrivals(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return streams.stream_late_arrivals(spark, table_path(root, "order_lines"),
                                        target or scratch_path(spark, "stream_late"))


def stream_windowed_daily_revenue(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return streams.stream_windowed_daily_revenue(spark, table_path(root, "order_lines"),
                                                 target or scratch_path(spark, "stream_windowed"))


def stream_approx_buyers_by_store_country(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return streams.stream_approx_buyers_by_store_country(
        spark, table_path(root, "order_lines"), read_table(spark, root, "stores"),
        target or scratch_path(spark, "stream_buyers"))
