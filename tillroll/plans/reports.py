"""Report bundles: CSV export, the resumable all-reports run, combined scorecards."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.bands import cohort_bucket
from tillroll.operators.measures import (LINE_PARTS, line_parts, merge_parts, profit_columns,
                                         rounded_micros, total_micros, with_line_measures, with_unit_measures)
from tillroll.operators.topk import top_per_group
from tillroll.plans import customers, revenue, stores, windows
from tillroll.plans.loading import read_if_present
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import Star

# --- CSV export ------------------------------------------------------------

# One set of options writes and reads, so what is written reads back the same.
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, null_text: str = "") -> str:
    """Write ``df`` as a CSV folder: header, every field quoted, inner quotes doubled, text never trimmed.

    NULL is an empty field, which CSV can't tell from empty text: both read
    back as NULL.  Another ``null_text``, such as ``\\N``, keeps them apart.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS, nullValue=null_text).csv(path)
    return path


def read_csv_text(spark: SparkSession, path: str, columns, null_text: str = "") -> DataFrame:
    """Read an exported folder back with every column as a string, line breaks in text included."""
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return spark.read.schema(schema).options(**CSV_OPTIONS, nullValue=null_text, multiLine="true").csv(path)


def export_report_csv(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Export ``report`` and return what was written, read back as text."""
    export_csv(report, path)
    return read_csv_text(spark, path, report.columns)


# --- all reports -------------------------------------------------------------

# The standard report set, each report with its default parameters.
REPORTS = {
    "loss_making_lines": revenue.loss_making_lines,
    "profit_range": revenue.profit_range,
    "margin_band_distribution": revenue.margin_band_distribution,
    "category_profitability": revenue.category_profitability,
    "category_revenue": revenue.category_revenue,
    "subcategory_profitability": revenue.subcategory_profitability,
    "subcategory_revenue": revenue.subcategory_revenue,
    "segment_profit_by_country": revenue.segment_profit_by_country,
    "segment_monthly_profit": revenue.segment_monthly_profit,
    "segment_seasonality": revenue.segment_seasonality,
    "segment_profit_matrix": revenue.segment_profit_matrix,
    "customers_by_country": customers.customers_by_country,
    "customers_by_state": customers.customers_by_state,
    "state_category_spend": customers.state_category_spend,
    "cohort_top_category": customers.cohort_top_category,
    "cohort_spend": customers.cohort_spend,
    "state_cohort_spend": customers.state_cohort_spend,
    "cohort_top_product": customers.cohort_top_product,
    "customer_line_average": windows.customer_line_average,
    "customer_running_revenue": windows.customer_running_revenue,
    "floor_area_by_country": stores.floor_area_by_country,
    "country_area_vs_sales": stores.country_area_vs_sales,
    "largest_stores": stores.largest_stores,
    "store_profit_ranking": stores.store_profit_ranking,
    "geoarea_reach": stores.geoarea_reach,
}

CURRENT_LINES = "_current_lines"
LOG_SCHEMA = "report STRING, row_count BIGINT"


def _committed(spark: SparkSession, log_path: str) -> dict:
    log = read_if_present(spark, log_path)
    if log is None:
        return {}
    return {r["report"]: r["row_count"] for r in log.collect()}


def _commit(spark: SparkSession, log_path: str, report: str, rows: int) -> None:
    spark.createDataFrame([(report, rows)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)


def run_all_reports(spark: SparkSession, star: Star, target: str, reports: dict | None = None,
                    parallelism: int = 4) -> DataFrame:
    """Compute every report into ``<target>/<report>`` and return (report, row_count).

    The current lines are reduced once and written to ``<target>/_current_lines``,
    and every report reads that table instead of reducing the feed again.
    Most reports end in a small aggregate whose last stages use few tasks,
    so up to ``parallelism`` reports are submitted at once from a thread
    pool and keep the executors busy between each other's stages.  Each
    finished report is appended to the log ``<target>/_committed`` (from
    this thread only, one append at a time); a restart skips logged reports
    and overwrites any folder left half-written.
    """
    reports = REPORTS if reports is None else reports
    log_path = f"{target}/_committed"
    done = _committed(spark, log_path)
    current_path = f"{target}/{CURRENT_LINES}"
    if CURRENT_LINES not in done:
        star.lines().write.mode("overwrite").parquet(current_path)
        _commit(spark, log_path, CURRENT_LINES, spark.read.parquet(current_path).count())
    reduced = star.with_current(spark.read.parquet(current_path))

    def write(name: str) -> tuple[str, int]:
        out = f"{target}/{name}"
        reports[name](reduced).write.mode("overwrite").parquet(out)
        return name, spark.read.parquet(out).count()

    pending = [name for name in reports if name not in done]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for finished in as_completed([pool.submit(write, name) for name in pending]):
            name, rows = finished.result()
            _commit(spark, log_path, name, rows)
    log = spark.read.parquet(log_path).where(F.col("report") != CURRENT_LINES)
    return log.groupBy("report").agg(F.max("row_count").alias("row_count"))


# --- combined scorecards -----------------------------------------------------

def _once(df: DataFrame) -> DataFrame:
    """Materialise an aggregate in the shared checkpoint folder so every part reads it once.

    Without this each branch of a combined report would reduce the lines
    again: column pruning makes the branches' plans differ, so Spark cannot
    share them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def segment_drilldown(star: Star, category: str = revenue.DEFAULT_CATEGORY,
                      subcategory: str = revenue.DEFAULT_SUBCATEGORY,
                      country: str = revenue.DEFAULT_COUNTRY) -> DataFrame:
    """One product segment drilled from category to subcategory, buyer country,
    month and season, as linked rows of one table.

    Columns: ``level`` (category, subcategory, country, year_month, season),
    ``parent`` (the member of the level above), ``member``, then lines,
    revenue, cost, profit, mean line margin and the member's share of its
    level's revenue.  The category's lines are reduced once to
    (subcategory, shopper, order day) sums; every level derives from them,
    and only per-shopper sums meet the shopper table.
    """
    prods = star.products.where(F.col("categoryname") == category).select("productkey", "subcategoryname")
    base = _once(with_line_measures(star.lines()).join(prods, "productkey")
                 .groupBy("subcategoryname", "customerkey", "orderdate").agg(*line_parts()))
    seg = base.where(F.col("subcategoryname") == subcategory)

    def level(df, name, parent, member):
        return df.select(F.lit(name).alias("level"), parent.cast("string").alias("parent"),
                         member.cast("string").alias("member"), *LINE_PARTS)

    cat = level(base.agg(*merge_parts(LINE_PARTS)), "category", F.lit(None), F.lit(category))
    sub = level(base.groupBy("subcategoryname").agg(*merge_parts(LINE_PARTS)), "subcategory",
                F.lit(category), F.col("subcategoryname"))
    per_shopper = seg.groupBy("customerkey").agg(*merge_parts(LINE_PARTS))
    shoppers = star.shoppers.select("customerkey", "countryfull")
    ctry = level(per_shopper.join(shoppers, "customerkey").groupBy("countryfull")
                 .agg(*merge_parts(LINE_PARTS)), "country", F.lit(subcategory), F.col("countryfull"))
    buyers = star.shoppers.where(F.col("countryfull") == country).select("customerkey")
    cal = star.calendar_days.select(F.col("calendar_date").alias("orderdate"), "yearmonthshort", "month")
    days = seg.join(buyers, "customerkey", "left_semi").join(cal, "orderdate")
    month = level(days.groupBy("yearmonthshort").agg(*merge_parts(LINE_PARTS)), "year_month",
                  F.lit(country), F.col("yearmonthshort"))
    season = level(days.groupBy("month").agg(*merge_parts(LINE_PARTS)), "season", F.lit(country), F.col("month"))
    rows = cat.unionByName(sub).unionByName(ctry).unionByName(month).unionByName(season)
    siblings = Window.partitionBy("level")
    # A level holds at most a few hundred members (countries, months).
    return rows.select(
        "level", "parent", "member", F.col("n").alias("lines"), *profit_columns(items=False),
        F.try_divide("revenue_c", F.sum("revenue_c").over(siblings)).alias("revenue_share"))


def store_scorecard(star: Star, online: str = stores.ONLINE) -> DataFrame:
    """Every store with its own sales, its country's and its area's, from one pass over the lines.

    The lines are reduced once to (area, store, shopper) totals, kept in the
    checkpoint folder; store totals, country totals and each area's distinct
    buyers all derive from that aggregate.  One row per store: measures,
    size and profit ranks, country floor area and sales, and the area's
    distinct buyers and profit.
    """
    st = star.stores.select("storekey", "countryname", "countrycode", "state", "geoareakey",
                            "squaremeters", "closedate")
    base = _once(with_unit_measures(star.lines()).join(st.select("storekey", "geoareakey"), "storekey")
                 .groupBy("geoareakey", "storekey", "customerkey")
                 .agg(total_micros("price_m"), total_micros("margin_m"),
                      F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("n")))
    per_store = base.groupBy("storekey").agg(
        F.sum("price_m").alias("price_m"), F.sum("margin_m").alias("margin_m"),
        F.sum("units").alias("units"), F.sum("n").alias("lines"),
        F.count("customerkey").alias("buyers"))
    area_buyers = base.groupBy("geoareakey").agg(F.count_distinct("customerkey").alias("area_buyers"))
    card = st.join(per_store, "storekey", "left").join(area_buyers, "geoareakey", "left")
    physical = F.col("countryname") != online
    country = Window.partitionBy("countryname")
    area = Window.partitionBy("geoareakey")
    rank_window = Window.partitionBy(physical).orderBy(F.desc_nulls_first("squaremeters"), "storekey")
    profit_window = Window.partitionBy(F.col("margin_m").isNotNull()).orderBy(F.desc("margin_m"))
    # The store table is small: these windows run over a few hundred rows.
    return card.select(
        "storekey", "countryname", "countrycode", "state", "geoareakey", "squaremeters",
        (F.col("closedate").isNull() & physical.eqNullSafe(True)).alias("open_physical"),
        F.coalesce(F.col("lines"), F.lit(0)).alias("lines"),
        rounded_micros("price_m").alias("revenue"), rounded_micros("margin_m").alias("profit"),
        F.col("units").cast("long").alias("units"), F.col("buyers").cast("long").alias("buyers"),
        F.when(physical, F.row_number().over(rank_window)).alias("size_rank"),
        F.when(F.col("margin_m").isNotNull(), F.rank().over(profit_window)).alias("profit_rank"),
        F.sum("squaremeters").over(country).alias("country_squaremeters"),
        (F.sum("price_m").over(country) / 1e6).alias("country_revenue"),
        "area_buyers",
        (F.sum("margin_m").over(area) / 1e6).alias("area_profit"))


def cohort_report(star: Star, state: str = customers.DEFAULT_STATE) -> DataFrame:
    """The cohort reports of one state and of all shoppers, from one pass over the lines.

    Lines are reduced once to (shopper, category, product name) unit totals,
    joined to the shoppers and kept in the checkpoint folder; every part
    derives from that.  Rows: ``report`` is ``cohort_spend`` (the state's
    cohorts), ``top_category`` (the state's cohorts' top category, ties
    kept), ``state_cohort_spend`` (every state and cohort) or
    ``top_product`` (every cohort's top product name, ties kept); ``state``,
    ``cohort_bucket`` and ``item`` identify the row; revenue, profit and
    units are unit-basis totals.
    """
    prods = star.products.select("productkey", "categoryname", "productname")
    # Left join: spend parts keep lines of unknown products; the top-category
    # and top-product parts skip them, as a product join would.
    per_shopper = (with_unit_measures(star.lines()).join(prods.withColumn("known", F.lit(True)), "productkey", "left")
                   .groupBy("customerkey", "known", "categoryname", "productname")
                   .agg(total_micros("price_m"), total_micros("margin_m"),
                        F.sum("quantity").alias("units")))
    shoppers = star.shoppers.select("customerkey", "statefull", cohort_bucket("startdt").alias("cohort_bucket"))
    rows = _once(per_shopper.join(shoppers, "customerkey"))

    def totals(df, *keys):
        return df.groupBy(*keys).agg(F.sum("price_m").alias("price_m"), F.sum("margin_m").alias("margin_m"),
                                     F.sum("units").alias("units"))

    def shape(df, report, state_col, item_col):
        return df.select(F.lit(report).alias("report"), state_col.alias("state"), "cohort_bucket",
                         item_col.alias("item"), rounded_micros("price_m").alias("revenue"),
                         rounded_micros("margin_m").alias("profit"), F.col("units").cast("long").alias("units"))

    in_state = rows.where(F.col("statefull") == state)
    spend = shape(totals(in_state, "cohort_bucket"), "cohort_spend", F.lit(state), F.lit(None).cast("string"))
    cats = totals(in_state.where(F.col("cohort_bucket").isNotNull() & F.col("known")), "cohort_bucket",
                  "categoryname")
    top_cat = shape(top_per_group(cats, "cohort_bucket", F.desc_nulls_first("price_m")), "top_category",
                    F.lit(state), F.col("categoryname"))
    split = shape(totals(rows, "statefull", "cohort_bucket"), "state_cohort_spend", F.col("statefull"),
                  F.lit(None).cast("string"))
    prod = totals(rows.where(F.col("known")), "cohort_bucket", "productname")
    top_prod = shape(top_per_group(prod, "cohort_bucket", F.desc_nulls_first("price_m")), "top_product",
                     F.lit(None).cast("string"), F.col("productname"))
    return spend.unionByName(top_cat).unionByName(split).unionByName(top_prod)
