"""Data-health reports over the delivered tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import micros
from tillroll.functions.text import canonical_label, clean_code
from tillroll.operators.keys import key_summary, null_counts
from tillroll.sources.schemas import KEYS, LINE_COLUMNS, LINE_KEY, SCHEMAS
from tillroll.sources.tables import Star

TABLES = tuple(SCHEMAS)

# The five references of an order line: column, referenced table, its key.
REFERENCES = (
    ("customerkey", "shoppers", "customerkey"),
    ("productkey", "products", "productkey"),
    ("storekey", "stores", "storekey"),
    ("orderdate", "calendar_days", "calendar_date"),
    ("deliverydate", "calendar_days", "calendar_date"),
)

# Columns whose values name things in reports, and so must not split.
LABEL_COLUMNS = (
    ("products", "categoryname"),
    ("products", "subcategoryname"),
    ("shoppers", "countryfull"),
    ("shoppers", "statefull"),
    ("stores", "countryname"),
    ("stores", "state"),
    ("order_lines", "currencycode"),
)

BASE_CURRENCY = "USD"


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(star: Star) -> DataFrame:
    """NULL and repeated natural keys in each delivered table (no version reduction)."""
    return _union([key_summary(star.table(t), t, KEYS[t]) for t in TABLES])


def _as_long(column: str) -> F.Column:
    """Reference values as one type: keys as they are, dates as day numbers."""
    c = F.col(column)
    return F.unix_date(c).cast("long") if column.endswith("date") else c.cast("long")


def check_foreign_keys(star: Star) -> DataFrame:
    """Current lines whose reference columns point at no row of the referenced table.

    One pass: each line is unfolded into its five (reference, value) pairs,
    counted per distinct value with a partial aggregate, and only those
    distinct values are matched against the referenced keys.
    """
    lines = star.lines()
    pairs = ", ".join(f"'{col}', {_expr_long(col)}" for col, _t, _k in REFERENCES)
    values = (lines.selectExpr(f"stack({len(REFERENCES)}, {pairs}) AS (column_name, value)")
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("lines")))
    known = _union([
        star.table(table).select(F.lit(col).alias("column_name"), _as_long(key).alias("value"))
        .distinct().withColumn("known", F.lit(True))
        for col, table, key in REFERENCES])
    matched = values.join(known, ["column_name", "value"], "left")
    return (matched.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("lines")).otherwise(0)).alias("checked"),
        F.sum(F.when(F.col("value").isNotNull() & F.col("known").isNull(), F.col("lines"))
              .otherwise(0)).alias("orphans"),
        F.sum(F.when(F.col("value").isNull(), F.col("lines")).otherwise(0)).alias("null_values"))
        .select("column_name", F.col("checked").cast("long"), F.col("orphans").cast("long"),
                F.col("null_values").cast("long")))


def _expr_long(column: str) -> str:
    return f"CAST(unix_date({column}) AS BIGINT)" if column.endswith("date") else f"CAST({column} AS BIGINT)"


def duplicate_order_lines(star: Star) -> DataFrame:
    """Keys delivered more than once, with distinct versions and exact repeats.

    Versions of a key are told apart by a 128-bit fingerprint of all columns,
    so that tasks hold two numbers a row instead of the whole row.
    """
    # A hash passes over NULLs, so which columns are NULL is hashed too.
    values = [*[F.col(c) for c in LINE_COLUMNS], *[F.col(c).isNull() for c in LINE_COLUMNS]]
    per_key = star.order_lines.groupBy(*LINE_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.xxhash64(*values), F.xxhash64(F.lit("second"), *values)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
    return (per_key.where(F.col("rows") > 1)
            .select(*LINE_KEY, "versions", (F.col("rows") - F.col("versions")).alias("repeats"),
                    "first_loaded_at", "last_loaded_at"))


def exchange_rate_check(star: Star, base_currency: str = BASE_CURRENCY) -> DataFrame:
    """Current lines whose stored rate disagrees with the daily rate table, or has none.

    Rates are compared after rounding each to six decimals.  The rate table
    is one row per day and currency pair and does not grow with sales.
    """
    lines = (star.lines().where(F.col("exchangerate").isNotNull())
             .select("orderkey", "linenumber", "orderdate", "exchangerate",
                     clean_code("currencycode").alias("currency")))
    rates = (star.fx_rates.where(F.col("fromcurrency") == base_currency)
             .select(F.col("rate_date").alias("orderdate"), F.col("tocurrency").alias("currency"),
                     F.col("exchange_rate").alias("expected_rate")))
    checked = lines.join(rates, ["orderdate", "currency"], "left")
    status = (F.when(F.col("expected_rate").isNull(), F.lit("no_rate"))
              .when(micros("exchangerate") != micros("expected_rate"), F.lit("mismatch")))
    return (checked.withColumn("status", status).where(F.col("status").isNotNull())
            .select("orderkey", "linenumber", "currency", "exchangerate", "expected_rate", "status"))


def null_profile(star: Star) -> DataFrame:
    """NULL count of every column of every delivered table."""
    return _union([null_counts(star.table(t), t) for t in TABLES])


def calendar_coverage(star: Star) -> DataFrame:
    """Order and delivery dates of current lines that the calendar lacks, with line counts."""
    dates = (star.lines()
             .selectExpr("stack(2, 'order', orderdate, 'delivery', deliverydate) AS (role, missing_date)")
             .where(F.col("missing_date").isNotNull())
             .groupBy("role", "missing_date").agg(F.count(F.lit(1)).alias("lines")))
    calendar = star.calendar_days.select(F.col("calendar_date").alias("missing_date"))
    return dates.join(calendar, "missing_date", "left_anti").select("role", "missing_date", "lines")


def fx_rate_gaps(star: Star) -> DataFrame:
    """Calendar days on which a currency pair that occurs in the rate table has no rate.

    Works from each pair's observed days: calendar days are numbered, the
    gaps between a pair's consecutive observed days (and before its first
    and after its last) are expanded into the missing day numbers, and
    only those are mapped back to dates.  No pair-by-day grid is built.
    """
    days = star.calendar_days.select(
        F.col("calendar_date").alias("rate_date"),
        F.row_number().over(Window.orderBy("calendar_date")).alias("day_no"))
    # The calendar is one row per day (ten years is 3,653 rows): its size is
    # a scalar worth fetching, and the numbering window over it is small.
    last_day = star.calendar_days.count()
    pairs = star.fx_rates.select("fromcurrency", "tocurrency").distinct()
    observed = (star.fx_rates.select("rate_date", "fromcurrency", "tocurrency").distinct()
                .join(days, "rate_date").select("fromcurrency", "tocurrency", "day_no"))
    pair = Window.partitionBy("fromcurrency", "tocurrency").orderBy("day_no")
    inner_gaps = (observed.withColumn("next_no", F.lead("day_no").over(pair))
                  .where(F.col("next_no").isNotNull())
                  .select("fromcurrency", "tocurrency", (F.col("day_no") + 1).alias("lo"),
                          (F.col("next_no") - 1).alias("hi")))
    bounds = pairs.join(observed.groupBy("fromcurrency", "tocurrency")
                        .agg(F.min("day_no").alias("first_no"), F.max("day_no").alias("last_no")),
                        ["fromcurrency", "tocurrency"], "left")
    head = bounds.select("fromcurrency", "tocurrency", F.lit(1).alias("lo"),
                         F.coalesce(F.col("first_no") - 1, F.lit(last_day)).alias("hi"))
    tail = bounds.where(F.col("last_no").isNotNull()).select(
        "fromcurrency", "tocurrency", (F.col("last_no") + 1).alias("lo"), F.lit(last_day).alias("hi"))
    gaps = inner_gaps.unionByName(head).unionByName(tail).where(F.col("lo") <= F.col("hi"))
    missing = gaps.select("fromcurrency", "tocurrency",
                          F.explode(F.sequence("lo", "hi")).alias("day_no"))
    return missing.join(days, "day_no").select("rate_date", "fromcurrency", "tocurrency")


def label_variants(star: Star) -> DataFrame:
    """Stored label values that collapse to one canonical form (NFC, trimmed, lower case)."""
    frames = []
    for table, column in LABEL_COLUMNS:
        values = (star.table(table).where(F.col(column).isNotNull())
                  .groupBy(F.col(column).alias("variant")).agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn("canonical", canonical_label("variant"))
                  .withColumn("column_name", F.lit(f"{table}.{column}")))
        frames.append(values)
    values = _union(frames)
    group = Window.partitionBy("column_name", "canonical")
    return (values.withColumn("spellings", F.count(F.lit(1)).over(group))
            .where(F.col("spellings") > 1)
            .select("column_name", "canonical", "variant", "rows"))


def integrity_report(star: Star) -> DataFrame:
    """One table of data-health counts: key breaches, orphans, rate mismatches, calendar gaps."""
    pk = check_primary_keys(star).select(
        F.lit("primary_key").alias("check_name"), F.col("table_name").alias("subject"),
        (F.col("null_keys") + F.col("extra_rows")).alias("violations"))
    # An order date without a calendar day is both a foreign key breach and a calendar gap.
    checks = F.when(F.col("column_name") == "orderdate", F.array(F.lit("foreign_key"), F.lit("calendar"))).otherwise(
        F.array(F.lit("foreign_key")))
    fk = check_foreign_keys(star).select(
        F.explode(checks).alias("check_name"),
        F.concat(F.lit("order_lines."), F.col("column_name")).alias("subject"),
        F.col("orphans").alias("violations"))
    fx = exchange_rate_check(star).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("exchange_rate").alias("check_name"), F.lit("order_lines.exchangerate").alias("subject"),
        "violations")
    return _union([pk, fk, fx])
