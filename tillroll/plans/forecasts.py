"""Revenue to come, per category and per buyer."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index, month_start
from tillroll.functions.money import line_revenue_cents
from tillroll.plans.buyers import monthly_revenue
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import Star

YEAR = 12
#: A buyer's revenue is learned from so many past years, each a row of examples.
TAUGHT_YEARS = 3
FEATURES = ("last_year", "three_years", "all_years")


def forecast_category_revenue(star: Star, months: int = 12) -> DataFrame:
    """Each category's revenue for the coming months, from its trend and its season.

    The model is a straight line plus a constant per calendar month, fitted by
    least squares.  Deviations from the means of the calendar months give the
    slope, so the fit takes sums only.  ``typical_error`` is the root of the mean
    squared error over the past.  Categories need two years of data.
    """
    days = star.calendar_days.select(F.col("calendar_date").alias("orderdate"))
    sold = star.lines().select("productkey", month_index("orderdate").alias("month"), "orderdate",
                               F.coalesce(line_revenue_cents(), F.lit(0)).alias("revenue_c")).join(
        days, "orderdate").join(star.products.select("productkey", "categoryname"), "productkey").groupBy(
        "categoryname", "month").agg(F.sum("revenue_c").alias("revenue_c"))
    first, last = (sold.agg(f("month")).scalar() for f in (F.min, F.max))
    series = sold.groupBy("categoryname").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "revenue_c"))).alias("by_month")).where(
        last - first + 1 >= 2 * YEAR).select("categoryname", "by_month", F.explode(F.sequence(first, last)).alias("month")).select(
        "categoryname", "month", (F.col("month") % YEAR).alias("season"),
        (F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0)) / 100.0).alias("revenue"))
    season, category = Window.partitionBy("categoryname", "season"), Window.partitionBy("categoryname")
    off = series.withColumns({"mean_month": F.avg("month").over(season), "mean_revenue": F.avg("revenue").over(season)})
    dt, dy = F.col("month") - F.col("mean_month"), F.col("revenue") - F.col("mean_revenue")
    sloped = off.withColumn("slope", F.sum(dt * dy).over(category) / F.sum(dt * dt).over(category))
    missed = sloped.withColumn("typical_error", F.sqrt(F.avg(F.pow(dy - F.col("slope") * dt, F.lit(2))).over(category)))
    means = missed.groupBy("categoryname", "season").agg(
        *[F.first(c).alias(c) for c in ("mean_month", "mean_revenue", "slope", "typical_error")])
    coming = means.withColumn("month", F.explode(F.sequence(last + 1, last + months))).where(
        F.col("month") % YEAR == F.col("season"))
    return coming.select("categoryname", month_start("month").alias("month"),
                         (F.col("mean_revenue") + F.col("slope") * (F.col("month") - F.col("mean_month"))).alias("forecast"),
                         "typical_error").orderBy("categoryname", "month")


def _year_ahead(months: DataFrame, cutoffs: list[int], first: int) -> DataFrame:
    """Per buyer known before a cutoff: past revenue a year (dollars) and that of the year after it."""
    at = F.explode(F.array(*[F.lit(c) for c in cutoffs]))
    age = F.col("cutoff") - F.col("month")
    revenue = F.col("revenue_c") / 100.0

    def between(low, high):
        return F.sum(F.when((age >= low) & (age <= high), revenue).otherwise(0.0))

    years = (F.col("cutoff") - first) / float(YEAR)
    return months.withColumn("cutoff", at).where(age > -YEAR).groupBy("customerkey", "cutoff").agg(
        F.max(age).alias("seen"), between(1, YEAR).alias("last_year"), between(1, 3 * YEAR).alias("three_years"),
        between(1, 1 << 30).alias("all_years"), between(1 - YEAR, 0).alias("next_year")).where("seen > 0").withColumns({
            "three_years": F.col("three_years") / F.least(F.lit(3.0), years), "all_years": F.col("all_years") / years})


def _predicted(months: DataFrame, cutoff: int, first: int) -> DataFrame:
    """Revenue of each known buyer in the year from ``cutoff`` on, learned from the years before it.

    The taught years all end before the cutoff, so nothing after it can change
    a prediction.  Without a full year to learn from, the last year repeats.
    """
    rows = _year_ahead(months, [cutoff], first)
    taught = [c for c in (cutoff - YEAR * i for i in range(1, TAUGHT_YEARS + 1)) if c - first >= YEAR]
    if not taught:
        return rows.withColumn("predicted_revenue", F.greatest("last_year", F.lit(0.0)))
    known = months.where(F.col("month") < cutoff)
    gather = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LinearRegression(labelCol="next_year", regParam=0.01).fit(gather.transform(_year_ahead(known, taught, first)))
    return model.transform(gather.transform(rows)).withColumn(
        "predicted_revenue", F.greatest("prediction", F.lit(0.0)))


def predict_buyer_revenue(star: Star, target: str | None = None) -> DataFrame:
    """Each buyer's actual and predicted revenue over the last twelve months.

    The predictions come from earlier months alone, so the two columns show how
    good they are.  With ``target``, predictions for the twelve months to come,
    learned from all lines, are written there (``customerkey, predicted_revenue``).
    """
    days = star.calendar_days.select(F.col("calendar_date").alias("orderdate"))
    months = monthly_revenue(star.lines().join(days, "orderdate"))
    # Read for every fit and prediction; written once, the feed behind it is reduced once.
    checkpoint_dir(months.sparkSession)
    months = months.checkpoint()
    first, last = months.agg(F.min("month"), F.max("month")).first()
    if first is None:
        first = last = 0
    if target is not None:
        _predicted(months, last + 1, first).select("customerkey", "predicted_revenue").write.mode(
            "overwrite").parquet(target)
    return _predicted(months, last + 1 - YEAR, first).select(
        "customerkey", F.col("next_year").alias("actual_revenue"), "predicted_revenue")
