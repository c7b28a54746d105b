"""Build the calendar dimension for the order dates the lines span.

The drill-down reports join lines to a calendar table by order date.
This job derives that table from the data itself: one row per day from the
first to the last order date, in the layout of the delivered calendar.  It
serves to extend or check a delivered calendar.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.schemas import CALENDAR_DAYS
from tillroll.sources.tables import Star

MONDAY = "1970-01-05"


def _working_days(day) -> F.Column:
    """Working days (Monday to Friday) since a Monday long ago, up to and including ``day``."""
    since = F.datediff(day, F.lit(MONDAY).cast("date"))
    return F.floor(since / 7) * 5 + F.least(F.pmod(since, F.lit(7)) + 1, F.lit(5))


def calendar_for_range(days: DataFrame) -> DataFrame:
    """Calendar rows for a one-row frame with ``first_day``, ``last_day`` and ``counted``.

    ``counted`` is added to the working days since :data:`MONDAY`, so that
    ``workingdaynumber`` can go on from another calendar.
    """
    d = F.col("calendar_date")
    spine = days.where("first_day <= last_day").select(
        "counted", F.explode(F.sequence("first_day", "last_day")).alias("calendar_date"))
    quarter = F.quarter(d)
    working = (F.dayofweek(d).between(2, 6)).cast("int")
    cal = spine.select(
        d, F.date_format(d, "yyyyMMdd").cast("long").alias("datekey"), F.year(d).alias("year"),
        F.concat(F.lit("Q"), quarter, F.lit("-"), F.year(d)).alias("yearquarter"),
        (F.year(d) * 4 + quarter - 1).alias("yearquarternumber"),
        F.concat(F.lit("Q"), quarter).alias("quarter"),
        F.date_format(d, "MMMM yyyy").alias("yearmonth"), F.date_format(d, "MMM yyyy").alias("yearmonthshort"),
        (F.year(d) * 12 + F.month(d) - 1).alias("yearmonthnumber"),
        F.date_format(d, "MMMM").alias("month"), F.date_format(d, "MMM").alias("monthshort"),
        F.month(d).alias("monthnumber"), F.date_format(d, "EEEE").alias("dayofweek"),
        F.date_format(d, "EEE").alias("dayofweekshort"), F.dayofweek(d).alias("dayofweeknumber"),
        working.alias("workingday"), (_working_days(d) + F.col("counted")).alias("workingdaynumber"))
    return cal.select(*[F.col(f.name).cast(f.dataType) for f in CALENDAR_DAYS.fields])


def calendar_dimension(star: Star, first_day: date | None = None, last_day: date | None = None) -> DataFrame:
    """The calendar from ``first_day`` to ``last_day``, by default the order dates of the current lines.

    Working days are counted on from the delivered calendar, forwards and
    backwards; without one they start at the first day.
    """
    if first_day is not None and last_day is not None:
        span = star.order_lines.sparkSession.range(1).select(F.lit(first_day).alias("first_day"), F.lit(last_day).alias("last_day"))
    else:
        found = star.lines().agg(F.min("orderdate").alias("first_day"), F.max("orderdate").alias("last_day"))
        span = found.select(F.coalesce(F.lit(first_day), "first_day").alias("first_day"),
                            F.coalesce(F.lit(last_day), "last_day").alias("last_day"))
    known = star.calendar_days.agg(
        F.max_by(F.col("workingdaynumber") - _working_days(F.col("calendar_date")), "calendar_date")).scalar()
    return calendar_for_range(span.withColumn("counted", F.coalesce(
        known, F.lit(0) - _working_days(F.date_sub("first_day", 1)))))
