"""Months of dates and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_MICROS = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_month(moment) -> Column:
    """First day of the month of a time in UTC, whatever the session's time zone."""
    day = F.floor(F.unix_micros(_col(moment)) / _DAY_MICROS).cast("int")
    return F.trunc(F.date_from_unix_date(day), "month")


def month_index(day) -> Column:
    """Months since year 0, so that differences count months."""
    return F.year(_col(day)) * 12 + F.month(_col(day)) - 1


def month_start(index) -> Column:
    """First day of the month with that :func:`month_index`."""
    i = _col(index)
    return F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))
