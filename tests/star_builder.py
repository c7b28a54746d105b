"""Build small stars from hand-written rows; unspecified columns are NULL."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import SparkSession

from tillroll.sources.schemas import SCHEMAS
from tillroll.sources.tables import Star


def frame(spark: SparkSession, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    names = schema.fieldNames()
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def calendar_rows(first: dt.date, last: dt.date) -> list[dict]:
    rows, day = [], first
    while day <= last:
        rows.append({
            "calendar_date": day, "datekey": int(day.strftime("%Y%m%d")), "year": day.year,
            "monthnumber": day.month, "month": calendar.month_name[day.month],
            "monthshort": calendar.month_abbr[day.month],
            "yearmonthshort": f"{calendar.month_abbr[day.month]} {day.year}",
        })
        day += dt.timedelta(days=1)
    return rows


def make_star(spark: SparkSession, **tables) -> Star:
    return Star(**{name: frame(spark, name, tables.get(name, [])) for name in SCHEMAS})
