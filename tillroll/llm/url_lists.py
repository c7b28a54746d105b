"""Judge web captures by the list entries that were active when they were made.

A list changes over time: a domain is added, taken off, added again.  Each
dated change opens a validity interval that the next change of that domain
closes.  A capture is then matched with the intervals of its own host and of
every parent domain at the time it was fetched, not with today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Lower-case host of a URL, or NULL where there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.regexp_replace(F.lower(host), r"\.+$", ""), F.lit(""))


def domain_levels(host: Column) -> Column:
    """The host and its parent domains: ``a.b.org`` gives a.b.org, b.org and org."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(
        F.slice(parts, i, F.size(parts) - i + 1), "."))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``domain, valid_from, valid_to, listed`` from dated changes.

    ``changes`` has ``domain``, ``changed_at`` and ``listed`` (false where
    the domain was taken off).  Of several changes at one time, a listing
    wins.  ``valid_to`` is exclusive, NULL for the latest change.  Changes
    without a domain or time are ignored.
    """
    clean = changes.where("domain is not null and changed_at is not null").groupBy(
        F.lower("domain").alias("domain"), F.col("changed_at").alias("valid_from")).agg(
        F.bool_or(F.coalesce("listed", F.lit(False))).alias("listed"))
    later = Window.partitionBy("domain").orderBy("valid_from")
    return clean.withColumn("valid_to", F.lead("valid_from").over(later))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` (page_id, url, fetched_at) with the listing in force.

    Adds ``host``, ``blocked``, and ``matched_domain`` with ``listed_since``
    of the most specific active entry.  Intervals are cut into years, and
    captures meet them by domain and year, so one busy domain with a long
    history still spreads over many tasks.  A capture without host or time
    is not blocked.  Captures are told apart by their three columns.
    """
    pages = captures.select("page_id", "url", "fetched_at").withColumn("host", url_host(F.col("url")))
    horizon = pages.agg(F.max("fetched_at")).first()[0]
    active = validity_intervals(changes).where("listed")
    last = F.greatest(F.col("valid_from"), F.coalesce(F.col("valid_to"), F.lit(horizon), F.col("valid_from")))
    by_year = active.withColumn("year", F.explode(F.sequence(F.year("valid_from"), F.year(last))))
    levels = pages.withColumn("domain", F.explode_outer(domain_levels(F.col("host")))).withColumn(
        "year", F.year("fetched_at"))
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    matched = levels.alias("p").join(by_year.alias("e"), (F.col("p.domain") == F.col("e.domain"))
                                     & (F.col("p.year") == F.col("e.year")) & in_force, "left")
    entry = F.when(F.col("e.domain").isNotNull(), F.struct(
        F.length("e.domain").alias("size"), F.col("e.domain").alias("domain"), F.col("e.valid_from").alias("since")))
    return matched.groupBy("page_id", "url", "fetched_at", "host").agg(F.max(entry).alias("entry")).select(
        "page_id", "url", "fetched_at", "host", F.col("entry").isNotNull().alias("blocked"),
        F.col("entry.domain").alias("matched_domain"), F.col("entry.since").alias("listed_since"))
