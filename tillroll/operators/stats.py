"""Correlation and least-squares fits as single aggregates.

Both are computed from central moments that Spark merges exactly across
partitions, so the work is one partial aggregate and a one-row result.
A constant column or fewer than two pairs gives NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pearson(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """One row: ``pairs`` and Pearson's ``correlation`` of complete (x, y) pairs."""
    stats = pairs.agg(F.count(F.lit(1)).alias("pairs"),
                      F.covar_samp(x, y).alias("cov"),
                      F.stddev_samp(x).alias("sx"),
                      F.stddev_samp(y).alias("sy"))
    denominator = F.col("sx") * F.col("sy")
    r = F.when((F.col("pairs") >= 2) & (denominator > 0), F.col("cov") / denominator)
    # Clamp rounding noise so the value stays a correlation.
    r = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return stats.select(F.col("pairs").cast("long"), r.alias("correlation"))


def least_squares(pairs: DataFrame, x: str, y: str) -> DataFrame:
    """One row: ``pairs``, ``slope``, ``intercept`` and ``r2`` of the OLS fit of y on x."""
    stats = pairs.agg(F.count(F.lit(1)).alias("pairs"),
                      F.covar_pop(x, y).alias("cxy"),
                      F.var_pop(x).alias("vx"),
                      F.var_pop(y).alias("vy"),
                      F.avg(x).alias("mx"),
                      F.avg(y).alias("my"))
    ok = (F.col("pairs") >= 2) & (F.col("vx") > 0)
    slope = F.when(ok, F.col("cxy") / F.col("vx"))
    intercept = F.when(ok, F.col("my") - F.col("cxy") / F.col("vx") * F.col("mx"))
    r2 = F.when(ok & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return stats.select(F.col("pairs").cast("long"), slope.alias("slope"),
                        intercept.alias("intercept"), r2.alias("r2"))
