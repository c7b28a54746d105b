"""Labels derived from line measures and shopper attributes."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper edges of the margin bands, as shares of revenue.  A ratio equal to an
# edge belongs to the band below it ('25% - 35%' holds exactly 0.35); only the
# first edge belongs to the band above, so exactly 0.25 is '25% - 35%'.
MARGIN_EDGES = (0.25, 0.35, 0.45, 0.55, 0.65, 0.75)
NO_REVENUE = "No Revenue"

# Start-year cohorts of shoppers: first and last year, both included.
COHORT_RANGES = ((1980, 1985), (1986, 1990), (1991, 1995), (1996, 2000), (2001, 2005), (2006, 2010), (2011, 2015),
                 (2016, 2020))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _percent(edge: float) -> str:
    """An edge as a label, without trailing zeros: 0.125 is '12.5%'."""
    return f"{(Decimal(str(edge)) * 100).normalize():f}%"


def _ratio_vs(profit: Column, revenue: Column, edge: float) -> Column:
    """Sign of ``profit / revenue - edge``, compared exactly.

    Cross-multiplies the whole-cent values by the edge as a fraction of whole
    numbers, so no division or rounding takes place; the sign flips for a
    negative revenue.
    """
    above, below = Decimal(str(edge)).as_integer_ratio()
    diff = profit * below - revenue * above
    return F.when(revenue > 0, diff).otherwise(-diff)


def margin_band(revenue_cents="revenue_c", profit_cents="profit_c", edges: Sequence[float] = MARGIN_EDGES) -> Column:
    """Margin band of a line from its rounded revenue and profit; NULL for NULLs.

    ``edges`` are ascending shares of revenue; n edges make n + 1 bands.
    """
    if not edges or list(edges) != sorted(set(edges)):
        raise ValueError("band edges must ascend")
    r, p = _col(revenue_cents), _col(profit_cents)
    expr = (F.when(r.isNull() | p.isNull(), F.lit(None).cast("string"))
            .when(r == 0, NO_REVENUE)
            .when(_ratio_vs(p, r, edges[0]) < 0, f"< {_percent(edges[0])}"))
    for low, high in zip(edges, edges[1:]):
        expr = expr.when(_ratio_vs(p, r, high) <= 0, f"{_percent(low)} - {_percent(high)}")
    if len(edges) == 1:
        # The only edge closes the band above it.
        return expr.otherwise(f">= {_percent(edges[0])}")
    return expr.otherwise(f"> {_percent(edges[-1])}")


def cohort_bucket(startdt="startdt", ranges: Sequence[tuple[int, int]] = COHORT_RANGES) -> Column:
    """Cohort label of the year of ``startdt``, such as '1980 - 1985'; NULL outside ``ranges``."""
    year = F.year(_col(startdt))
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for first, last in ranges:
        expr = expr.when(year.between(first, last), f"{first} - {last}")
    return expr


def line_ratio(profit_cents="profit_c", revenue_cents="revenue_c") -> Column:
    """``profit / revenue`` as a double; NULL for NULLs and zero revenue."""
    r, p = _col(revenue_cents), _col(profit_cents)
    return F.when(r != 0, p.cast("double") / r.cast("double"))


def guarded_margin(profit_cents, revenue_cents, scale: int = 4) -> Column:
    """Margin of rounded totals: 0 for zero revenue, even without a profit, NULL for other NULLs,
    else ``profit / revenue`` rounded half away from zero to ``scale`` places."""
    r, p = _col(revenue_cents), _col(profit_cents)
    exact = p.cast("decimal(20,0)") / r.cast("decimal(20,0)")
    return (F.when(r == 0, F.lit(0.0))
            .when(p.isNull() | r.isNull(), F.lit(None).cast("double"))
            .otherwise(F.round(exact, scale).cast("double")))
