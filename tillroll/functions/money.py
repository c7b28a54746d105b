"""Exact money arithmetic on stored doubles.

Prices, costs and rates are delivered as doubles with at most six decimals.
Summing or multiplying them as doubles drifts (1.005 * 3 is 3.0149999...),
and Spark's decimal multiplication falls back to ``BigDecimal`` for every
row.  Instead each amount is turned once into an exact whole number of
millionths ("micros") held in a ``long``; products, differences, sums and
half-away-from-zero rounding to cents then stay in 64-bit integer
arithmetic inside whole-stage code generation.  Results leave as doubles
only at the end, divided by their scale.

Range: a line value must stay below about 9e9 dollars (2**53 micros) for
the rounding step to be exact, far above any retail line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_UNIT = 1_000_000
MICROS_PER_CENT = 10_000
CENTS_PER_UNIT = 100


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(amount) -> Column:
    """An amount with at most six decimals as an exact long count of millionths."""
    return F.round(_col(amount) * float(MICROS_PER_UNIT)).cast("long")


def shift_round(value, divisor: int) -> Column:
    """``value / divisor`` rounded half away from zero, for a long or whole decimal ``value``."""
    v = _col(value)
    half = divisor // 2
    magnitude = F.call_function("div", F.abs(v) + half, F.lit(divisor))
    return F.when(v < 0, -magnitude).otherwise(magnitude)


def micros_to_cents(value) -> Column:
    """Round an exact micros amount half away from zero to whole cents."""
    return shift_round(value, MICROS_PER_CENT)


def cents_to_amount(cents) -> Column:
    """Cents as a double amount (the double nearest to the exact value)."""
    return (_col(cents) / float(CENTS_PER_UNIT)).cast("double")


def micros_to_amount(value) -> Column:
    """Micros as a double amount (the double nearest to the exact value)."""
    return (_col(value).cast("decimal(38,0)") / F.lit(MICROS_PER_UNIT)).cast("double")


def line_revenue_cents(netprice="netprice", quantity="quantity") -> Column:
    """``round(netprice * quantity, 2)`` in cents, exact."""
    return micros_to_cents(micros(netprice) * _col(quantity).cast("long"))


def line_cost_cents(unitcost="unitcost", quantity="quantity") -> Column:
    """``round(unitcost * quantity, 2)`` in cents, exact."""
    return micros_to_cents(micros(unitcost) * _col(quantity).cast("long"))


def line_profit_cents(netprice="netprice", unitcost="unitcost", quantity="quantity") -> Column:
    """``round(netprice * quantity - unitcost * quantity, 2)`` in cents, exact.

    Rounded from the unrounded difference, so it can differ from
    revenue - cost by a cent.
    """
    q = _col(quantity).cast("long")
    return micros_to_cents(micros(netprice) * q - micros(unitcost) * q)


def unit_margin_micros(netprice="netprice", unitcost="unitcost") -> Column:
    """``netprice - unitcost`` of one unit, exact, in micros."""
    return micros(netprice) - micros(unitcost)


# Exact decimal type of a local-currency line value: quantity (10 digits)
# times a unit price (up to 8 integer digits) times a rate (up to 6 integer
# digits), six decimals each.  The operand precisions are chosen so the
# product needs at most 38 digits; Spark would otherwise cut the scale.
CONVERTED_TYPE = "decimal(38,12)"


def _exact6(amount, precision: int) -> Column:
    return (micros(amount).cast("decimal(20,0)") / F.lit(MICROS_PER_UNIT)).cast(f"decimal({precision},6)")


def converted_value(quantity="quantity", netprice="netprice", exchangerate="exchangerate") -> Column:
    """``quantity * netprice * exchangerate`` as an exact decimal, unrounded."""
    q = _col(quantity).cast("decimal(10,0)")
    return (q * _exact6(netprice, 14) * _exact6(exchangerate, 12)).cast(CONVERTED_TYPE)


def converted_cents(quantity="quantity", netprice="netprice", exchangerate="exchangerate") -> Column:
    """``round(quantity * netprice * exchangerate, 2)`` in cents, exact.

    The double product is within a few units in the last place of the exact
    value, so rounding it gives the exact answer unless the value lies
    next to a half cent; only those rows take the exact decimal path.
    """
    cents = _col(quantity).cast("double") * _col(netprice) * _col(exchangerate) * 100.0
    offset = F.abs(cents - F.floor(cents) - 0.5)
    near_half = offset <= F.lit(1e-6) + F.abs(cents) * 1e-12
    fast = (F.signum(cents) * F.floor(F.abs(cents) + 0.5)).cast("long")
    exact = (F.round(converted_value(quantity, netprice, exchangerate), 2) * 100).cast("long")
    return F.when(near_half, exact).otherwise(fast)
