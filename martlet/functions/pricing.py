"""Price expressions: tiers, money rounding and exact decimal means."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tier names, from cheapest to dearest.
BUDGET, MID_RANGE, PREMIUM = "Budget", "Mid-Range", "Premium"


def price_tier(price: Column, low: float | Decimal = 1000, high: float | Decimal = 3000) -> Column:
    """``Budget`` below ``low``, ``Mid-Range`` from ``low`` to ``high`` inclusive, else ``Premium``.

    A missing price falls through to ``Premium``, like a CASE without a match.
    """
    lo, hi = F.lit(Decimal(str(low))), F.lit(Decimal(str(high)))
    return F.when(price < lo, BUDGET).when(price.between(lo, hi), MID_RANGE).otherwise(PREMIUM)


def round_money(value: Column, scale: int = 2) -> Column:
    """Round half away from zero (``F.round``, not banker's ``F.bround``)."""
    return F.round(value, scale)


def exact_mean(total: Column, count: Column) -> Column:
    """The mean ``total / count`` of a decimal sum, null when ``count`` is 0.

    Spark's ``avg`` of a decimal rounds to six places before any later
    rounding; dividing the exact sum by the count keeps twenty places, so a
    final two-place rounding is not a double rounding.
    """
    return F.when(count > 0, total / count.cast(T.DecimalType(20, 0)))


def rounded_mean(total: Column, count: Column, scale: int = 2, precision: int = 14) -> Column:
    """``exact_mean`` rounded once, half away from zero, as ``decimal(precision, scale)``."""
    return round_money(exact_mean(total, count), scale).cast(T.DecimalType(precision, scale))
