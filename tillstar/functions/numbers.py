"""Exact decimal arithmetic for money.

Rounding is half away from zero (``F.round`` on decimals; never ``bround``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schemas import MONEY


def round_half_away(c: Column, scale: int = 0, precision: int = 38) -> Column:
    """Round a decimal half away from zero and fix the result type."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def to_money(c: Column) -> Column:
    """Convert a sheet number (double) to ``decimal(20,4)``.

    The double is read by its shortest decimal representation and rounded
    half away from zero to four places.  Values that do not fit become null;
    range checks are done separately on the raw value.
    """
    return c.try_cast(MONEY)


def margin_pct(profit_sum: Column, sales_sum: Column) -> Column:
    """100 * profit / sales, rounded once, half away from zero, to 2 places.

    Works in exact hundredths of a percent: with ``n = 20000*|p| + |s|`` and
    ``d = 2*|s|``, ``floor(n / d)`` equals ``round_half_up(10000*|p|/|s|)``.
    The floor is taken as ``(n - n % d) / d``, an exact decimal quotient, so
    no intermediate rounding can move the second decimal (a plain decimal
    division rounds the quotient to six places first).  Zero sales give null.
    """
    abs_p = F.abs(profit_sum)
    abs_s = F.abs(sales_sum)
    num = abs_p * F.lit(20000) + abs_s
    den = F.nullif(abs_s * F.lit(2), F.lit(0))
    hundredths = ((num - num % den) / den).cast("decimal(38,0)")
    value = (hundredths * F.lit(0.01).cast("decimal(3,2)")).cast("decimal(38,2)")
    negative = (F.signum(profit_sum) * F.signum(sales_sum)) < 0
    return F.when(negative, -value).otherwise(value).cast("decimal(38,2)")
