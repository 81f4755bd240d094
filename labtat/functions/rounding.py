"""Exact decimal rounding of ratios, half away from zero.

Reported metrics are ratios of integers (hit counts over result counts,
summed microseconds over counts).  Rounding the double quotient can flip a
tie (``round(1.005, 2)``), so the quotient is rounded in integer arithmetic:
``q = (2 * |num| * 10^d + |den|) div (2 * |den|)``, the sign restored, then
divided by ``10^d`` once as a double.  A zero denominator gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def floor_div(a: Column, b: Column) -> Column:
    """Exact ``a div b`` for non-negative integral ``a`` and positive ``b``, as decimal(38,0)."""
    a = a.cast(WIDE)
    b = b.cast(WIDE)
    return ((a - F.pmod(a, b)) / b).cast(WIDE)


def round_ratio(num: Column, den: Column, digits: int) -> Column:
    """``num / den`` rounded half away from zero to ``digits`` decimals, as a double.

    ``num`` and ``den`` must be integral (long or decimal with scale 0).
    """
    n = num.cast(WIDE)
    d = den.cast(WIDE)
    scale = 10 ** digits
    q = floor_div(F.abs(n) * F.lit(2 * scale) + F.abs(d), F.abs(d) * F.lit(2))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def pct(hits: Column, total: Column, digits: int = 2) -> Column:
    """``100 * hits / total`` rounded half away from zero; null when ``total`` is 0."""
    return round_ratio(hits.cast(WIDE) * F.lit(100), total, digits)


US_PER_MINUTE = 60_000_000


def mean_minutes(sum_us: Column, n: Column, digits: int = 1) -> Column:
    """Mean of microsecond durations, in minutes, rounded exactly."""
    return round_ratio(sum_us, n.cast(WIDE) * F.lit(US_PER_MINUTE), digits)


def sum_us(us: Column) -> Column:
    """Overflow-free sum of microsecond durations (decimal, exact)."""
    return F.sum(us.cast("decimal(20,0)"))
