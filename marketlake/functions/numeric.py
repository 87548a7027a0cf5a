"""Rounding and ratio helpers written once so every caller rounds alike."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero.

    ``sign(x) * floor(abs(x) * 10^n + 0.5) / 10^n`` in double; adding 0.0
    turns a negative zero into a positive one.
    """
    x = _col(x).cast("double")
    scale = float(10 ** places)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def r1(x) -> Column:
    return round_half_away(x, 1)


def r2(x) -> Column:
    return round_half_away(x, 2)


def nonzero(x) -> Column:
    """``x`` with zero read as missing."""
    x = _col(x)
    return F.when(x != 0, x)


def safe_div(a, b) -> Column:
    """``a / b`` in double, null when ``b`` is null or zero."""
    a, b = _col(a).cast("double"), _col(b).cast("double")
    return F.try_divide(a, nonzero(b))


def pct(a, b) -> Column:
    """``r1(100 * a / b)``; null when either side is null or zero."""
    a, b = _col(a).cast("double"), _col(b).cast("double")
    return F.when((a != 0) & (b != 0), r1(F.lit(100.0) * a / b))


def nan_to_null(x) -> Column:
    x = _col(x)
    return F.when(~F.isnan(x), x)
