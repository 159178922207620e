"""Rounding and guarded division.

Reports round half to even. ``round`` on a double in Spark rounds half up on
the decimal text, so rounding is written as ``rint(x * 10^n) / 10^n`` which
gives the same results as NumPy and DuckDB's ``round_even``. Adding 0.0 turns
a negative zero into a positive one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, places: int) -> Column:
    scale = float(10 ** places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def r0(c) -> Column:
    return round_half_even(c, 0)


def r1(c) -> Column:
    return round_half_even(c, 1)


def r2(c) -> Column:
    return round_half_even(c, 2)


def r3(c) -> Column:
    return round_half_even(c, 3)


def r4(c) -> Column:
    return round_half_even(c, 4)


def ratio(numerator, denominator, default: float = 0.0) -> Column:
    """numerator / denominator as a double; ``default`` when the denominator is 0 or null."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.coalesce(F.try_divide(num, den), F.lit(default))


def pct(numerator, denominator) -> Column:
    """100 * numerator / denominator, 0 on a zero denominator (unrounded)."""
    return ratio(_col(numerator).cast("double") * F.lit(100.0), denominator)
