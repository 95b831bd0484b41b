"""Rounding and small numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col, decimals: int) -> Column:
    """Scale, round half to even, unscale: the NumPy rounding rule.

    Spark's round() rounds half up on the decimal value and bround() works on
    the decimal expansion; scaling the double first reproduces NumPy exactly.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** decimals)
    return F.rint(c * scale) / scale


def exact_mean(col, decimals: int = 6) -> Column:
    """Mean of a fixed-decimal column: decimal sum, then one double division.

    Summing doubles depends on the order rows arrive in, and a mean that lands
    on a rounding tie could then flip; a decimal sum does not depend on order.
    """
    c = F.col(col) if isinstance(col, str) else col
    total = F.sum(c.cast(f"decimal(18,{decimals})")).cast("double")
    return F.try_divide(total, F.count(c).cast("double"))


def int_mean(col) -> Column:
    """Mean of an integer column as exact integer sum over count (null if none)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c.cast("long")).cast("double"), F.count(c).cast("double"))
