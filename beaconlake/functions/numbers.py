"""Numeric helpers. Ratios are rounded with exact arithmetic, so results don't depend on summation order."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is infinite or NaN."""
    return F.when(value.between(-sys.float_info.max, sys.float_info.max), value)


def clamp(value: Column, low: float, high: float) -> Column:
    return F.greatest(F.lit(low), F.least(F.lit(high), value))


def rounded_ratio(
    numerator: Column, denominator: Column, decimal_places: int
) -> Column:
    """Return the ratio rounded half away from zero to ``decimal_places``, or null if the denominator is 0.

    The numerator must have at most two decimal places and the denominator must be an integer. Integer
    division keeps one extra digit, which is enough to determine the rounding.
    """
    scale = 10 ** (decimal_places + 1)
    divisor = F.when(denominator != 0, denominator)
    return (
        F.round(
            F.call_function("div", numerator.cast("decimal(30,2)") * scale, divisor), -1
        )
        / scale
    )


def percentage(
    part: Column, total: Column, decimal_places: int | None = None
) -> Column:
    """Return ``part`` as a percentage of ``total``, optionally rounded, or null if ``total`` is 0."""
    if decimal_places is None:
        return F.try_divide(part * 100.0, total)
    return rounded_ratio(part * 100, total, decimal_places)
