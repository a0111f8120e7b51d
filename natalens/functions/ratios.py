"""Percentages and rates. All functions return null when the denominator is zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)


def per_thousand(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(F.try_multiply(numerator, F.lit(1000.0)), denominator)


def rounded_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two counts as a percentage, rounded half to even to one decimal: 1 of 16 gives 6.2.

    On a per-thousand scale, ties are exactly representable in binary, so this is exact for up to 8e12 deaths.
    """
    return F.rint(per_thousand(numerator, denominator)) / 10
