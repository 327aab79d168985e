"""League statistics as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def signed_difference(a: Column, b: Column) -> Column:
    """``a - b``, negative when ``b`` is larger; null when either is null."""
    return a - b


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; null for a zero or null denominator."""
    return F.try_divide(numerator.cast(T.DoubleType()), denominator.cast(T.DoubleType()))


def round_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """The exact fraction rounded to ``places`` decimals, a half going to the even digit.

    The division is done in decimal arithmetic, so 1/40 is exactly 0.025 and
    rounds to 0.02, where a double would already carry a binary error. The
    result is a double; null for a zero or null denominator.
    """
    exact = F.try_divide(numerator.cast(T.DecimalType(20, 0)), denominator.cast(T.DecimalType(20, 0)))
    return F.bround(exact, places).cast(T.DoubleType())


def closeness_to_zero(value: Column) -> Column:
    """``-abs(value)``: larger means closer to zero, for use with max-based ranking."""
    return -F.abs(value)
