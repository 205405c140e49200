"""Exact half-up rounding of money totals and means.

Report money is summed as decimals, which is exact. Spark's decimal ``avg``
rounds the quotient to a fixed scale before any further rounding, so a mean
just below a half cent could round up twice on very large groups. The mean
helper therefore rounds the exact quotient ``total / count`` itself, from the
exact remainder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def half_up(col: Column, scale: int = 2) -> Column:
    """Decimal rounded half away from zero, returned as a double."""
    return F.round(col, scale).cast("double")


def half_up_ratio(numerator: Column, count: Column, scale: int = 2) -> Column:
    """round_half_up(numerator / count, scale), computed exactly, as a double."""
    return half_up_ratio_decimal(numerator, count, scale).cast("double")


def half_up_ratio_decimal(numerator: Column, count: Column, scale: int = 2) -> Column:
    """round_half_up(numerator / count, scale), computed exactly, as a decimal.

    ``numerator`` is an exact decimal (at most 20 digits before the point and
    10 after) and ``count`` a whole number. Null when count is null or zero.
    """
    power = F.lit(10**scale).cast(DecimalType(4, 0))
    shifted = numerator.cast(DecimalType(30, 10)) * power
    divisor = count.cast(DecimalType(20, 0))
    divisor = F.when(divisor != 0, divisor)
    remainder = shifted % divisor
    # (shifted - remainder) / divisor is a whole number, so the decimal
    # division is exact whatever scale Spark gives it.
    quotient = ((shifted - remainder) / divisor).cast(DecimalType(22, 0))
    twice = remainder + remainder
    bump = F.when(twice >= divisor, 1).when(twice <= -divisor, -1).otherwise(0)
    rounded = (quotient + bump).cast(DecimalType(22, 0))
    return (rounded / power).cast(DecimalType(22, scale))


def half_up_mean(total: Column, count: Column, scale: int = 2) -> Column:
    """Exact mean rounded half up; alias of ``half_up_ratio`` for readability."""
    return half_up_ratio(total, count, scale)


def half_up_total(exact: Column, large: Column) -> Column:
    """A total rounded half up, as a double: ``exact`` as a decimal and, if any, ``large`` amounts as a double."""
    return F.when(large.isNull(), half_up(exact)).otherwise(F.coalesce(exact.cast("double"), F.lit(0.0)) + large)


def half_up_total_mean(exact: Column, large: Column, count: Column) -> Column:
    """The mean of amounts summed as for ``half_up_total``; exact unless the total is too large for it."""
    fits = large.isNull() & exact.try_cast(DecimalType(30, 10)).isNotNull()
    mean = half_up_mean(F.when(fits, exact), count)
    return F.when(fits, mean).when(count > 0, half_up_total(exact, large) / count)
