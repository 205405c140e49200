"""Number recognition and exact numeric conversion for text fields.

Raw amounts arrive as text. The rules decide validity and sign from the text
itself, so that a value such as ``1e-400`` or ``-0`` is judged exactly and no
floating-point conversion can change the verdict. Money used in reports is
converted to decimals so that sums are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A finite decimal number: optional sign, digits with an optional fraction
# (".5" and "5." included) and an optional exponent. NaN and infinity fail.
FINITE_NUMBER_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Finite numbers of at least zero (-0 included) and above zero, each told in one match.
NOT_NEGATIVE_PATTERN = r"\A(\+?([0-9]+\.?[0-9]*|\.[0-9]+)|-(0+\.?0*|\.0+))([eE][+-]?[0-9]+)?\z"
POSITIVE_PATTERN = r"\A\+?(?=[0-9.]*[1-9])([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The pipeline's stricter shapes: digits only, and digits with an optional
# '.' followed by digits.
DIGITS_PATTERN = r"\A[0-9]+\z"
PLAIN_DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"

# Exact money for report sums: up to 18 digits before the point, 10 after.
WIDE_MONEY = DecimalType(28, 10)
# Money of the typed view: two decimals, eight digits before the point.
VIEW_MONEY = DecimalType(10, 2)
# Transaction totals of the typed view.
TOTAL_MONEY = DecimalType(20, 2)


def is_finite_number(trimmed: Column) -> Column:
    """True when the trimmed text is a finite decimal number; false for null."""
    return F.coalesce(trimmed.rlike(FINITE_NUMBER_PATTERN), F.lit(False))


def _mantissa_is_zero(trimmed: Column) -> Column:
    # A non-zero digit before any exponent marks a non-zero value.
    return ~trimmed.rlike(r"\A[+-]?[0-9.]*[1-9]")


def number_is_negative(trimmed: Column) -> Column:
    """For text that is a finite number: true when its value is below zero."""
    return trimmed.startswith("-") & ~_mantissa_is_zero(trimmed)


def number_is_positive(trimmed: Column) -> Column:
    """For text that is a finite number: true when its value is above zero."""
    return ~trimmed.startswith("-") & ~_mantissa_is_zero(trimmed)


def exact_decimal(trimmed: Column, dtype: DecimalType = WIDE_MONEY) -> Column:
    """The number as a decimal, rounded half up to the type's scale; null when unreadable."""
    return trimmed.try_cast(dtype)


def large_amount(trimmed: Column) -> Column:
    """The number as a double where it is too large for exact money, else null."""
    return F.when(exact_decimal(trimmed).isNull(), trimmed.try_cast("double"))


def whole_part(trimmed: Column, dtype: str = "int") -> Column:
    """Whole-number part of a numeric text (1.5 and 15e-1 give 1), null outside the type's range.

    It is cut out of the digits, as a conversion could round up the digits behind it.
    """
    sign = F.when(trimmed.startswith("-"), F.lit("-0")).otherwise(F.lit("0"))
    before, after = (F.regexp_extract(trimmed, rf"\A[+-]?([0-9]*)\.?([0-9]*)", i) for i in (1, 2))
    exponent = F.regexp_extract(trimmed, r"[eE]([+-]?[0-9]+)\z", 1)
    # An exponent too long for a number moves every digit away.
    places = F.coalesce(exponent.try_cast("int"), F.when(exponent.startswith("-"), -10_000_000).otherwise(10_000_000))
    digits, point = F.concat(before, after), F.length(before) + F.greatest(F.least(places, F.lit(10_000_000)), F.lit(-10_000_000))
    # A whole part that ends more than 40 zeros after its digits is zero or out of any type's range.
    moved = F.when(point <= 0, F.lit("")).otherwise(F.rpad(digits, F.least(point, F.length(digits) + 40), "0"))
    whole = F.when(exponent == "", before).otherwise(moved)
    return F.when(is_finite_number(trimmed), F.concat(sign, whole).try_cast(dtype))
