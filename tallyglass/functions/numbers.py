"""Numeric parsing and safe arithmetic without rounding drift.

Spark's built-in casts are both too lenient (``'81d'``, ``'nan'``) and too strict (``'2006.0'`` as
an integer), so every parser validates the text against a regex first. Invalid input yields null.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName, as_column

# Possessive quantifiers keep matching linear on very long strings.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_WHOLE_NUMBER_PATTERN = r"\A[+-]?[0-9]++(?:\.0)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(number.cast("double")) < float("inf"), number)


def is_decimal_number(text: ColumnOrName) -> Column:
    """Check whether the text is ASCII digits with an optional sign, decimal point and exponent."""
    return as_column(text).rlike(_DECIMAL_PATTERN)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse a bigint, accepting only ASCII digits with an optional sign."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding spaces."""
    text = F.trim(as_column(text))
    return F.when(is_decimal_number(text), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse an integer-valued decimal string, such as ``'2006.0'`` or ``'1.5e3'``, as a bigint.

    The check compares digits directly to avoid floating-point precision loss.
    """
    text = F.trim(as_column(text))
    rounded = F.coalesce(text.try_cast("decimal(19,0)").try_cast("bigint"), F.lit(0))
    # The cast rounds, so it is exact only if the significant digits are unchanged.
    significant_digits = F.btrim(
        F.regexp_replace(text, "[eE].*|[^0-9]", ""), F.lit("0")
    )
    is_exact = significant_digits == F.btrim(rounded.cast("string"), F.lit("-0"))
    # Nearly all values are plain integers, so a cheap regex match skips the full check.
    fast_path = F.when(
        text.rlike(_WHOLE_NUMBER_PATTERN),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    )
    return fast_path.when(is_decimal_number(text) & is_exact, rounded)


def range_midpoint(text: ColumnOrName, number_pattern: str = "[0-9]+") -> Column:
    """Return the mean of the first two numbers in the text, or its only number, as an int.

    Rounds half-even. Returns null if there is no number or the result overflows an int.
    """
    numbers = F.regexp_extract_all(as_column(text), F.lit(number_pattern), 0)
    low, high = (F.get(numbers, index).try_cast("double") for index in (0, 1))
    return F.rint((low + F.coalesce(high, low)) / 2).try_cast("int")


def sum_or_zero(values: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the exact quotient truncated towards zero, as a bigint."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    scale: int,
    *,
    half_even: bool = False,
) -> Column:
    """Divide an integer or decimal by a count, returning a decimal rounded to ``scale`` places.

    Ties round away from zero, or to even if ``half_even`` is set. Returns null if the denominator
    is 0. The exact quotient is rounded only once: dividing and then rounding would cause double
    rounding, which can push a value across the midpoint.
    """
    numerator = as_column(numerator)
    denominator = F.nullif(as_column(denominator), F.lit(0))
    scaled = F.abs(numerator) * 10**scale
    quotient = integer_divide(scaled, denominator)
    midpoint_diff = (scaled % denominator) * 2 - denominator
    round_up = (
        (midpoint_diff > 0) | ((midpoint_diff == 0) & (quotient % 2 == 1))
        if half_even
        else midpoint_diff >= 0
    )
    magnitude = (quotient + round_up.cast("int")) * Decimal(1).scaleb(-scale)
    return magnitude * F.when(numerator < 0, -1).otherwise(1)


def percent(part: ColumnOrName, total: ColumnOrName, scale: int = 2) -> Column:
    """Return ``100 * part / total`` as a double rounded half-even, or null if ``total`` is 0."""
    return rounded_ratio(as_column(part) * 100, total, scale, half_even=True).cast(
        "double"
    )


def round_float_noise(statistic: ColumnOrName) -> Column:
    """Round a statistic to nine places to remove floating-point noise from summation order.

    Apply this before ranking or further rounding so mathematically equal values compare equal.
    """
    return F.round(statistic, 9)
