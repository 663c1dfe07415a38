"""Safe numeric parsing of dirty text. These expressions never raise, regardless of the input or ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    substring_index,
    try_divide,
    when,
)

from rollbook.functions.text import strip

BYTE_ORDER_MARK = "\ufeff"

_NUMBER_PATTERN = (
    r"(?U)^\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z"
)
_INTEGER_PATTERN = r"^[0-9]++(?:\.0)?\z"
_BIGINT_OVERFLOW_DIGITS = 20


def to_integer(text: Column) -> Column:
    """Parse a decimal string as a bigint, truncating toward zero.

    Returns null for non-numeric text or on 64-bit overflow. Byte order marks and surrounding whitespace are ignored.
    """
    without_bom = replace(text, lit(BYTE_ORDER_MARK))
    digits = when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1)
    ).otherwise(_extract_integer_part(without_bom))
    return digits.try_cast("bigint")


def to_rounded_integer(text: Column) -> Column:
    """Parse a decimal string as an int, rounding half away from zero.

    Returns null for non-numeric text, for text with a byte order mark, or on 32-bit overflow.
    """
    tenths = _extract_integer_part(text, shift=1).try_cast("decimal(21,0)")
    integer_part = substring_index(text, ".", 1).try_cast("int")
    return when(text.rlike(_INTEGER_PATTERN), integer_part).otherwise(
        F.round(tenths / 10).try_cast("int")
    )


def to_double(text: Column) -> Column:
    """Parse a decimal string as a double; null for non-numeric text, text with a byte order mark, or on overflow."""
    return when(
        text.rlike(_NUMBER_PATTERN), finite_or_null(strip(text).try_cast("double"))
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null unless the denominator is positive."""
    return when(denominator > 0, try_divide(numerator, denominator))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero."""
    return try_divide(numerator * 100.0, denominator)


def _extract_integer_part(text: Column, shift: int = 0) -> Column:
    """Return the sign and digits of the integer part of ``text * 10**shift``, or null for non-numeric text.

    The decimal point is shifted by string manipulation. Casting to double would lose precision beyond 2**53,
    and casting to decimal would round long fractions up and fail on very large exponents.
    """
    sign = regexp_extract(text, r"^[^0-9.-]*(-?)", 1)
    significant_digits = regexp_replace(text, r"(?s)^[^1-9eE]+|[eE].*|[^0-9]", "")
    decimal_places = length(regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = coalesce(
        regexp_extract(text, r"[eE]([+-]?[0-9]+)", 1).try_cast("double"), lit(0.0)
    )
    width = length(significant_digits) - decimal_places + exponent + shift
    clamped_width = greatest(
        lit(0), least(width, lit(_BIGINT_OVERFLOW_DIGITS))
    ).try_cast("int")
    return when(
        text.rlike(_NUMBER_PATTERN),
        concat(sign, lit("0"), rpad(significant_digits, clamped_width, "0")),
    )
