"""Numeric column expressions that handle missing values, infinities and parsing from strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    isnan,
    length,
    lit,
    ltrim,
    regexp_extract,
    rpad,
    rtrim,
    substring_index,
    try_divide,
    when,
)

PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_INTEGER_PATTERN = r"^([+-]?[0-9]+)(\.0+)?\z"
_SCIENTIFIC_PATTERN = r"^([+-]?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z"
_BIGINT_DIGITS = 19


def finite_or_null(number: Column) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    value = number.cast("double")
    # Spark orders NaN above infinity, so one comparison excludes both.
    return when(F.abs(value) < math.inf, value)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(number), number)


def is_missing(number: Column) -> Column:
    """Return true for null or NaN."""
    return number.isNull() | isnan(number)


def is_infinite(number: Column) -> Column:
    """Return true for positive or negative infinity."""
    return F.abs(number.cast("double")).eqNullSafe(math.inf)


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal (sign, digits, fraction) as a double. Any other string gives null."""
    return when(
        text.rlike(PLAIN_DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    )


def parse_bigint(text: Column) -> Column:
    """Parse a plain decimal as a bigint (``50.0`` gives 50), or return null if it is not exactly representable."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_scientific_bigint(text: Column) -> Column:
    """Parse a decimal with an optional exponent as a bigint (``1.5e1`` gives 15); null if not exactly representable."""
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, _SCIENTIFIC_PATTERN, group) for group in range(1, 5)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    power = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    n_integer_digits = length(digits) - length(fraction) + power
    fits_bigint = n_integer_digits.between(
        length(rtrim(digits, lit("0"))), _BIGINT_DIGITS
    )
    parsed = concat(sign, rpad(digits, n_integer_digits.try_cast("int"), "0")).try_cast(
        "bigint"
    )
    return when((integer_part != "") & (digits == ""), 0).when(fits_bigint, parsed)


def to_indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def total(amount: Column, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 instead of null if none match."""
    return coalesce(F.sum(amount if where is None else when(where, amount)), lit(0))


def iqr_bounds(q1: Column, q3: Column, factor: float) -> tuple[Column, Column]:
    """Return the lower and upper outlier bounds, ``factor`` interquartile ranges beyond the quartiles."""
    margin = (q3 - q1) * factor
    return q1 - margin, q3 + margin


def completeness(missing_cells: Column, total_cells: Column) -> Column:
    """Return the fraction of non-missing cells, rounded half-even to four decimals, or 1 if there are no cells."""
    # A single division preserves exact rounding ties, which 1 - missing / total would not.
    return coalesce(
        bround(try_divide(total_cells - missing_cells, total_cells), 4), lit(1.0)
    )
