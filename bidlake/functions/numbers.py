"""Parsing of numeric strings, and means that are independent of summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    ifnull,
    lit,
    substring_index,
    trim,
    try_sum,
    when,
)

_PLAIN_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+) *\z"


def plain_decimal(text: Column) -> Column:
    """Parse digits with an optional sign, decimal point and surrounding spaces as a double, else return null."""
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """Parse a plain decimal and truncate toward zero. Return null if it is invalid or overflows 32 bits."""
    integer_part = substring_index(trim(text), ".", 1)
    value = when(integer_part.isin("", "+", "-"), 0).otherwise(
        integer_part.try_cast("int")
    )
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), value)


def product_of_counts(left: Column, right: Column) -> Column:
    """Return the 64-bit product of two integers, treating null as 1."""
    return ifnull(left, lit(1)).cast("bigint") * ifnull(right, lit(1))


def services_requested() -> Column:
    """Return quantity times entities for a filing row. Zero and negative counts are used unchanged."""
    return product_of_counts(
        whole_number(col("quantity")), whole_number(col("entities"))
    )


def exact_sum(value: Column) -> Column:
    """Aggregate 64-bit integers into a decimal sum to avoid overflow."""
    return F.sum(value.cast("decimal(38,0)"))


def rounded_ratio(total: Column, count: Column, decimal_places: int = 0) -> Column:
    """Divide a decimal total by a count, rounding half away from zero. Return null if the count is 0.

    Integer division rounds ties exactly. For large counts, both doubles and Spark's decimal division
    (limited to six decimal places) would lose the necessary precision.
    """
    scale = 10**decimal_places
    scaled_ratio = call_function("div", F.abs(total) * (2 * scale) + count, count * 2)
    return when(
        count > 0,
        when(total < 0, -scaled_ratio).otherwise(scaled_ratio) / lit(float(scale)),
    )


def rounded_mean(value: Column, decimal_places: int) -> Column:
    """Aggregate doubles parsed from decimal strings into a mean, rounded half away from zero.

    The sum uses decimal arithmetic. Only groups with values outside the decimal range fall back to doubles.
    """
    decimal_value = value.try_cast("decimal(24,9)")
    all_in_range = F.count(decimal_value) == F.count(value)
    return coalesce(
        when(
            all_in_range,
            rounded_ratio(
                try_sum(decimal_value), F.count(decimal_value), decimal_places
            ),
        ),
        F.round(avg(value), decimal_places),
    )
