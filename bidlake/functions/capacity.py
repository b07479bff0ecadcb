"""Parsing of free-text capacities such as ``1.5 Gbps`` or ``up to 20 Mbps``."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_extract, replace, translate, trim

# The published table splits a capacity into its first number and its first run of non-digits.
_VALUE_PATTERN = r"[0-9]+\.?[0-9]*"
_UNIT_PATTERN = r"[^0-9]+"

# Captures the first number and its unit prefix, if the unit is Kbps, Mbps or Gbps.
_BANDWIDTH_PATTERN = r"\A[^0-9]*+([0-9][0-9,]*+(?:\.[0-9]+)? *+[KkMmGg])[Bb][Pp][Ss]"
_MBPS_EXPONENTS = {"k": "e-3", "m": "e0", "g": "e3"}


def capacity_value(text: Column) -> Column:
    """Extract the first number as a string, or an empty string if there is none."""
    return regexp_extract(text, _VALUE_PATTERN, 0)


def capacity_unit(text: Column) -> Column:
    """Extract and trim the first run of non-digits, or return an empty string if there is none.

    This matches the published format, in which ``1.5 Gbps`` has the unit ``.``. Use
    :func:`megabits` for calculations.
    """
    return trim(regexp_extract(text, _UNIT_PATTERN, 0))


def megabits(text: Column) -> Column:
    """Convert a capacity to Mbps. Return null unless its first number is followed by Kbps, Mbps or Gbps."""
    number = translate(regexp_extract(text, _BANDWIDTH_PATTERN, 1), "KMG, ", "kmg")
    # Use scientific notation instead of multiplying so that '1.1 Gbps' exactly equals '1100 Mbps'.
    for prefix, exponent in _MBPS_EXPONENTS.items():
        number = replace(number, lit(prefix), lit(exponent))
    return nullif(number, lit("")).cast("double")
