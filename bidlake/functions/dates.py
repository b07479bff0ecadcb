"""Parsing of date, month and year strings. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, regexp_replace, substring, when

# Used as month labels in the summary and as column names in the wide reports.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)


def iso_date(text: Column) -> Column:
    """Parse the first ten characters as a ``yyyy-MM-dd`` date, returning null if invalid."""
    has_iso_format = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return when(has_iso_format, substring(text, 1, 10).try_cast("date"))


def iso_or_us_date(text: Column) -> Column:
    """Parse a date like :func:`iso_date`, also accepting ``MM/dd/yyyy``."""
    date_prefix = substring(text, 1, 10)
    return iso_date(
        regexp_replace(date_prefix, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$1-$2")
    )


def certified_month() -> Column:
    """Return the month (1 to 12) in which a filing was certified, or null if it has no valid date."""
    return F.month(iso_date(col("certified_date_time")))


def month_name(month: Column, capitalised: bool = False) -> Column:
    """Return the English name for a month number."""
    names = [name.capitalize() if capitalised else name for name in MONTH_NAMES]
    return get(lit(names), month - 1)


def is_year(text: Column) -> Column:
    """Check whether the text is exactly four ASCII digits. Null input returns null."""
    return text.rlike(r"\A[0-9]{4}\z")


def year_number(text: Column) -> Column:
    """Parse a year as an integer, returning null unless the text is exactly four ASCII digits."""
    return when(is_year(text), text.try_cast("int"))
