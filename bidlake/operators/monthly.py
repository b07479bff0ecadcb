"""Averages by calendar month, in long and wide (pivoted) format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, when

from bidlake.functions.dates import MONTH_NAMES, certified_month
from bidlake.functions.numbers import exact_sum, rounded_ratio

TOTAL_SERVICES_COL = "total_services_requested"
UNKNOWN_MONTH_COL = "unknown_month"


def average_services(total_services: Column, application_count: Column) -> Column:
    """Return the published average of services per application, rounded to a whole number."""
    return rounded_ratio(total_services, application_count).alias(
        "avg_services_requested"
    )


def aggregate_monthly_services(
    applications_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the application count and average services requested per certification month.

    Expects one row per application. Months are aggregated across years, and applications without a
    valid date are grouped under a null month.
    """
    return applications_df.groupBy(*group_cols, certified_month().alias("month")).agg(
        count("*").alias("applications"),
        average_services(exact_sum(col(TOTAL_SERVICES_COL)), count("*")),
    )


def pivot_month_columns(value_col: str) -> list[Column]:
    """Build aggregates that pivot one row per month into twelve columns plus unknown, even for months with no data."""
    month = col("month")
    conditions = {
        name: month == number for number, name in enumerate(MONTH_NAMES, start=1)
    }
    conditions[UNKNOWN_MONTH_COL] = month.isNull()
    return [
        F.max(when(condition, col(value_col))).alias(name)
        for name, condition in conditions.items()
    ]


def sort_by_month(monthly_df: DataFrame) -> DataFrame:
    """Sort by month, with the unknown month first."""
    return monthly_df.orderBy(asc_nulls_first("month"))
