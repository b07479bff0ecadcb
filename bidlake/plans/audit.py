"""Audit metrics computed from an independent CSV export, for reconciliation against the feed.

The metric intentionally differs from the main job's. It averages the raw quantity, rounded to two
decimal places, and skips non-numeric quantities instead of defaulting them to 1.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, ifnull, lit, month

from bidlake.functions.dates import iso_date, iso_or_us_date
from bidlake.functions.numbers import plain_decimal, rounded_mean
from bidlake.operators.monthly import pivot_month_columns
from bidlake.operators.versions import Preference, TieBreak, deduplicate_by_preference
from bidlake.schema import APPLICATION_COL, DEFAULT_YEAR
from bidlake.sources.exports import parse_export_lines, read_export, read_export_files

AUDITED_FIELDS = (APPLICATION_COL, "form_version", "certified_date_time", "quantity")

_LAST_CERTIFIED = Preference(
    (TieBreak("certified", greatest=True), TieBreak("quantity"))
)


def audit_export(
    spark: SparkSession, path: str, label: str = DEFAULT_YEAR, multi_line: bool = False
) -> DataFrame:
    """Return a one-row summary of the export at ``path``: application counts and average quantity per month.

    Rows are deduplicated by application, so the three counts are equal; their names are the ones
    used to reconcile the report with the run summary. A malformed record fails the audit, and
    ``multi_line`` must be set if fields contain line breaks.
    """
    monthly_df = monthly_quantity_iso_dates(
        read_export(spark, path, AUDITED_FIELDS, multi_line)
    )
    application_count = ifnull(F.sum("applications"), lit(0))
    return monthly_df.agg(
        lit(label).alias("ano"),
        *(
            application_count.alias(name)
            for name in ("distinct_count", "total_files_created", "rfps_analyzed")
        ),
        *pivot_month_columns("avg_quantity"),
    )


def audit_by_file(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Compute monthly audit metrics per file at ``path``, using each file's own header and the same parsing rules."""
    export_df = read_export_files(spark, path, AUDITED_FIELDS, multi_line)
    return monthly_quantity_iso_dates(export_df, ["file_name"]).drop("quantities")


def audit_files(lines: DataFrame) -> DataFrame:
    """Compute monthly audit metrics per file from a DataFrame of unparsed export records."""
    return monthly_quantity_iso_dates(
        parse_export_lines(lines, AUDITED_FIELDS), ["file_name"]
    ).drop("quantities")


def monthly_quantity_iso_dates(
    df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute monthly audit metrics, parsing only ISO dates and breaking ties on the raw timestamp string."""
    return _aggregate_by_month(df, group_cols, col("certified_date_time"), iso_date)


def monthly_quantity_mixed_dates(
    df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute monthly audit metrics, parsing both ISO and US dates and breaking ties on the parsed date."""
    return _aggregate_by_month(
        df, group_cols, iso_or_us_date(col("certified_date_time")), lambda date: date
    )


def _aggregate_by_month(
    df: DataFrame,
    group_cols: Sequence[str],
    certified: Column,
    to_date: Callable[[Column], Column],
) -> DataFrame:
    parsed_df = df.select(
        *group_cols,
        APPLICATION_COL,
        "form_version",
        certified.alias("certified"),
        plain_decimal(col("quantity")).alias("quantity"),
    )
    deduplicated_df = deduplicate_by_preference(
        parsed_df, [*group_cols, APPLICATION_COL], _LAST_CERTIFIED
    )
    return deduplicated_df.groupBy(
        *group_cols, month(to_date(col("certified"))).alias("month")
    ).agg(
        count("*").alias("applications"),
        count("quantity").alias("quantities"),
        rounded_mean(col("quantity"), 2).alias("avg_quantity"),
    )
