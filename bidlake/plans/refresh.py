"""End-to-end jobs that load filings into bronze and publish them to silver."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bidlake.concurrency import run_concurrently
from bidlake.functions.dates import month_name
from bidlake.operators.monthly import aggregate_monthly_services
from bidlake.operators.versions import LATEST_REVISION, TieBreak
from bidlake.operators.years import (
    list_funding_years,
    filter_by_year,
    partition_by_year,
)
from bidlake.plans.bronze import extract, land, read_extract
from bidlake.plans.reports import summarize_year
from bidlake.plans.silver import publish_year, publish_years, read_table
from bidlake.plans.tables import RFP
from bidlake.schema import YEAR_COL
from bidlake.sources.feeds import Feed
from bidlake.sources.json_lines import load_landed_lines
from bidlake.sources.paging import PagingConfig
from bidlake.storage.lake import Lake
from bidlake.storage.scratch import workspace

_LINE_PREFERENCE = LATEST_REVISION.then(TieBreak("line_id"))


def refresh(
    lake: Lake, feed: Feed, funding_year: str, paging: PagingConfig = PagingConfig()
) -> DataFrame:
    """Run the main job: extract a funding year to bronze, publish its silver tables and return a summary.

    Only that year's data is replaced. Nothing is replaced if the extract fails or returns no records.
    """
    extract(lake, feed, funding_year, paging)
    normalize(lake, funding_year)
    return summarize_year(lake, funding_year)


def normalize(lake: Lake, year: str) -> None:
    """Publish a year's four silver tables and its monthly summary from bronze."""
    bronze_df, inputs = read_extract(lake, year)
    publish_year(lake, bronze_df, year, inputs=inputs)


def backfill(lake: Lake, filings: DataFrame) -> list[str]:
    """Refresh bronze and silver for every four-digit funding year in ``filings``; return those years.

    Other years in the lake are unaffected. The filings are read once regardless of the number of years, so both layers
    are built from the same rows. The job is idempotent and safe to rerun after an interruption.
    """
    with workspace(lake.spark) as scratch:
        partitioned_df, years = partition_by_year(filings, scratch)
        bronze_versions = run_concurrently(
            lake.spark,
            (
                partial(land, lake, filter_by_year(partitioned_df, year), year)
                for year in years
            ),
        )
        publish_years(
            lake, partitioned_df, years, inputs=dict(zip(years, bronze_versions))
        )
    return years


def rebuild(lake: Lake, lines_df: DataFrame) -> list[str]:
    """Publish silver for every four-digit funding year in raw JSON lines; return those years."""
    records_df = load_landed_lines(lake, lines_df)
    years = list_funding_years(records_df)
    publish_years(lake, records_df, years, _LINE_PREFERENCE)
    return years


def read_monthly_summaries(lake: Lake) -> DataFrame:
    """Return the monthly summaries for all published years, with the application count for each average."""
    monthly_df = aggregate_monthly_services(
        read_table(lake, RFP, lake.years("silver")), [YEAR_COL]
    )
    return monthly_df.select(
        YEAR_COL,
        "month",
        month_name(col("month")).alias("month_name"),
        "applications",
        "avg_services_requested",
    )
