"""Queries that run the sources on the tables in a data directory. Output goes to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from bidlake.dataset import union_filings_and_updates, load, load_repartitioned
from bidlake.operators.batches import union_with_label
from bidlake.operators.years import list_funding_years
from bidlake.schema import APPLICATION_COL, REQUEST_COL, YEAR_COL, flatten_documents
from bidlake.sources.discovery import unpivot_non_null_cells, write_discovered
from bidlake.sources.evolution import add_by_landing_year, read_batches, schema_history
from bidlake.sources.exports import load_export_lines
from bidlake.sources.feeds import TableFeed
from bidlake.sources.json_lines import profile_fields, load_landed_lines
from bidlake.sources.request_log import (
    count_page_overlaps,
    get_pull_status,
    replay_pulls,
)
from bidlake.sources.scans import summarize_pages, scan_feed, scan_years
from bidlake.storage.lake import Lake


def paged_scan_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the whole feed and summarize each page."""
    return summarize_pages(
        scan_feed(spark, TableFeed(load(spark, data_dir, "filings")))
    )


def paged_scan_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pages of each funding year, with the year filter pushed down to the feed."""
    filings_df = load(spark, data_dir, "filings")
    return summarize_pages(
        scan_years(spark, TableFeed(filings_df), list_funding_years(filings_df)),
        YEAR_COL,
    )


def paged_scan_resumed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pages of an initial scan and of an incremental scan of the records appended by later batches."""
    batches_df = union_filings_and_updates(
        load(spark, data_dir, "filings"), load(spark, data_dir, "filing_updates")
    )
    sort_key = struct("batch_no", "row_id")
    initial_df = scan_feed(
        spark, TableFeed(batches_df.filter("batch_no = 0"), sort_key)
    )
    resumed_df = scan_feed(
        spark, TableFeed(batches_df, sort_key), first_offset=initial_df.count()
    )
    return summarize_pages(
        union_with_label({"first": initial_df, "resumed": resumed_df}, "scan"), "scan"
    )


def feed_pull_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each logged pull and the page to resume from."""
    return get_pull_status(load(spark, data_dir, "feed_pages"))


def replay_feed_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bronze layer from the logged responses of all complete pulls."""
    landed_df = replay_pulls(
        Lake.in_scratch(spark), load(spark, data_dir, "feed_pages")
    )
    return flatten_documents(landed_df).select(
        "pull_id",
        "page",
        "record_no",
        APPLICATION_COL,
        "form_version",
        YEAR_COL,
        REQUEST_COL,
        "quantity",
        "entities",
        "certified_date_time",
        "billed_entity_name",
        "contact_address1",
        "rfp_url",
    )


def pull_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that appear on more than one page of each complete pull."""
    return count_page_overlaps(load(spark, data_dir, "feed_pages"))


def records_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed JSON lines into the known fields; unreadable lines are also quarantined."""
    landed_df = load_repartitioned(spark, data_dir, "landed_lines")
    return flatten_documents(load_landed_lines(Lake.in_scratch(spark), landed_df))


def discover_record_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table with a column for every field in the landed JSON lines, and unpivot its non-null values."""
    return unpivot_non_null_cells(
        write_discovered(
            Lake.in_scratch(spark), load_repartitioned(spark, data_dir, "landed_lines")
        )
    )


def feed_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed JSON lines one year at a time and report when each field appeared and disappeared."""
    lake = Lake.in_scratch(spark)
    add_by_landing_year(lake, load(spark, data_dir, "landed_lines"))
    return schema_history(read_batches(lake))


def feed_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in the feed, including when each was seen."""
    return profile_fields(load_repartitioned(spark, data_dir, "landed_lines"))


def export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse export files with differing headers into one table; malformed records are also quarantined."""
    fields = [
        APPLICATION_COL,
        "form_version",
        YEAR_COL,
        "certified_date_time",
        "quantity",
        "entities",
        "billed_entity_name",
        "contact_address1",
        "contact_zip",
    ]
    return load_export_lines(
        Lake.in_scratch(spark), load(spark, data_dir, "export_lines"), fields
    )
