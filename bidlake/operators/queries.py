"""Queries that apply the version and batch operators to the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bidlake.dataset import load
from bidlake.functions.numbers import services_requested
from bidlake.operators.batches import union_with_label
from bidlake.operators.monthly import TOTAL_SERVICES_COL
from bidlake.operators.versions import (
    MODIFIED_COL,
    deduplicate_by_preference,
    live_requests,
    rank_versions,
)
from bidlake.schema import (
    APPLICATION_COL,
    FILINGS_SCHEMA,
    REQUEST_COL,
    flatten_documents,
)


def preferred_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed to one preferred row per application."""
    return flatten_documents(
        deduplicate_by_preference(load(spark, data_dir, "filings"))
    )


def version_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank eligible rows within each application to show which ones the preferred row supersedes."""
    return rank_versions(load(spark, data_dir, "filings"))


def preferred_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all service requests from each application's latest preferred revision."""
    return live_requests(load(spark, data_dir, "filings")).select(
        APPLICATION_COL,
        REQUEST_COL,
        "row_id",
        "form_version",
        MODIFIED_COL,
        "service_category",
        "service_type",
        services_requested().alias(TOTAL_SERVICES_COL),
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the feed, its incremental updates and the export by column name."""
    batches = {
        name: load(spark, data_dir, name)
        for name in ("filings", "filing_updates", "export_rows")
    }
    unioned_df = union_with_label(batches, "source")
    return flatten_documents(
        unioned_df.select(
            "source", "row_id", "line_id", "batch_no", *FILINGS_SCHEMA.names[1:]
        )
    )
