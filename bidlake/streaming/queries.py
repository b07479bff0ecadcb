"""Queries that run each streaming job over all available input in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from bidlake.dataset import union_filings_and_updates, load, load_stream
from bidlake.operators.versions import FEED_PREFERENCE, deduplicate_by_preference
from bidlake.plans.deliveries import CURRENT_FIELDS
from bidlake.schema import APPLICATION_COL, YEAR_COL
from bidlake.storage.scratch import materialize, new_folder
from bidlake.streaming.monitors import DailyArrivals, FeedHealth, FilingSessionizer
from bidlake.streaming.tables import (
    BronzeLanding,
    MonthlySummaries,
    PreferredVersions,
    UpdateClassifier,
)


def stream_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the deduplicated bronze records by funding year and publication date."""
    bronze_df = BronzeLanding(new_folder(spark, "landing")).catch_up(
        load_stream(spark, data_dir, "filings")
    )
    return bronze_df.groupBy(
        YEAR_COL, col("published_at").cast("date").alias("published_date")
    ).agg(
        count("*").alias("row_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )


def stream_preferred_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preferred row for each application across the feed and all later deliveries."""
    deliveries = union_filings_and_updates(
        load_stream(spark, data_dir, "filings"),
        load_stream(spark, data_dir, "filing_updates"),
    )
    return PreferredVersions(new_folder(spark, "preferred")).catch_up(
        deliveries.select(*CURRENT_FIELDS)
    )


def stream_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly summary for each funding year, with all amendments applied."""
    return MonthlySummaries(new_folder(spark, "summaries")).catch_up(
        load_stream(spark, data_dir, "filings")
    )


def stream_update_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each update against the feed's preferred rows."""
    preferred_df = deduplicate_by_preference(load(spark, data_dir, "filings")).select(
        APPLICATION_COL, *FEED_PREFERENCE.columns
    )
    job = UpdateClassifier(new_folder(spark, "triage"), materialize(preferred_df))
    return job.catch_up(load_stream(spark, data_dir, "filing_updates"))


def stream_daily_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of published and late records."""
    return DailyArrivals(new_folder(spark, "arrivals")).catch_up(
        load_stream(spark, data_dir, "filings")
    )


def stream_filing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each applicant's filing activity."""
    return FilingSessionizer(new_folder(spark, "sessions")).catch_up(
        load_stream(spark, data_dir, "filings")
    )


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's failure, retry and latency metrics over sliding one-hour windows."""
    return FeedHealth(new_folder(spark, "health")).catch_up(
        load_stream(spark, data_dir, "feed_pages")
    )
