"""Scan a paginated feed into shared storage, up to its first empty page.

Offset pagination has no snapshot isolation, and Spark re-reads a data source on every action. Executors therefore
write pages as they fetch them, and downstream steps read that output. Each page is fetched once, regardless of later
jobs or executor loss.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_json,
    inline,
    lit,
    min_by,
    when,
)

from bidlake.concurrency import run_concurrently
from bidlake.errors import FeedError
from bidlake.operators.batches import union_by_name
from bidlake.schema import APPLICATION_COL, YEAR_COL
from bidlake.sources.feed_source import (
    FEED_SOURCE_SCHEMA,
    FORMAT_NAME,
    register_feed_source,
)
from bidlake.sources.feeds import Feed, for_executors
from bidlake.sources.paging import PagingConfig
from bidlake.storage.location import Location
from bidlake.storage.scratch import table_folder


@dataclass(frozen=True)
class ScanResult:
    """Summary of a completed scan."""

    end: int
    """The first empty page."""
    records: int
    overshot: bool
    """Whether any records were fetched past ``end``, e.g. because the feed shrank during the scan."""


def scan_feed(
    spark: SparkSession,
    feed: Feed,
    funding_year: str | None = None,
    paging: PagingConfig = PagingConfig(),
    output_dir: Location | None = None,
    first_offset: int = 0,
) -> DataFrame:
    """Return every ``record`` before the first empty (not merely partial) page, with its ``page`` and ``row_offset``.

    Records are written to ``output_dir``, a scratch table by default. Raises ``FeedError`` if any of those pages
    cannot be fetched, so an incomplete scan is never treated as complete. For an incremental scan, set
    ``first_offset`` to the offset after the previous scan's last record; earlier pages are not requested.
    """
    output_dir = output_dir or table_folder(spark)

    def write_batch(df: DataFrame) -> None:
        df.write.mode("append").parquet(output_dir.path)

    result = scan_into(
        spark,
        feed,
        funding_year,
        paging,
        write_batch,
        first_offset // paging.page_size + 1,
    )
    fetched_df = spark.read.schema(FEED_SOURCE_SCHEMA).parquet(output_dir.path)
    return fetched_df.filter(
        (col("row_offset") >= first_offset) & (col("page") < result.end)
    )


def scan_years(
    spark: SparkSession,
    feed: Feed,
    years: Sequence[str],
    paging: PagingConfig = PagingConfig(),
) -> DataFrame:
    """Run :func:`scan_feed` for each funding year and union the results. Pages and offsets restart for each year."""

    def scan_year(year: str) -> DataFrame:
        return scan_feed(spark, feed, year, paging).withColumn(YEAR_COL, lit(year))

    dfs = run_concurrently(
        spark,
        (partial(scan_year, year) for year in sorted(set(years))),
        max_concurrent_scans(feed),
    )
    return union_by_name(
        [spark.createDataFrame([], f"{YEAR_COL} string, {FEED_SOURCE_SCHEMA}"), *dfs]
    )


def max_concurrent_scans(feed: Feed) -> int:
    """Return the scan concurrency limit. A single scan already saturates a feed's connection limit, if it has one."""
    return 1 if feed.connections else 4


def scan_into(
    spark: SparkSession,
    feed: Feed,
    funding_year: str | None,
    paging: PagingConfig,
    write_batch: Callable[[DataFrame], None],
    first_page: int = 1,
) -> ScanResult:
    """Fetch the feed and pass each batch to ``write_batch``, so rows are written by the tasks that fetch them.

    A feed with a connection limit gets few tasks, so it is read in multiple batches to keep each task short.
    """
    stop_page = when(col("record").isNull(), col("page"))
    metric_exprs = {
        "stop": F.min(stop_page),
        "error": min_by("error", stop_page),
        "last": F.max(when(col("record").isNotNull(), col("page"))),
        "records": count("record"),
    }
    session, record_count = _clone_session(spark), 0
    reader = session.read.format(FORMAT_NAME).options(
        **asdict(paging), funding_year=funding_year or ""
    )
    reader.options(tasks=spark.sparkContext.defaultParallelism, report_stops=True)
    with for_executors(feed, funding_year) as executor_feed:
        register_feed_source(session, executor_feed)
        while True:
            reader.option("first_page", first_page)
            if feed.connections:
                first_page += feed.connections * paging.pages_per_task
                reader.option("last_page", first_page - 1)
            observation = Observation()
            observed_df = reader.load().observe(
                observation, *(expr.alias(name) for name, expr in metric_exprs.items())
            )
            write_batch(observed_df.filter(col("record").isNotNull()).drop("error"))
            metrics = observation.get
            record_count += metrics["records"]
            if metrics["error"] is not None:
                raise FeedError(metrics["error"])
            if metrics["stop"] is not None:
                return ScanResult(
                    metrics["stop"],
                    record_count,
                    (metrics["last"] or 0) > metrics["stop"],
                )


def summarize_pages(scan_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute per-page statistics that reveal gaps and overlaps between pages. ``group_cols`` identify each scan."""
    record = from_json("record", f"row_id bigint, {APPLICATION_COL} string")
    application_stats_df = (
        scan_df.select(*group_cols, "page", "row_offset", inline(array(record)))
        .groupBy(*group_cols, "page", APPLICATION_COL)
        .agg(
            F.min("row_offset").alias("row_offset"),
            count("*").alias("rows"),
            F.min("row_id").alias("first"),
            F.max("row_id").alias("last"),
        )
    )
    return application_stats_df.groupBy(*group_cols, "page").agg(
        F.min("row_offset").alias("row_offset"),
        F.sum("rows").alias("row_count"),
        F.min("first").alias("first_row_id"),
        F.max("last").alias("last_row_id"),
        count("*").alias("applications"),
    )


def _clone_session(spark: SparkSession) -> SparkSession:
    """Clone the session and its settings to isolate the scan's data source and observations from the caller.

    A session that has used an observation is no longer serializable, which Spark ML's fitted models require.
    """
    return SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
