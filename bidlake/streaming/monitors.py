"""Streaming jobs that monitor the feed's publication delays, filing sessions and request failures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    lit,
    make_dt_interval,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from bidlake.functions.dates import iso_date
from bidlake.schema import APPLICANT_COL
from bidlake.storage.journal import UpsertTable
from bidlake.storage.location import Location
from bidlake.streaming.runtime import (
    StreamJob,
    create_idempotent_writer,
    create_upsert_writer,
    deduplicate_stream,
)


class DailyArrivals(StreamJob):
    """Counts total and late records by publication date and form version."""

    def __init__(self, folder: Location, late_after_days: int = 7):
        super().__init__(folder)
        self._table = UpsertTable(
            folder / "arrivals", ["published_date", "form_version"]
        )
        self._late_after_days = late_after_days

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        published_date = col("published_at").cast("date")
        records = stream.select(
            "row_id",
            published_date.alias("published_date"),
            "form_version",
            datediff(published_date, iso_date(col("last_modified_date_time"))).alias(
                "delay"
            ),
        )
        daily_metrics = (
            deduplicate_stream(records, ["row_id"])
            .groupBy(*self._table.keys)
            .agg(
                count("*").alias("row_count"),
                count_if(col("delay") > self._late_after_days).alias("late_rows"),
                count_if(col("delay").isNull()).alias("undated_rows"),
                F.max("delay").alias("max_delay_days"),
            )
        )
        return create_upsert_writer(self._table, daily_metrics)

    def read(self) -> DataFrame:
        return self._table.read()


class FeedHealth(StreamJob):
    """Counts requests, failures, timeouts and retries in sliding windows over the request log."""

    def __init__(
        self,
        folder: Location,
        window_duration: str = "1 hour",
        slide_duration: str = "15 minutes",
    ):
        super().__init__(folder)
        self._table = UpsertTable(folder / "windows", ["window_start"])
        self._length = window_duration
        self._slide = slide_duration

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        request_keys = ["pull_id", "page", "attempt"]
        failure_count = count_if(~col("status").eqNullSafe(200))
        window_metrics = (
            deduplicate_stream(
                stream.select(*request_keys, "requested_at", "elapsed_ms", "status"),
                request_keys,
            )
            .groupBy(
                window("requested_at", self._length, self._slide)["start"].alias(
                    "window_start"
                )
            )
            .agg(
                count("*").alias("requests"),
                failure_count.alias("failures"),
                count_if(col("status").isNull()).alias("timeouts"),
                count_if(col("attempt") > 1).alias("retries"),
                F.max("elapsed_ms").alias("max_elapsed_ms"),
                (failure_count / count("*")).alias("failure_rate"),
            )
        )
        return create_upsert_writer(self._table, window_metrics)

    def read(self) -> DataFrame:
        return self._table.read()


class FilingSessionizer(StreamJob):
    """Groups each applicant's records into sessions separated by gaps longer than ``gap_minutes``.

    A late record may extend a stored session or bridge two, so each micro-batch is merged with its
    applicants' stored sessions and only changed sessions are upserted. Spark's built-in session
    windows would need a watermark, and would sort all records of the largest applicant in one task.
    """

    def __init__(self, folder: Location, gap_minutes: int = 30):
        super().__init__(folder)
        self._table = UpsertTable(
            folder / "sessions", [APPLICANT_COL, "first_published_at"]
        )
        self._gap_minutes = gap_minutes

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        records = stream.filter(col(APPLICANT_COL).isNotNull()).select(
            "row_id", APPLICANT_COL, "published_at", "form_version"
        )
        return create_idempotent_writer(
            deduplicate_stream(records, ["row_id"]),
            self.folder,
            self._table.batches,
            self._merge,
        )

    def read(self) -> DataFrame:
        return self._table.read().filter("row_count > 0")

    def _merge(self, batch_id: str, batch_df: DataFrame) -> None:
        # Records in a tumbling window of the gap duration always share a session. Pre-aggregating
        # leaves at most one row per applicant and window, however many records the applicant has.
        intervals = (
            batch_df.groupBy(
                APPLICANT_COL, window("published_at", f"{self._gap_minutes} minutes")
            )
            .agg(
                F.min("published_at").alias("first_published_at"),
                F.max("published_at").alias("last_published_at"),
                count("*").alias("row_count"),
                count_if(col("form_version") == "Current").alias("current_rows"),
                lit(True).alias("new"),
            )
            .drop("window")
        )
        if self._table.batches():
            stored_sessions = self._table.read(touching=batch_df).filter(
                "row_count > 0"
            )
            intervals = intervals.unionByName(
                stored_sessions.withColumn("new", lit(False))
            )
        changed_sessions = self._join_spans(intervals).filter("new")
        # Write a tombstone (row_count = 0) for each stored session merged into one that starts earlier.
        session_start = explode(
            array_union(array("first_published_at"), "stored_starts")
        ).alias("start")
        updates = changed_sessions.select("*", session_start).select(
            APPLICANT_COL,
            col("start").alias("first_published_at"),
            "last_published_at",
            when(col("start") == col("first_published_at"), col("row_count"))
            .otherwise(0)
            .alias("row_count"),
            "current_rows",
        )
        self._table.upsert(batch_id, updates)

    def _join_spans(self, intervals: DataFrame) -> DataFrame:
        applicant_window = Window.partitionBy(APPLICANT_COL).orderBy(
            "first_published_at"
        )
        max_previous_end = F.max("last_published_at").over(
            applicant_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = col(
            "first_published_at"
        ) > max_previous_end + make_dt_interval(mins=lit(self._gap_minutes))
        return (
            intervals.withColumn("begins", is_session_start)
            .withColumn("session", count_if("begins").over(applicant_window))
            .groupBy(APPLICANT_COL, "session")
            .agg(
                F.min("first_published_at").alias("first_published_at"),
                F.max("last_published_at").alias("last_published_at"),
                F.sum("row_count").alias("row_count"),
                F.sum("current_rows").alias("current_rows"),
                bool_or("new").alias("new"),
                collect_list(when(~col("new"), col("first_published_at"))).alias(
                    "stored_starts"
                ),
            )
        )
