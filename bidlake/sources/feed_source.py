"""Spark data source for the paginated feed.

::

    register_feed_source(spark)
    feed = spark.read.format("paged_feed").options(host="data.example.org", dataset="abcd-1234")
    feed.options(funding_year="2024", first_page=10, last_page=19).load()

Each row has a ``page``, the record's ``row_offset`` in the feed, and the ``record`` as a JSON string, so no field is
dropped by a schema. The feed does not report its size, but Spark needs its partitions up front. Planning therefore
probes for the end with a few single-record requests and splits the pages into ranges, which executors fetch.

======================================  ==========================================================================
``host``, ``dataset``                   The REST dataset, unless the format was registered for another feed
``timeout``, ``order``, ``connections`` See ``RestFeed``
``token``                               Sent with every request
``funding_year``                        Sent with every request as a filter; empty or absent means all years
``first_page``, ``last_page``           From page 1 up to the first empty page, by default
``page_size``, ``attempts``,            See ``PagingConfig``: 2,000 records, three attempts, five seconds apart
``retry_delay``, ``pages_per_task``
``tasks``                               Minimum number of tasks, if the feed allows that many requests
``report_stops``                        See below
======================================  ==========================================================================

A task fails if a page exhausts its attempts, or if an empty page is followed by more records. Spark's task retries
then apply on top of the per-page attempts. With ``report_stops``, a task instead ends with a sentinel row that has a
null record, plus an ``error`` if the page failed; :mod:`bidlake.sources.scans` uses these rows to find the feed's end.

``spark.readStream`` supports the same format for an append-only feed. Its checkpoint stores the number of records
read, so each is delivered once, even after a restart or when the last page was partial.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.types import StructType

from bidlake.errors import FeedError
from bidlake.sources.feeds import Feed, RestFeed
from bidlake.sources.paging import Failures, PagingConfig, find_end_page

FORMAT_NAME = "paged_feed"
FEED_SOURCE_SCHEMA = "page bigint, row_offset bigint, record string"

_REST_OPTIONS = {
    "host": str,
    "dataset": str,
    "token": str,
    "timeout": float,
    "order": str,
    "connections": int,
}
_PAGING_OPTIONS = {
    "page_size": int,
    "attempts": int,
    "retry_delay": float,
    "pages_per_task": int,
}
_READER_OPTIONS = {
    "funding_year": lambda value: value or None,
    "first_page": int,
    "last_page": int,
    "tasks": int,
    "report_stops": lambda value: value.lower() == "true",
}


def register_feed_source(
    spark: SparkSession, feed: Feed | None = None, name: str = FORMAT_NAME
) -> None:
    """Register the format ``name`` on this session. It reads ``feed`` on executors if given, else any REST dataset."""

    class Source(FeedSource):
        fixed_feed = feed

        @classmethod
        def name(cls) -> str:
            return name

    spark.dataSource.register(Source)


class FeedSource(DataSource):
    """Builds a :class:`PageReader` from the read options."""

    fixed_feed: Feed | None = None

    def schema(self) -> str:
        return (
            f"{FEED_SOURCE_SCHEMA}, error string"
            if self._page_reader().report_stops
            else FEED_SOURCE_SCHEMA
        )

    def reader(self, schema: StructType) -> "PageReader":
        return self._page_reader()

    def streamReader(self, schema: StructType) -> "TailReader":
        return TailReader(self._page_reader())

    def _page_reader(self) -> "PageReader":
        # Reject unknown options: a typo could otherwise turn a single-year read into a full scan.
        supported = {
            *_READER_OPTIONS,
            *_PAGING_OPTIONS,
            *(() if self.fixed_feed else _REST_OPTIONS),
        }
        if unknown := sorted(set(self.options) - supported):
            raise ValueError(
                f"The feed has no options {unknown}, only {sorted(supported)}."
            )
        if not self.fixed_feed and not {"host", "dataset"} <= set(self.options):
            raise ValueError("The options host and dataset must name the feed.")
        feed = self.fixed_feed or RestFeed(**self._given(_REST_OPTIONS))
        return PageReader(
            feed,
            PagingConfig(**self._given(_PAGING_OPTIONS)),
            **self._given(_READER_OPTIONS),
        )

    def _given(
        self, parsers: Mapping[str, Callable[[str], object]]
    ) -> dict[str, object]:
        return {
            name: parse(self.options[name])
            for name, parse in parsers.items()
            if name in self.options
        }


@dataclass
class PageRange(InputPartition):
    """The page range for one task. If ``last`` is None, the task reads to the feed's end, even if it has grown."""

    first: int
    last: int | None
    planned_end: int
    failures: Failures
    """Failed requests from planning, which count toward each page's attempt limit."""


@dataclass
class PageReader(DataSourceReader):
    """Partitions the feed into page ranges and reads each page as one Arrow batch."""

    feed: Feed
    paging: PagingConfig = PagingConfig()
    funding_year: str | None = None
    first_page: int = 1
    last_page: int | None = None
    tasks: int = 8
    report_stops: bool = False

    def __post_init__(self):
        if self.first_page < 1 or (
            self.last_page is not None and self.last_page < self.first_page
        ):
            raise ValueError("Expected 1 <= first_page <= last_page.")

    def partitions(self) -> list[PageRange]:
        failures: Failures = {}
        with self.feed.open(self.funding_year) as fetch:
            end_page = find_end_page(
                fetch, self.paging, self.first_page, self.last_page, failures
            )
        *leading_ranges, last_range = self.ranges(self.first_page, end_page, failures)
        return [*leading_ranges, replace(last_range, last=self.last_page)]

    def ranges(
        self, first_page: int, end_page: int, failures: Failures
    ) -> list[PageRange]:
        """Split ``first_page`` through ``end_page`` into even ranges, at most one per allowed feed connection."""
        num_pages = end_page + 1 - first_page
        num_tasks = min(
            self.feed.connections
            or max(self.tasks, math.ceil(num_pages / self.paging.pages_per_task)),
            num_pages,
        )
        bounds = [
            first_page + num_pages * task // num_tasks for task in range(num_tasks + 1)
        ]
        return [
            PageRange(start, next_start - 1, end_page, failures)
            for start, next_start in pairwise(bounds)
        ]

    def read(self, partition: PageRange) -> Iterator[pa.RecordBatch]:
        pages = (
            count(partition.first)
            if partition.last is None
            else range(partition.first, partition.last + 1)
        )
        with self.feed.open(self.funding_year) as fetch:
            for page in pages:
                try:
                    records, error = (
                        self.paging.request(fetch, page, failures=partition.failures),
                        None,
                    )
                except FeedError as exc:
                    records, error = [], str(exc)
                if not records:
                    yield from self._stop(page, partition.planned_end, error)
                    return
                yield self._batch(page, records)

    def _stop(
        self, page: int, planned_end: int, error: str | None
    ) -> Iterator[pa.RecordBatch]:
        if self.report_stops:
            yield self._batch(page, [None], error)
        elif error or page < planned_end:
            raise FeedError(
                error
                or f"Page {page} is empty, although page {planned_end - 1} had records."
            )

    def _batch(
        self, page: int, records: list[str | None], error: str | None = None
    ) -> pa.RecordBatch:
        columns = {
            "page": pa.repeat(page, len(records)),
            "row_offset": self.paging.offset(page) + np.arange(len(records)),
            "record": pa.array(records, pa.string()),
        }
        if self.report_stops:
            columns["error"] = pa.repeat(pa.scalar(error, pa.string()), len(records))
        return pa.record_batch(columns)


@dataclass
class RecordRange(InputPartition):
    """A page range restricted to record offsets from ``start`` (inclusive) to ``stop`` (exclusive)."""

    pages: PageRange
    start: int
    stop: int


class TailReader(DataSourceStreamReader):
    """Reads the records appended to the feed since the last micro-batch."""

    def __init__(self, reader: PageReader):
        if reader.last_page is not None or reader.report_stops:
            raise ValueError("A stream has no last_page and reports no stops.")
        self._reader = reader
        self._paging = reader.paging
        self._known = reader.paging.offset(reader.first_page)

    def initialOffset(self) -> dict:
        return {"records": self._paging.offset(self._reader.first_page)}

    def latestOffset(self) -> dict:
        first_page = self._page_of(self._known)
        failures = {}
        with self._reader.feed.open(self._reader.funding_year) as fetch:
            last_page = max(
                find_end_page(fetch, self._paging, first_page, None, failures) - 1,
                first_page,
            )
            end_offset = self._paging.offset(last_page) + len(
                self._paging.request(fetch, last_page, failures=failures)
            )
        self._known = end_offset
        return {"records": end_offset}

    def partitions(self, start: dict, end: dict) -> list[RecordRange]:
        start_offset = start["records"]
        end_offset = end["records"]
        if end_offset < start_offset:
            raise FeedError(
                f"The feed has shrunk from {start_offset} to {end_offset} records."
            )
        ranges = self._reader.ranges(
            self._page_of(start_offset),
            self._page_of(max(end_offset - 1, start_offset)),
            {},
        )
        offset = self._paging.offset
        return [
            RecordRange(
                r,
                max(start_offset, offset(r.first)),
                min(end_offset, offset(r.last + 1)),
            )
            for r in ranges
        ]

    def read(self, partition: RecordRange) -> Iterator[pa.RecordBatch]:
        remaining = partition.stop - partition.start
        for batch in self._reader.read(partition.pages):
            offset = batch["row_offset"][0].as_py()
            sliced_batch = batch[
                max(partition.start - offset, 0) : partition.stop - offset
            ]
            remaining -= len(sliced_batch)
            yield sliced_batch
        if remaining:
            raise FeedError(
                f"{remaining} records from offset {partition.start} to {partition.stop} were not served."
            )

    def _page_of(self, offset: int) -> int:
        return offset // self._paging.page_size + 1
