"""Filing sources with offset/limit pagination."""

import json
import urllib.parse
import urllib.request
from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate
from typing import Protocol

import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from bidlake.functions.json_text import row_json
from bidlake.operators.skew import get_shuffle_partitions
from bidlake.schema import YEAR_COL
from bidlake.storage.formats import ROWS_PER_FILE
from bidlake.storage.scratch import workspace

Fetch = Callable[[int, int], list[str]]
"""Takes an offset and a limit, and returns those records as single-line JSON objects."""


class Feed(Protocol):
    """A source of records in a stable order."""

    connections: int | None
    """Maximum number of concurrent requests, or None if unlimited."""

    def open(self, funding_year: str | None) -> AbstractContextManager[Fetch]:
        """Return a context manager yielding a function executors can call to fetch one year, or all years if None."""


@dataclass(frozen=True)
class RestFeed:
    """An open-data REST dataset that is queried with ``$limit``, ``$offset`` and ``$where``."""

    host: str
    dataset: str
    token: str | None = field(default=None, repr=False)
    timeout: float = 100
    order: str = ":id"
    connections: int | None = 8

    def open(self, funding_year: str | None) -> AbstractContextManager[Fetch]:
        return nullcontext(partial(self._fetch, funding_year))

    def request(
        self, funding_year: str | None, offset: int, limit: int
    ) -> urllib.request.Request:
        """Build the request for one page. Without a sort order, pages could overlap or leave gaps."""
        query = {"$limit": limit, "$offset": offset, "$order": self.order}
        if funding_year:
            escaped_year = funding_year.replace("'", "''")
            query["$where"] = f"{YEAR_COL} = '{escaped_year}'"
        url = f"https://{self.host}/resource/{self.dataset}.json?{urllib.parse.urlencode(query)}"
        return urllib.request.Request(
            url, headers={"X-App-Token": self.token} if self.token else {}
        )

    def _fetch(self, funding_year: str | None, offset: int, limit: int) -> list[str]:
        request = self.request(funding_year, offset, limit)
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            records = json.load(response)
        if not isinstance(records, list) or not all(
            isinstance(record, dict) for record in records
        ):
            raise ValueError("The answer is not a JSON array of records.")
        return [json.dumps(record, separators=(",", ":")) for record in records]


@dataclass(frozen=True)
class TableFeed:
    """A feed backed by a filings table, sorted ascending by ``order`` with duplicate rows preserved.

    Opening the feed filters and sorts the table and writes it to the shared scratch directory. Each
    request then reads only the row groups that contain its page.
    """

    table: DataFrame
    order: str | Column = "row_id"
    connections: int | None = None

    @contextmanager
    def open(self, funding_year: str | None) -> Iterator[Fetch]:
        filings_df = (
            self.table.filter(col(YEAR_COL) == funding_year)
            if funding_year
            else self.table
        )
        spark = filings_df.sparkSession
        # The partition ID is only a salt that spreads heavily duplicated rows across tasks.
        records_df = (
            filings_df.repartitionByRange(
                get_shuffle_partitions(filings_df), self.order, spark_partition_id()
            )
            .sortWithinPartitions(self.order)
            .select(self.order, row_json(*filings_df.columns))
            .toDF("place", "record")
        )
        with workspace(spark) as scratch_dir:
            write_options = {
                "maxRecordsPerFile": ROWS_PER_FILE,
                "parquet.block.row.count.limit": 2000,
            }
            records_df.write.options(**write_options).parquet(scratch_dir.path)
            file_stats = (
                spark.read.schema(records_df.schema)
                .parquet(scratch_dir.path)
                .groupBy(col("_metadata.file_path").alias("path"))
                .agg(
                    F.min("place").alias("first"),
                    F.max("place").alias("last"),
                    count("*").alias("rows"),
                )
                .collect()
            )
            file_stats.sort(key=lambda file: (file["first"], file["last"]))
            starts = [0, *accumulate(file["rows"] for file in file_stats)]
            yield partial(
                _read_sorted_files, [file["path"] for file in file_stats], starts
            )


@contextmanager
def for_executors(feed: Feed, funding_year: str | None) -> Iterator[Feed]:
    """Yield a feed that executors can open for this year. Tables are pre-sorted, as executors cannot run Spark jobs."""
    if isinstance(feed, TableFeed):
        with feed.open(funding_year) as fetch:
            yield _SortedTableFeed({funding_year or None: fetch}, feed.connections)
    else:
        yield feed


@dataclass(frozen=True)
class _SortedTableFeed:
    years: dict[str | None, Fetch]
    connections: int | None

    def open(self, funding_year: str | None) -> AbstractContextManager[Fetch]:
        return nullcontext(self.years[funding_year])


def _read_sorted_files(
    paths: list[str], starts: list[int], offset: int, limit: int
) -> list[str]:
    records: list[str] = []
    for index in range(bisect_right(starts, offset) - 1, len(paths)):
        if len(records) == limit:
            break
        records += _read_rows(
            paths[index], max(offset - starts[index], 0), limit - len(records)
        )
    return records


def _read_rows(uri: str, offset: int, limit: int) -> list[str]:
    # Arrow uses the s3 scheme where Hadoop uses s3a.
    file_system, path = pyarrow.fs.FileSystem.from_uri(
        uri.replace("s3a://", "s3://", 1)
    )
    with pyarrow.parquet.ParquetFile(path, filesystem=file_system) as file:
        row_counts = [
            file.metadata.row_group(i).num_rows for i in range(file.num_row_groups)
        ]
        starts = [0, *accumulate(row_counts)]
        row_groups = [
            i
            for i in range(len(row_counts))
            if starts[i] < offset + limit and starts[i + 1] > offset
        ]
        column = file.read_row_groups(row_groups, ["record"], use_threads=False)[
            "record"
        ]
    return column.slice(offset - starts[row_groups[0]], limit).to_pylist()
