"""Tests for reading the feed through ``spark.read.format``."""

import json
import urllib.parse
import urllib.request
from dataclasses import replace
from io import BytesIO

import pyarrow as pa
import pytest
from pyspark.sql.datasource import CaseInsensitiveDict

from bidlake.dataset import load
from bidlake.errors import FeedError
from bidlake.sources.feed_source import (
    FORMAT_NAME,
    FeedSource,
    PageReader,
    TailReader,
    register_feed_source,
)
from bidlake.sources.feeds import TableFeed, for_executors
from bidlake.sources.queries import paged_scan_all_years
from bidlake.sources.scans import summarize_pages
from tests.fake_feed import FAST_PAGING
from tests.support import assert_equals_sql, to_multiset


@pytest.fixture
def session(spark):
    return spark.newSession()


def read(session, feed, **options):
    register_feed_source(session, feed)
    return (
        session.read.format(FORMAT_NAME)
        .options(page_size=10, retry_delay=0, **options)
        .load()
    )


def get_row_ids(records):
    return [json.loads(record)["row_id"] for record in records]


def read_without_spark(reader):
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    assert all(
        isinstance(batch, pa.RecordBatch) and len(batch["page"].unique()) == 1
        for batch in batches
    )
    return get_row_ids(
        record for batch in batches for record in batch["record"].to_pylist()
    )


def test_data_source_reads_all_pages(session, data_dir):
    with for_executors(TableFeed(load(session, data_dir, "filings")), None) as feed:
        register_feed_source(session, feed)
        page_summary_df = summarize_pages(session.read.format(FORMAT_NAME).load())
        assert_equals_sql(page_summary_df.toArrow(), paged_scan_all_years, data_dir)


def test_reads_configured_page_range_with_up_to_three_attempts_per_page(
    session, feed_of
):
    feed = feed_of(95, failures={30: 2, 40: 2})
    rows = read(session, feed, first_page=3, last_page=5).collect()
    actual = zip(
        (row.page for row in rows),
        (row.row_offset for row in rows),
        get_row_ids(row.record for row in rows),
    )
    assert to_multiset(actual) == to_multiset(
        (n // 10 + 1, n, n) for n in range(20, 50)
    )
    assert [feed.attempts(offset) for offset in (10, 40, 50)] == [0, 3, 0]


def test_read_fails_when_page_retries_are_exhausted(session, feed_of):
    feed = feed_of(40, failures={20: 3})
    with pytest.raises(Exception, match="Page 3 failed 3 times"):
        read(session, feed).collect()
    assert feed.attempts(20) == 3


def test_sql_view_reads_named_source_with_year_filter(session, feed_of):
    feed = feed_of(95)
    register_feed_source(session, feed, "filings_feed")
    session.sql(
        "CREATE TEMPORARY VIEW recent USING filings_feed OPTIONS (funding_year '2024', page_size 10)"
    )
    assert sorted(
        get_row_ids(row.record for row in session.table("recent").collect())
    ) == list(range(0, 95, 4))
    assert feed.years_asked() == {"2024"}


@pytest.mark.parametrize("year, where", [("2024", "funding_year = '2024'"), ("", None)])
def test_year_option_applies_to_every_rest_request(monkeypatch, year, where):
    requests = []

    def fake_urlopen(request, timeout):
        query = dict(
            urllib.parse.parse_qsl(urllib.parse.urlsplit(request.full_url).query)
        )
        requests.append(
            (query.get("$where"), request.get_header("X-app-token"), timeout)
        )
        page = range(45)[int(query["$offset"]) :][: int(query["$limit"])]
        return BytesIO(json.dumps([{"row_id": n} for n in page]).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The token is a dummy value.
    options = {
        "host": "data.example",
        "dataset": "abcd-1234",
        "token": "made-up",
        "timeout": "7",
        "page_size": "10",
    }
    reader = FeedSource(CaseInsensitiveDict(options | {"Funding_Year": year})).reader(
        None
    )
    assert read_without_spark(reader) == list(range(45))
    assert len(requests) > 6 and set(requests) == {(where, "made-up", 7)}


@pytest.mark.parametrize(
    "connections, settings, ranges",
    [
        (None, {"tasks": 2}, [(1, 5), (6, None)]),
        (
            None,
            {"tasks": 2, "paging": replace(FAST_PAGING, pages_per_task=4)},
            [(1, 3), (4, 7), (8, None)],
        ),
        (2, {"tasks": 9}, [(1, 5), (6, None)]),
        (None, {"first_page": 10, "last_page": 500}, [(10, 10), (11, 500)]),
        (None, {"first_page": 4, "last_page": 4}, [(4, 4)]),
        (None, {"first_page": 70}, [(70, None)]),
    ],
)
def test_partition_planning_splits_pages_into_ranges(
    feed_of, connections, settings, ranges
):
    reader = PageReader(
        feed_of(95, connections=connections), **{"paging": FAST_PAGING} | settings
    )
    assert [
        (partition.first, partition.last) for partition in reader.partitions()
    ] == ranges
    expected_slice = slice(
        FAST_PAGING.offset(reader.first_page),
        reader.last_page and FAST_PAGING.offset(reader.last_page + 1),
    )
    assert read_without_spark(reader) == list(range(95))[expected_slice]


def test_stream_delivers_exactly_once_across_restarts_and_partial_pages(
    session, feed_of, folder
):
    for size in (25, 25, 61):
        register_feed_source(session, feed_of(size))
        stream_df = (
            session.readStream.format(FORMAT_NAME)
            .options(page_size=10, retry_delay=0)
            .load()
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", (folder / "checkpoint").path
        )
        assert (
            writer.trigger(availableNow=True)
            .start((folder / "records").path)
            .awaitTermination(60)
        )
    rows = (
        session.read.parquet((folder / "records").path).orderBy("row_offset").collect()
    )
    assert (
        [row.row_offset for row in rows]
        == get_row_ids(row.record for row in rows)
        == list(range(61))
    )


def test_stream_fails_if_feed_shrinks_or_records_are_missing(feed_of):
    reader = TailReader(PageReader(feed_of(35, served={10: 4}), FAST_PAGING))
    with pytest.raises(FeedError, match="6 records"):
        [
            list(reader.read(partition))
            for partition in reader.partitions(
                reader.initialOffset(), reader.latestOffset()
            )
        ]
    with pytest.raises(FeedError, match="shrunk"):
        reader.partitions({"records": 50}, reader.latestOffset())


def test_last_partition_reads_records_added_after_planning(feed_of):
    assert read_without_spark(
        PageReader(feed_of(95, hidden_from_probes=60), FAST_PAGING)
    ) == list(range(95))


def test_read_fails_if_records_follow_an_empty_page(feed_of):
    with pytest.raises(FeedError, match="Page 3 is empty"):
        read_without_spark(PageReader(feed_of(95, served={20: 0}), FAST_PAGING))


@pytest.mark.parametrize(
    "options, problem",
    [
        ({"dataset": "d", "year": "2024"}, "no options"),
        ({}, "host and dataset"),
        ({"dataset": "d", "first_page": "0"}, "first_page"),
        ({"dataset": "d", "first_page": "3", "last_page": "2"}, "last_page"),
        ({"dataset": "d", "attempts": "0"}, "attempts"),
    ],
)
def test_invalid_options_are_rejected_before_any_request(options, problem):
    with pytest.raises(ValueError, match=problem):
        FeedSource({"host": "data.example"} | options).schema()
