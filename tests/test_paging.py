import io
import json
import urllib.parse
import urllib.request
from dataclasses import replace

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from bidlake.errors import FeedError
from bidlake.sources import paging
from bidlake.sources.feeds import RestFeed, TableFeed
from bidlake.sources.paging import PagingConfig, fetch_page
from bidlake.sources.scans import scan_feed
from tests.fake_feed import FAST_PAGING
from tests.support import to_multiset, make_filing, filings


def scan_row_ids(spark, feed, year=None, pages=FAST_PAGING):
    return sorted(
        json.loads(row["record"])["row_id"]
        for row in scan_feed(spark, feed, year, pages).collect()
    )


@pytest.mark.parametrize("size", [0, 1, 10, 11, 95])
def test_scan_reads_all_records_and_requests_each_page_once(spark, feed_of, size):
    feed = feed_of(size)
    assert scan_row_ids(spark, feed) == list(range(size))
    assert sorted(feed.requests()) == list(range(0, size + 10, 10))


def test_year_filter_is_pushed_down_to_source(spark, feed_of):
    feed = feed_of(95)
    assert scan_row_ids(spark, feed, "2024") == list(range(0, 95, 4))
    assert feed.years_asked() == {"2024"}


@pytest.mark.parametrize("seen", [30, 34, 95])
def test_resumed_scan_skips_pages_before_offset(spark, feed_of, seen):
    feed = feed_of(95)
    rows = scan_feed(spark, feed, None, FAST_PAGING, first_offset=seen).collect()
    assert to_multiset(
        (row.row_offset, json.loads(row.record)["row_id"]) for row in rows
    ) == to_multiset(zip(*[range(seen, 95)] * 2))
    assert min(feed.requests()) == seen // 10 * 10 and feed.attempts(0) == 0


def test_spark_ml_works_in_same_session_after_scan(spark, feed_of):
    session = spark.newSession()
    scan_feed(session, feed_of(5), None, FAST_PAGING)
    training_df = (
        session.range(4)
        .select(col("id") % 2, array_to_vector(array("id")))
        .toDF("label", "features")
    )
    assert (
        len(
            LogisticRegression(maxIter=1)
            .fit(training_df)
            .transform(training_df)
            .collect()
        )
        == 4
    )


def test_scan_continues_after_partial_page(spark, feed_of):
    assert scan_row_ids(spark, feed_of(30, served={10: 2})) == [
        *range(12),
        *range(20, 30),
    ]


def test_scan_stops_at_first_empty_page(spark, feed_of):
    assert scan_row_ids(spark, feed_of(95, served={20: 0}, failures={80: 9})) == list(
        range(20)
    )


def test_scan_includes_records_appended_mid_scan(spark, feed_of):
    assert scan_row_ids(
        spark, feed_of(45, hidden_from_probes=25, connections=2)
    ) == list(range(45))


def test_connection_limited_feed_is_scanned_in_batches(spark, feed_of):
    feed = feed_of(95, connections=2)
    assert scan_row_ids(
        spark, feed, pages=replace(FAST_PAGING, pages_per_task=2)
    ) == list(range(95))
    assert [offset // 40 for offset in feed.requests()] == [0] * 4 + [1] * 4 + [2] * 3


# The end-of-feed search probes pages 1, 2, 4, 8, 6 and 5, so only the scan itself requests page 3.
@pytest.mark.parametrize("page", [1, 2, 3])
def test_failed_page_is_retried_twice(spark, feed_of, page):
    feed = feed_of(40, failures={FAST_PAGING.offset(page): 2})
    assert scan_row_ids(spark, feed) == list(range(40))
    assert feed.requests().count(FAST_PAGING.offset(page)) == (3 if page == 3 else 1)


@pytest.mark.parametrize("failures", [3, 5, 99])
@pytest.mark.parametrize("page", [1, 2, 3, 5])
def test_scan_raises_and_stops_retrying_after_three_failures(
    spark, feed_of, page, failures
):
    feed = feed_of(40, failures={FAST_PAGING.offset(page): failures})
    with pytest.raises(FeedError, match=f"Page {page} failed 3 times"):
        scan_feed(spark, feed, None, FAST_PAGING)
    assert feed.attempts(FAST_PAGING.offset(page)) == 3


def test_scan_ignores_failing_page_past_end_of_feed(spark, feed_of):
    assert scan_row_ids(spark, feed_of(40, failures={70: 99})) == list(range(40))


def test_default_page_size_and_retry_delay(feed_of, monkeypatch):
    retry_delays = []
    monkeypatch.setattr(paging.time, "sleep", retry_delays.append)
    assert len(fetch_page(feed_of(4500, failures={4000: 2}), page=3)) == 500
    assert retry_delays == [5, 5]


def test_fetch_page_applies_page_number_limit_and_year(feed_of):
    page = fetch_page(feed_of(95), page=2, limit=3, funding_year="2024")
    assert [json.loads(record)["row_id"] for record in page] == [12, 16, 20]


def test_page_numbers_are_one_based(feed_of):
    with pytest.raises(ValueError):
        fetch_page(feed_of(1), page=0)


def test_table_feed_paginates_in_order_across_files(spark):
    row_ids = [n % 40 for n in range(50)] + [7] * 30
    feed = TableFeed(
        filings(
            spark,
            [make_filing("A", row_id=n) for n in row_ids]
            + [make_filing("B", funding_year="2023")],
        )
    )
    with feed.open("2024") as fetch:
        for page_size in (1, 7, 80, 200):
            pages = [
                PagingConfig(page_size).request(fetch, page)
                for page in range(1, 80 // page_size + 3)
            ]
            assert [
                json.loads(record)["row_id"] for page in pages for record in page
            ] == sorted(row_ids)
            assert pages[-1] == []


def test_rest_request_sets_sort_order_and_escapes_filter():
    # Dummy token, not a real credential.
    feed = RestFeed("data.example", "abcd-1234", token="made-up")
    request = feed.request("20'24", offset=4000, limit=2000)
    url = urllib.parse.urlsplit(request.full_url)
    assert (url.scheme, url.netloc, url.path) == (
        "https",
        "data.example",
        "/resource/abcd-1234.json",
    )
    assert dict(urllib.parse.parse_qsl(url.query)) == {
        "$limit": "2000",
        "$offset": "4000",
        "$order": ":id",
        "$where": "funding_year = '20''24'",
    }
    assert request.get_header("X-app-token") == "made-up"
    assert "made-up" not in repr(feed)
    assert "where" not in feed.request("", 0, 1).full_url


def test_fetch_page_retries_on_invalid_rest_response(monkeypatch):
    # Mock responses: an error object, truncated JSON, then a valid page.
    responses = [
        b'{"error":true}',
        b'[{"a":',
        b'[{"a": "two\\nlines",\n "unknown": [1]}]',
    ]
    timeouts = []

    def fake_urlopen(_request, timeout):
        timeouts.append(timeout)
        return io.BytesIO(responses.pop(0))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(paging.time, "sleep", lambda seconds: None)
    assert fetch_page(RestFeed("data.example", "abcd-1234")) == [
        '{"a":"two\\nlines","unknown":[1]}'
    ]
    assert timeouts == [100, 100, 100]


def test_executors_fetch_and_decode_rest_pages(spark, tmp_path):
    records = [{"row_id": n, "name": "é📚"} for n in range(25)]

    class RecordedFeed(RestFeed):
        """Serve responses from local files through the real REST client code."""

        def request(self, funding_year, offset, limit):
            response_path = tmp_path / f"{offset}-{limit}.json"
            response_path.write_bytes(
                json.dumps(
                    records[offset : offset + limit], ensure_ascii=False
                ).encode()
            )
            return urllib.request.Request(response_path.as_uri())

    scanned_rows = scan_feed(
        spark, RecordedFeed("data.example", "abcd-1234"), None, FAST_PAGING
    ).collect()
    assert to_multiset(
        (row["page"], json.loads(row["record"])) for row in scanned_rows
    ) == to_multiset((record["row_id"] // 10 + 1, record) for record in records)
