"""Query tests on small synthetic datasets with hand-computed results, covering null keys, ties and boundary values."""

from datetime import date, datetime, timedelta
from hashlib import md5

import pyarrow.parquet
import pytest

from bidlake.catalog import all_queries
from bidlake.dataset import SCHEMAS
from tests.support import START, arrow_table, to_multiset, make_filing

FIELD_ALIASES = {
    "number": "billed_entity_number",
    "name": "billed_entity_name",
    "state": "billed_entity_state",
    "year": "funding_year",
    "request": "service_request_id",
    "modified": "last_modified_date_time",
    "certified": "certified_date_time",
    "contract": "allowable_contract_date",
}


def make_row(application, version="Original", **fields):
    return make_filing(
        application,
        version,
        **{FIELD_ALIASES.get(name, name): value for name, value in fields.items()},
    )


def default_published_at(row_id):
    """Return the default published_at timestamp for the given row ID."""
    return START + timedelta(minutes=row_id)


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on rows numbered from 1. Each table's first row is duplicated, which must not affect the result."""

    def run_query(query_name, filings=(), **other_tables):
        for table_name, rows in {"filings": filings, **other_tables}.items():
            records = [
                {
                    "row_id": n,
                    "line_id": n,
                    "published_at": default_published_at(n),
                    **row,
                }
                for n, row in enumerate(rows, 1)
            ]
            pyarrow.parquet.write_table(
                arrow_table(SCHEMAS[table_name], records + records[:1]),
                tmp_path / f"{table_name}.parquet",
            )
        return to_multiset(all_queries()[query_name](spark, str(tmp_path)))

    return run_query


def test_amendment_diff(run):
    rows = [
        *(
            make_row("A", request=request_id, quantity="1", modified="1")
            for request_id in ("same", "more", "gone", None)
        ),
        make_row("A", "Current", request="superseded", modified="2"),
        make_row("A", "Current", request="same", quantity="1", modified="3"),
        make_row("A", "Current", request="more", quantity="2", modified="3"),
        make_row("A", "Current", request="more", quantity="9", modified="3"),
        make_row("A", "Current", request="new", modified="3"),
        *[
            make_row(None, request="x"),
            make_row(None, "Current", request="y"),
            make_row("never amended", request="x"),
        ],
    ]
    assert run("amendment_diff", rows) == to_multiset(
        [
            ("A", "more", "changed", 2, 7, "1", "2"),
            ("A", "gone", "removed", 3, None, "1", None),
            ("A", "new", "added", None, 9, None, None),
        ]
    )


def test_applicant_history(run):
    rows = [
        *[
            make_row("A", number="1", name="Oak"),
            make_row("B", "Draft", number="1", name="Oak"),
        ],
        *[
            make_row("C", number="1"),
            make_row("D", number="1", name="Oak", published_at=default_published_at(3)),
            make_row("E", name="nobody"),
        ],
    ]
    periods = [
        (1, "Oak", default_published_at(1), default_published_at(3), 2),
        (2, None, default_published_at(3), default_published_at(3), 1),
        (3, "Oak", default_published_at(3), None, 1),
    ]
    assert run("applicant_history", rows) == to_multiset(
        ("1", *period[:2], *[None] * 5, *period[2:]) for period in periods
    )


def test_filings_as_of(run):
    cutoff = datetime(2025, 2, 1)
    rows = [
        make_row(None, published_at=cutoff - timedelta(microseconds=1)),
        make_row(None, "Current", modified="2020", published_at=cutoff),
        *[make_row("tie", published_at=cutoff)] * 2,
    ]
    assert run("filings_as_of", rows) == to_multiset(
        [
            (date(2025, 2, 1), None, 1, "Original", None, True),
            (date(2026, 2, 1), None, 2, "Current", "2020", False),
            (date(2026, 2, 1), "tie", 3, "Original", None, False),
        ]
    )


def test_applicant_dimension(run):
    rows = [
        make_row("A", number="1", name="Old", state="BK"),
        make_row("A", number="1", name="Tied", state=""),
        make_row(
            "B", "Draft", number="1", name=" New ", published_at=default_published_at(2)
        ),
        make_row(None, number="1", name="  "),
        make_row("C", name="nobody"),
    ]
    expected = (
        "1",
        " New ",
        None,
        None,
        None,
        "BK",
        None,
        2,
        default_published_at(1),
        default_published_at(4),
    )
    assert run("applicant_dimension", rows) == to_multiset([expected])


def test_contact_dimension(run):
    rows = [
        make_row(
            "A",
            contact_email="kim@x.example",
            contact_name="kim",
            number="1",
            state="BK",
        ),
        make_row(
            "B",
            contact_email=" KIM@x.example ",
            contact_name=" Kim ",
            number="1",
            state="bk",
        ),
        *[make_row(None, contact_email="kim@x.example", contact_name="")] * 2,
        *[
            make_row("C", contact_email="none", contact_name="Lee"),
            make_row("C", contact_email="É@x.example"),
        ],
    ]
    expected = [
        ("kim@x.example", "Kim", 2, 1, 2, default_published_at(4)),
        ("É@x.example", None, 1, 0, 0, default_published_at(6)),
    ]
    assert run("contact_dimension", rows) == to_multiset(expected)


def test_rfp_document_catalog(run):
    pdf_url, url_without_path = (
        "https://Files.example/a.b/Bid.PDF?v=1.2#x",
        "http://host.example?a/b.c",
    )
    rows = [
        make_row(
            "A",
            rfp_documents={"url": pdf_url},
            number="1",
            rfp_upload_date="2024-03-01T10:00",
        ),
        make_row(
            None,
            rfp_documents={"url": pdf_url},
            number="2",
            rfp_upload_date="2024-02-30",
        ),
        *(
            make_row("B", rfp_documents={"url": url})
            for url in (url_without_path, "see bid.pdf", None)
        ),
    ]
    assert run("rfp_document_catalog", rows) == to_multiset(
        [
            (pdf_url, "files.example", "pdf", 1, 2, date(2024, 3, 1)),
            (url_without_path, "host.example", None, 1, 0, None),
            ("see bid.pdf", None, None, 1, 0, None),
        ]
    )


def test_reconcile_applications(run):
    feed_rows = [
        make_row(None, request="1"),
        make_row("amended", request="1"),
        make_row("amended", "Current", request="2"),
    ]
    feed_rows += [
        make_row("differs", request="1"),
        make_row("differs", request="2"),
        make_row("feed"),
        make_row("export", year="2023"),
    ]
    export_rows = [
        make_row(None, request="1"),
        make_row("amended", request="1"),
        make_row("differs", request="1"),
    ]
    export_rows += [
        make_row("differs", request="3"),
        make_row("export", request="1"),
        make_row("feed", "Draft"),
    ]
    assert run(
        "reconcile_applications", feed_rows, export_rows=export_rows
    ) == to_multiset(
        [
            (None, "Original", "Original", 1, 1, 1, "match"),
            ("amended", "Current", "Original", 1, 1, 0, "version_differs"),
            ("differs", "Original", "Original", 2, 2, 1, "requests_differ"),
            ("feed", "Original", None, 0, None, 0, "feed_only"),
            ("export", None, "Original", None, 1, 0, "export_only"),
        ]
    )


# Application A is deduplicated by latest date, then lowest quantity. January's mean is 1.005.
AUDIT_ROWS = [
    make_row("A", certified="2024-01-09", quantity="7"),
    make_row("A", certified="01/09/2024 10:20:30 AM", quantity=" 1.01 "),
    make_row("A", certified="2023-12-31", quantity="0"),
    make_row(None, certified="2023-01-02", quantity="1"),
    make_row("B", certified="2024-01-03", quantity="1e3"),
    make_row("C", certified="2024-02-30"),
    make_row("D", "Draft", certified="2024-05-01"),
]


def test_monthly_avg_quantity(run):
    expected = [(1, "January", 3, 2, 1.01), (None, None, 1, 0, None)]
    assert run("monthly_avg_quantity", export_rows=AUDIT_ROWS) == to_multiset(expected)


def test_reconcile_monthly(run):
    feed_rows = [
        make_row("A", quantity="-2.005"),
        make_row("B", certified="2024-03-01"),
        make_row("C", year="2023"),
    ]
    expected = [
        (1, 0, 3, -3, None, 1.01),
        (3, 1, 0, 1, None, None),
        (None, 1, 1, 0, -2.01, None),
    ]
    assert run("reconcile_monthly", feed_rows, export_rows=AUDIT_ROWS) == to_multiset(
        expected
    )


def test_ambiguous_versions(run):
    rows = [
        *[make_row(None, quantity="2.7", entities="3"), make_row(None, quantity="n/a")],
        *[
            make_row("month", "Current", certified="2024-01-01"),
            make_row("month", "Current"),
            make_row("month", quantity="9"),
        ],
        *[
            make_row("clear", quantity="6", certified="2023-01-01"),
            make_row("clear", entities="6", certified="2024-01-31"),
        ],
    ]
    assert run("ambiguous_versions", rows) == to_multiset(
        [(None, "Original", 2, 1, 6, 1), ("month", "Current", 2, 1, 1, 2)]
    )


def test_summary_sensitivity(run):
    rows = [
        make_row(None, quantity=quantity, certified="2024-01-01")
        for quantity in ("4", "2")
    ]
    rows += [
        make_row(None, quantity="9", certified="2024-02-01"),
        make_row("A", "Current", certified="2024-01-01"),
    ]
    rows += [make_row("A", quantity="50", certified="2024-01-01")]
    assert run("summary_sensitivity", rows) == to_multiset(
        [(1, 3, 2, 1), (2, None, None, 9)]
    )


def test_bidding_window_check(run):
    end_dates = {
        None: "2024-02-29T00:00",
        "short": "2024-02-28T23:59",
        "backwards": "2024-01-31",
        "unknown": "2024-02-30",
    }
    rows = [
        make_row(application, certified="2024-02-01T23:59", contract=end_date)
        for application, end_date in end_dates.items()
    ]
    start_date = date(2024, 2, 1)
    assert run(
        "bidding_window_check", [*rows, make_row("short", certified="2020-01-01")]
    ) == to_multiset(
        [
            (None, start_date, date(2024, 2, 29), 28, "ok"),
            ("short", start_date, date(2024, 2, 28), 27, "short"),
            ("backwards", start_date, date(2024, 1, 31), -1, "short"),
            ("unknown", start_date, None, None, "unknown"),
        ]
    )


def test_repeat_filings(run):
    certified_dates = {
        None: "2024-01-01",
        "Z": "2024-01-31",
        "tied": "2024-01-31",
        "31 days on": "2024-03-02",
        "undated": None,
    }
    rows = [
        make_row(application, number="1", certified=certified_date)
        for application, certified_date in certified_dates.items()
    ]
    rows += [make_row("other year", number="1", year="2025", certified="2024-03-02")]
    rows += [
        make_row(application, certified="2024-01-01")
        for application in ("no number", "none either")
    ]
    assert run("repeat_filings", rows) == to_multiset(
        [("Z", "1", "2024", None, 30), ("tied", "1", "2024", "Z", 0)]
    )


def test_quantity_outliers(run):
    # The null service type has median 3 and median absolute deviation (MAD) 0, treated as 1. Type x has median 5 and MAD 3.
    quantities_by_type = {
        None: ["14.9", "13", "3", "3", "3", "3", "n/a"],
        "x": ["1", "3", "7", "36"],
    }
    rows = [
        make_row("A", service_type=service_type, quantity=quantity)
        for service_type, quantities in quantities_by_type.items()
        for quantity in quantities
    ]
    assert run("quantity_outliers", rows) == to_multiset(
        [(1, "A", None, 14, 3, 0), (11, "A", "x", 36, 5, 3)]
    )


def test_audit_sample(run):
    rows = [
        make_row(str(n), state="BK" if n <= 50 else None) for n in range(1, 102)
    ] + [make_row(None, state="BK")]
    hash_sorted_ids = sorted(
        range(1, 102), key=lambda n: md5(str(n).encode()).hexdigest()
    )
    bk_sample = [n for n in hash_sorted_ids if n <= 50][:1]
    null_state_sample = [n for n in hash_sorted_ids if n > 50][:2]
    expected = [(str(n), n, "2024", "BK", 50, 50) for n in bk_sample] + [
        (str(n), n, "2024", None, 51, 25.5) for n in null_state_sample
    ]
    assert run("audit_sample", rows) == to_multiset(expected)


def test_service_demand_rollup(run):
    rows = [
        make_row(
            None,
            request="1",
            quantity="2",
            entities="3",
            service_type="x",
            modified="2",
        ),
        make_row(None, request="1", quantity="50", service_type="x", modified="2"),
        *[
            make_row(None, modified="2"),
            make_row(None, request="2", modified="1"),
            make_row("A", quantity="4"),
        ],
    ]
    rollup_totals = [
        (depth, "2024" if depth else None, None, None, None, 3, 2, 11)
        for depth in range(4)
    ]
    service_type_totals = [
        (4, "2024", None, None, "x", 1, 1, 6),
        (4, "2024", None, None, None, 2, 2, 5),
    ]
    assert run("service_demand_rollup", rows) == to_multiset(
        rollup_totals + service_type_totals
    )


def test_top_applicants_by_state(run):
    rows = [make_row(f"A{n}", number=str(n), quantity="2") for n in range(1, 12)]
    rows += [
        make_row(None, number="9"),
        make_row("B", quantity="99"),
        make_row("C", number="1", state="BK"),
    ]
    tied_rows = [
        ("2024", None, rank, entity_number, 1, 2)
        for rank, entity_number in enumerate("1 10 11 2 3 4 5 6 7".split(), 2)
    ]
    expected = [("2024", None, 1, "9", 2, 3), *tied_rows, ("2024", "BK", 1, "1", 1, 1)]
    assert run("top_applicants_by_state", rows) == to_multiset(expected)


def test_monthly_pivot_by_state(run):
    rows = [
        make_row(None, quantity="2", certified="2023-01-31"),
        make_row("A", quantity="3", certified="2024-01-01"),
    ]
    rows += [
        make_row("A", quantity="90"),
        make_row("B", state="BK", quantity="-2"),
        make_row("C", state="BK", quantity="-3"),
    ]
    assert run("monthly_pivot_by_state", rows) == to_multiset(
        [(None, 2, 3, *[None] * 12), ("BK", 2, *[None] * 12, -3)]
    )


def test_year_over_year_filings(run):
    years = {None: "2021", "A": "2021", "B": "2022", "C": "2024", "D": "FY2023"}
    rows = [
        make_row(application, year=year, number=application and "1")
        for application, year in years.items()
    ]
    assert run(
        "year_over_year_filings", [*rows, make_row("E", year="2023", state="BK")]
    ) == to_multiset(
        [
            (None, 2021, 2, 1, 0, None, 2),
            (None, 2022, 1, 1, 2, -0.5, 3),
            (None, 2024, 1, 1, 0, None, 4),
            ("BK", 2023, 1, 0, 0, None, 1),
        ]
    )


def test_open_bids_per_day(run):
    bidding_windows = {
        None: ("02-28", "03-01"),
        "A": ("02-29", "03-01"),
        "B": ("03-02", "03-03"),
        "never": ("03-05", "03-05"),
    }
    rows = [
        make_row(application, certified=f"2024-{start}", contract=f"2024-{end}")
        for application, (start, end) in bidding_windows.items()
    ]
    assert run(
        "open_bids_per_day", [*rows, make_row("undated", certified="2024-01-01")]
    ) == to_multiset(
        [
            (None, date(2024, 2, 28), 1, 1, 0),
            (None, date(2024, 2, 29), 2, 1, 2),
            (None, date(2024, 3, 2), 1, 1, 1),
        ]
    )


def test_applicant_retention(run):
    entity_years = [
        ("1", "2021"),
        ("1", "2023"),
        ("1", "2023"),
        ("2", "2021"),
        ("3", "2023"),
        (None, "2021"),
        ("3", "21"),
    ]
    rows = [
        make_row(None, number=entity_number, year=year)
        for entity_number, year in entity_years
    ] + [make_row("A", "Draft", number="2")]
    expected = [(2021, 2021, 2, 2, 1), (2021, 2023, 1, 2, 0.5), (2023, 2023, 1, 1, 1)]
    assert run("applicant_retention", rows) == to_multiset(expected)


def test_amendment_lag(run):
    lags_by_application = {
        "same day": [0],
        "twice": [30, 10],
        "never": [],
        None: [99],
        "late": [20],
    }
    rows = [make_row(application) for application in lags_by_application]
    rows += [
        make_row(application, "Current", published_at=START + timedelta(days))
        for application, lags in lags_by_application.items()
        for days in lags
    ]
    assert run(
        "amendment_lag", [*rows, make_row("no original", "Current")]
    ) == to_multiset([(2024, 3, 10, 18, 20)])


def test_stream_daily_arrivals(run):
    rows = [
        make_row("A", None, modified=modified)
        for modified in ("2023-12-24T23:59", "2023-12-25", "pending")
    ]
    rows += [
        make_row("A", published_at=datetime(2024, 1, 1, 23, 59, 59)),
        make_row("A", None, published_at=datetime(2024, 1, 2)),
    ]
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    expected = [
        (first_day, None, 3, 1, 1, 8),
        (first_day, "Original", 1, 0, 1, None),
        (second_day, None, 1, 0, 1, None),
    ]
    assert run("stream_daily_arrivals", rows) == to_multiset(expected)


def test_stream_filing_sessions(run):
    next_session_start = default_published_at(60) + timedelta(microseconds=1)
    rows = [
        make_row("A", "Current", number="1", published_at=event_time)
        for event_time in (
            default_published_at(0),
            default_published_at(30),
            next_session_start,
        )
    ]
    rows += [
        make_row("B", number="1", published_at=default_published_at(30)),
        make_row("no number", published_at=default_published_at(45)),
    ]
    assert run("stream_filing_sessions", rows) == to_multiset(
        [
            ("1", default_published_at(0), default_published_at(30), 3, 2),
            ("1", next_session_start, next_session_start, 1, 1),
        ]
    )


def test_stream_monthly_summary(run):
    rows = [
        make_row(None, quantity="2", certified="2024-01-01"),
        make_row("A", quantity="3", certified="2023-01-01"),
    ]
    rows += [
        make_row("A", quantity="90"),
        make_row("B", certified="2024-02-01"),
        make_row("B", "Current", year=None, quantity="7"),
    ]
    assert run("stream_monthly_summary", rows) == to_multiset(
        [("2024", 1, 2, 3), (None, None, 1, 7)]
    )


def test_stream_feed_health(run):
    request_log = [
        {
            "pull_id": 1,
            "page": 1,
            "attempt": 1,
            "requested_at": default_published_at(0),
            "elapsed_ms": 900,
        },
        {
            "pull_id": 1,
            "page": 1,
            "attempt": 2,
            "requested_at": default_published_at(15),
            "elapsed_ms": 20,
            "status": 200,
        },
    ]
    windows_with_both_attempts = [
        (default_published_at(start_minute), 2, 1, 1, 1, 900, 0.5)
        for start_minute in (-30, -15, 0)
    ]
    expected = [
        (default_published_at(-45), 1, 1, 1, 0, 900, 1),
        *windows_with_both_attempts,
        (default_published_at(15), 1, 0, 0, 1, 20, 0),
    ]
    assert run("stream_feed_health", feed_pages=request_log) == to_multiset(expected)


def test_pull_overlaps(run):
    pages = [
        (1, 1, '[{"a":1},{"a":1},{"a":2}]'),
        (1, 2, '[{"a": 2},{"a":3}]'),
        (1, 3, "[]"),
        (2, 1, '[{"a":1}]'),
    ]
    request_log = [
        {"pull_id": pull_id, "page": page, "attempt": 1, "status": 200, "body": body}
        for pull_id, page, body in pages
    ]
    assert run("pull_overlaps", feed_pages=request_log) == to_multiset([(1, 5, 3, 1)])
