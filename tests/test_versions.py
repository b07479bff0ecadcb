import random

import pytest
from pyspark.sql.functions import rand

from bidlake.dataset import load
from bidlake.functions.numbers import services_requested
from bidlake.operators.monthly import (
    TOTAL_SERVICES_COL,
    sort_by_month,
    aggregate_monthly_services,
)
from bidlake.operators.versions import (
    FEED_PREFERENCE,
    Preference,
    TieBreak,
    deduplicate_by_preference,
    live_requests,
    rank_versions,
)
from bidlake.plans.audit import monthly_quantity_iso_dates
from tests.support import to_multiset, make_filing, filings, get_query_plan, table

WORKED_EXAMPLE = [
    ("A1", "Original", "r01", "9", "9", "2024-01-05T09:00:00.000"),
    ("A1", "Current", "r02", "2", "2", "2024-01-10T09:00:00.000"),
    ("A2", "Original", "r03", None, None, "2024-01-20T09:00:00.000"),
    ("A3", "Current", "r04", "5", "n/a", "2024-02-01T09:00:00.000"),
    ("A3", "Current", "r05", "50", "2", "2024-02-01T09:00:00.000"),
    ("A4", "Draft", "r06", "1", "1", "2024-03-01T09:00:00.000"),
    ("A5", "current", "r07", "1", "1", "2024-03-02T09:00:00.000"),
    ("A6", None, "r08", "1", "1", "2024-03-03T09:00:00.000"),
    ("A7", "Original", "r09", "2.7", "3", "2023-02-15T09:00:00.000"),
    ("A8", "Current", "r10", "0", "7", "2024-02-20T09:00:00.000"),
    ("A9", "Current", "r11", "3", "4", None),
]


@pytest.fixture
def example(spark):
    columns = ("service_request_id", "quantity", "entities", "certified_date_time")
    return filings(
        spark,
        [
            make_filing(*row[:2], **dict(zip(columns, row[2:])))
            for row in WORKED_EXAMPLE
        ],
    )


def test_monthly_summary_matches_worked_example(example):
    deduplicated_df = deduplicate_by_preference(example).withColumn(
        TOTAL_SERVICES_COL, services_requested()
    )
    totals = dict(
        deduplicated_df.select("application_number", TOTAL_SERVICES_COL).collect()
    )
    assert totals == {"A1": 4, "A2": 1, "A3": 5, "A7": 6, "A8": 0, "A9": 12}
    monthly_rows = [
        tuple(row)
        for row in sort_by_month(aggregate_monthly_services(deduplicated_df)).collect()
    ]
    assert monthly_rows == [(None, 1, 12.0), (1, 2, 3.0), (2, 3, 4.0)]


def test_audit_matches_worked_example(example):
    assert to_multiset(monthly_quantity_iso_dates(example)) == to_multiset(
        [(None, 1, 1, 3.0), (1, 2, 1, 2.0), (2, 3, 3, 2.57)]
    )


def test_deduplication_ignores_order_and_duplicates_and_is_idempotent(
    spark, awkward_dir
):
    df = load(spark, awkward_dir, "filings")
    expected = to_multiset(deduplicate_by_preference(df))
    assert (
        to_multiset(
            deduplicate_by_preference(
                df.union(df).repartition(7).sortWithinPartitions(rand(1))
            )
        )
        == expected
    )
    assert (
        to_multiset(deduplicate_by_preference(deduplicate_by_preference(df)))
        == expected
    )


def test_deduplication_supports_custom_keys_versions_and_tie_breaks(spark):
    df = table(
        spark,
        "k int, stage string, n int",
        [(1, "b", 9), (1, "a", 1), (1, "a", 2), (2, "c", 3), (2, "x", 4)],
    )
    preference = Preference(
        (TieBreak("n", greatest=True),), column="stage", versions=("a", "b", "c")
    )
    assert to_multiset(deduplicate_by_preference(df, ["k"], preference)) == to_multiset(
        [(1, "a", 2), (2, "c", 3)]
    )


def test_descending_merit_sort_matches_preference_order(spark):
    strings = [None, "", "a", "a\0", "ab", "b", "é", "\uffee", "𝒓"]
    rows = [
        make_filing(
            "A",
            version,
            last_modified_date_time=modified,
            service_request_id=request_id,
        )
        for version in ("Current", "Original")
        for modified in strings[:4]
        for request_id in strings * 2
    ]
    random.Random(1).shuffle(rows)
    rows[0]["row_id"], rows[1]["row_id"] = -(2**63), 2**63 - 1
    feed_df = filings(spark, rows)
    sorted_by_merit = (
        feed_df.orderBy(FEED_PREFERENCE.merit(feed_df).desc())
        .select("row_id")
        .collect()
    )
    assert (
        sorted_by_merit
        == feed_df.orderBy(*FEED_PREFERENCE.order).select("row_id").collect()
    )


def test_live_requests_excludes_superseded_revisions(spark):
    rows = [
        make_filing(
            "A",
            "Original",
            last_modified_date_time="2024-09",
            service_request_id="original",
        ),
        make_filing(
            "A",
            "Current",
            last_modified_date_time="2024-02",
            service_request_id="dropped",
        ),
        make_filing(
            "A", "Current", last_modified_date_time="2024-03", service_request_id="kept"
        ),
        make_filing(
            "A", "Current", last_modified_date_time="2024-03", service_request_id="kept"
        ),
        make_filing("A", "Current", last_modified_date_time="2024-03"),
        make_filing(None, "Original", service_request_id="undated"),
    ]
    live_df = live_requests(filings(spark, rows)).select("row_id", "service_request_id")
    assert to_multiset(live_df) == to_multiset([(3, "kept"), (5, None), (6, "undated")])


def test_deduplication_applies_partial_limit_before_single_shuffle(
    spark, data_dir, capsys
):
    plan = get_query_plan(
        deduplicate_by_preference(load(spark, data_dir, "filings")).select("quantity"),
        capsys,
    )
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("1, Partial")
    assert "PushedFilters: [In(form_version" in plan
    assert "contact_" not in plan and "Python" not in plan


@pytest.mark.parametrize("operator", [live_requests, rank_versions])
def test_typical_applications_are_shuffled_once(spark, data_dir, capsys, operator):
    assert (
        get_query_plan(operator(load(spark, data_dir, "filings")), capsys).count(
            "Exchange"
        )
        == 1
    )
