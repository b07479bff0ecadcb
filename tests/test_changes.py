"""Tests for diffing table snapshots and comparing editions of a year."""

import random

from bidlake.operators.changes import diff_snapshots
from bidlake.plans.editions import summarize_changes, compare_editions
from bidlake.plans.silver import publish_year
from bidlake.plans.tables import MONTHLY_SUMMARY, RFP, SERVICES
from tests.support import to_multiset, make_filing, filings, table


def test_snapshot_diff_matches_row_by_row_comparison(spark):
    rng, columns = random.Random(0), ["before", "a.b"]

    def random_snapshot():
        keys = [None, "", *map(str, rng.sample(range(60), 40))]
        return {key: rng.choices([None, "", "x"], k=2) for key in keys}

    old, new = random_snapshot(), random_snapshot()
    expected = [
        (key, "removed" if key in old else "added", None, None, None)
        for key in old.keys() ^ new.keys()
    ]
    for key in old.keys() & new.keys():
        expected += [
            (key, "changed", *cell)
            for cell in zip(columns, old[key], new[key])
            if cell[1] != cell[2]
        ]
    snapshot_rows = (
        [(key, *values) for key, values in snapshot.items()] for snapshot in (old, new)
    )
    before_df, after_df = (
        table(spark, "id string, before string, `a.b` string", rows)
        for rows in snapshot_rows
    )
    assert to_multiset(diff_snapshots(before_df, after_df, "id")) == to_multiset(
        expected
    )


def test_compare_editions_does_not_read_shared_tables(spark, lake):
    first_df = filings(
        spark, [make_filing("A", quantity="1"), make_filing("B"), make_filing(None)]
    )
    second_df = filings(
        spark,
        [
            make_filing("A", "Current", quantity="5"),
            make_filing("C"),
            make_filing(None),
        ],
    )
    publish_year(lake, first_df, "2024", [RFP, SERVICES], edition="first")
    publish_year(lake, second_df, "2024", [RFP, MONTHLY_SUMMARY], edition="second")
    changes_df = compare_editions(lake, "2024", "first")
    assert not any(SERVICES.name in file for file in changes_df.inputFiles())
    assert to_multiset(changes_df) == to_multiset(
        [
            ("rfp_table", "A", "changed", "total_services_requested", "1", "5"),
            ("rfp_table", "A", "changed", "form_version", "Original", "Current"),
            ("rfp_table", "B", "removed", None, None, None),
            ("rfp_table", "C", "added", None, None, None),
            ("monthly_summary", None, "added", None, None, None),
        ]
    )
    reverse_summary_df = summarize_changes(
        compare_editions(lake, "2024", "second", "first")
    )
    assert ("monthly_summary", "removed", None, 1) in to_multiset(reverse_summary_df)
    assert compare_editions(lake, "2024", "second").collect() == []
