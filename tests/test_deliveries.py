import pytest
from pyspark.sql.functions import explode, expr, lit

from bidlake.dataset import union_filings_and_updates, load
from bidlake.functions.numbers import services_requested
from bidlake.operators.monthly import TOTAL_SERVICES_COL, aggregate_monthly_services
from bidlake.operators.versions import DELIVERY_PREFERENCE, deduplicate_by_preference
from bidlake.plans import deliveries as module
from bidlake.plans.deliveries import (
    PreferredRowStore,
    IncrementalSummary,
    build_change_log,
    merge_deliveries,
)
from bidlake.schema import FILING_UPDATES_SCHEMA
from bidlake.storage import journal
from bidlake.storage.journal import Journal
from tests.support import to_multiset, make_filing, filings, checksum_files


@pytest.fixture
def deliveries(spark, awkward_dir):
    return union_filings_and_updates(
        load(spark, awkward_dir, "filings"), load(spark, awkward_dir, "filing_updates")
    )


def full_reload(deliveries_df):
    return deduplicate_by_preference(deliveries_df, preference=DELIVERY_PREFERENCE)


def test_out_of_order_deliveries_match_full_reload(deliveries, folder, monkeypatch):
    # Set the threshold so the initial feed is too large to broadcast but later deliveries are not.
    monkeypatch.setattr(module, "_BROADCAST_ROWS", 300)
    store = PreferredRowStore(folder / "store")
    summary = IncrementalSummary(folder / "summary", store)
    for batch_no in (4, 0, 2, 1):
        store.merge(str(batch_no), deliveries.filter(f"batch_no = {batch_no}"))
        summary.catch_up()
    assert to_multiset(store.read()) == to_multiset(full_reload(deliveries))
    assert to_multiset(summary.read()) == to_multiset(
        aggregate_monthly_services(
            full_reload(deliveries).withColumn(TOTAL_SERVICES_COL, services_requested())
        )
    )


def test_merge_is_resumable_and_idempotent(deliveries, folder):
    merge_deliveries(PreferredRowStore(folder), deliveries.filter("batch_no <= 1"))
    partial_checksums = checksum_files(folder.path)
    store = PreferredRowStore(folder)
    merge_deliveries(store, deliveries)
    final_checksums = checksum_files(folder.path)
    merge_deliveries(store, deliveries)
    assert store.applied() == ["0", "1", "2", "4"]
    assert partial_checksums.items() <= final_checksums.items()
    assert checksum_files(folder.path) == final_checksums
    assert to_multiset(store.read()) == to_multiset(full_reload(deliveries))


def test_amendment_moves_application_between_months(spark, folder):
    rows = [
        make_filing(
            "A", quantity="4", certified_date_time="2024-01-05", batch_no=0, row_id=1
        ),
        make_filing(
            "A", quantity="4", certified_date_time="2024-01-05", batch_no=1, row_id=1
        ),
        make_filing(
            "A",
            "Current",
            quantity="6",
            certified_date_time="2024-02-05",
            batch_no=2,
            row_id=2,
        ),
        make_filing(
            "A", quantity="9", last_modified_date_time="2030", batch_no=3, row_id=3
        ),
    ]
    store = PreferredRowStore(folder / "store")
    merge_deliveries(store, filings(spark, rows, FILING_UPDATES_SCHEMA))
    summary = IncrementalSummary(folder / "summary", store)
    summary.catch_up()
    summary.catch_up()
    assert to_multiset(build_change_log(store)) == to_multiset(
        [
            (0, "A", "insert", None, 1, None, "Original", None, "4"),
            (2, "A", "update", 1, 2, "Original", "Current", "4", "6"),
        ]
    )
    assert to_multiset(summary.history()) == to_multiset(
        [("0", 1, 1, 4.0), ("1", 1, 1, 4.0), ("2", 2, 1, 6.0), ("3", 2, 1, 6.0)]
    )


def test_small_delivery_reads_only_part_of_large_store(spark, folder, monkeypatch):
    monkeypatch.setattr(journal, "BUCKET_BYTES", 10_000)
    original_df = filings(
        spark, [make_filing("A", batch_no=0)], FILING_UPDATES_SCHEMA
    ).select(*module.CURRENT_FIELDS)
    feed_df = original_df.withColumn(
        "application_number", explode(expr("sequence(1, 50000)").cast("array<string>"))
    )
    store = PreferredRowStore(folder)
    store.merge("feed", feed_df)
    captured_reads = []
    original_read_folders = Journal.read_folders
    monkeypatch.setattr(
        Journal,
        "read_folders",
        lambda *args: captured_reads.append(original_read_folders(*args))
        or captured_reads[-1],
    )
    amended_df = feed_df.withColumn("form_version", lit("Current"))
    store.merge("few", amended_df.filter("application_number IN (7, 8)"))
    assert 0 < sum(df.count() for df in captured_reads) < 5000
    captured_reads.clear()
    store.merge(
        "hundreds",
        amended_df.filter(
            "application_number BETWEEN 48600 AND 49999 AND application_number % 2 = 0"
        ),
    )
    assert 700 < captured_reads[0].count() < 5000
    assert to_multiset(store.read().groupBy("form_version").count()) == to_multiset(
        [("Original", 49_298), ("Current", 702)]
    )


def test_deliveries_are_scanned_once(spark, deliveries, folder):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    projected_df = deliveries.select(*module.CURRENT_FIELDS)
    merge_deliveries(
        PreferredRowStore(folder),
        projected_df.mapInArrow(count_rows, projected_df.schema),
    )
    assert rows_scanned.value == deliveries.count()
