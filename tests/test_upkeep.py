"""Tests for lake maintenance jobs: extract metrics, silver edition rollback and expiry, and archive compaction."""

import logging
from datetime import date, datetime
from pathlib import Path

import pytest

from bidlake.errors import LostLinesError, TableNotFoundError
from bidlake.plans import archive, bronze, editions, silver, tables
from bidlake.storage.lake import Lake
from bidlake.storage.location import Location
from tests.fake_feed import FAST_PAGING, FakeFeed
from tests.support import to_multiset, make_filing, filings, checksum_files, table

LANDED_LINES_SCHEMA = (
    "line_id long, file_name string, landed_at timestamp_ntz, line string"
)
JANUARY = datetime(2024, 1, 31, 23, 59, 59, 999999)
FEBRUARY = datetime(2024, 2, 1)
# Synthetic test data, including the intentionally malformed JSON line.
TEXTS = [None, "", " é\r\n", '{"cut": ', '{"cut": ']


def test_extract_counts_retried_page_once_and_empty_extract_preserves_data(
    spark, lake, tmp_path, caplog
):
    bronze.land(lake, filings(spark, [make_filing("old")]), "1999")
    before = checksum_files((lake.root / "bronze/1999").path)
    feed = FakeFeed(
        [make_filing(f"A{n}") for n in range(21)],
        tmp_path / "requests",
        failures={10: 2},
    )
    expected = [("2024", "landed", 3, 21, 21), ("1999", "empty", 0, 0, 0)]
    with caplog.at_level(logging.INFO, bronze.__name__):
        for _ in range(2):
            assert to_multiset(
                bronze.extract_years(lake, feed, ["2024", "1999", "2024"], FAST_PAGING)
            ) == to_multiset(expected)
    assert (
        "Landed 21 records in bronze/2024/files/raw.json; fetched 21 on 3 pages."
        in caplog.text
    )
    assert bronze.read_bronze(lake, ["2024"]).count() == 21
    assert checksum_files((lake.root / "bronze/1999").path) == before


def publish(lake, num_rows, year="2024", chosen=(tables.RFP,)):
    rows = [
        make_filing(f"A{n}", certified_date_time=f"2024-0{n + 1}-01")
        for n in range(num_rows)
    ]
    silver.publish_year(
        lake, filings(lake.spark, rows), year, chosen, edition=str(num_rows)
    )


def get_edition_live_flags(lake, year="2024"):
    history = editions.list_editions(lake, year)
    return {edition.name: edition == history.live for edition in history.editions}


def crash_during_pointer_write(monkeypatch):
    original_write = Location.write_text

    def write_half_and_crash(self, text):
        original_write(self, text[: len(text) // 2])
        raise KeyboardInterrupt

    monkeypatch.setattr(Location, "write_text", write_half_and_crash)


def test_rollback_restores_all_tables_and_is_reversible(lake):
    for num_rows in (1, 2):
        publish(lake, num_rows, chosen=tables.ALL_TABLES)
    for num_rows in (1, 1, 2):
        editions.restore_edition(lake, "2024", str(num_rows))
        assert [
            silver.read_table(lake, table_spec, ["2024"]).count()
            for table_spec in tables.ALL_TABLES
        ] == [num_rows] * 5
    assert editions.read_edition(lake, "2024", "1", tables.CONTACTS).count() == 1
    assert to_multiset(editions.edition_overview(lake, "2024")) == to_multiset(
        [("1", "kept", 1, 0), ("2", "live", 2, 0)]
    )


def test_interrupted_rollback_leaves_live_edition_unchanged(lake, monkeypatch):
    for num_rows in (1, 2):
        publish(lake, num_rows)
    editions.restore_edition(lake, "2024", "1")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        crash_during_pointer_write(patch)
        editions.restore_edition(lake, "2024", "2")
    assert get_edition_live_flags(lake) == {"1": True, "2": False}
    assert silver.read_table(lake, tables.RFP, ["2024"]).count() == 1
    editions.restore_edition(lake, "2024", "2")
    assert get_edition_live_flags(lake) == {"1": False, "2": True}


def test_expire_deletes_old_editions_but_retains_live_edition_and_other_years(lake):
    for year, num_rows in [
        ("2023", 1),
        ("2023", 2),
        *(("2024", num_rows) for num_rows in (1, 2, 3, 4)),
    ]:
        publish(lake, num_rows, year)
    editions.restore_edition(lake, "2024", "1")
    (second_edition_folder,) = lake.folders(
        "silver/2024/files", editions.list_editions(lake, "2024").editions[1]
    ).values()
    for _ in range(2):
        assert editions.expire_editions(lake, "2024", keep=2) == []
        assert get_edition_live_flags(lake) == {"1": True, "3": False, "4": False}
    assert not second_edition_folder.exists()
    assert get_edition_live_flags(lake, "2023") == {"1": False, "2": True}
    assert editions.expire_editions(lake, "2000", keep=0) == []


def test_expire_unregisters_editions_from_other_runs_without_deleting_files(
    spark, lake
):
    for num_rows in (1, 2):
        publish(lake, num_rows)
    next_run_lake = Lake(spark, lake.root.path)
    (orphaned_folder,) = editions.expire_editions(next_run_lake, "2024", keep=1)
    assert f"/{tables.RFP.folder}/" in orphaned_folder.path and orphaned_folder.names()
    with pytest.raises(TableNotFoundError):
        editions.restore_edition(next_run_lake, "2024", "1")


def test_archive_stores_each_line_once_across_reruns_and_incremental_loads(spark, lake):
    initial_rows = [(n, "a.json", JANUARY, text) for n, text in enumerate(TEXTS)]
    incremental_rows = [(7, "A.json", JANUARY, "x"), (8, "b.json", FEBRUARY, None)]
    for rows in ([], initial_rows, initial_rows, incremental_rows):
        archive.compact(lake, table(spark, LANDED_LINES_SCHEMA, rows))
    assert to_multiset(archive.read_archive(lake)) == to_multiset(
        initial_rows + incremental_rows
    )
    expected = [(date(2024, 1, 1), 2, 6, 1, 22, 1), (date(2024, 2, 1), 1, 1, 1, 0, 1)]
    assert to_multiset(archive.archive_report(lake)) == to_multiset(expected)


def test_compaction_splits_large_partition_by_target_file_size(spark, lake):
    assert archive.archive_report(lake).collect() == []
    archive.compact(
        lake,
        table(
            spark,
            LANDED_LINES_SCHEMA,
            [(n, "a.json", JANUARY, "x" * 10) for n in range(350)],
        ),
        file_bytes=1000,
    )
    assert (
        len(
            list(
                Path(lake.root.path, archive.ARCHIVE_PATH, "month=2024-01-01").glob(
                    "*/*.zstd.parquet"
                )
            )
        )
        == 4
    )


def test_compaction_leaves_archive_unchanged_on_data_loss_or_crash(
    spark, lake, monkeypatch
):
    rows = [(n, "a.json", JANUARY, text) for n, text in enumerate(TEXTS)]
    original_write = archive._write
    archive.compact(lake, table(spark, LANDED_LINES_SCHEMA, rows[:2]))
    with monkeypatch.context() as patch, pytest.raises(LostLinesError):
        patch.setattr(
            archive,
            "_write",
            lambda lines_df, *args: original_write(
                lines_df.filter("line_id != 3"), *args
            ),
        )
        archive.compact(lake, table(spark, LANDED_LINES_SCHEMA, rows[2:]))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        crash_during_pointer_write(patch)
        archive.compact(lake, table(spark, LANDED_LINES_SCHEMA, rows[2:]))
    assert to_multiset(archive.read_archive(lake)) == to_multiset(rows[:2])
    archive.compact(lake, table(spark, LANDED_LINES_SCHEMA, rows[2:]))
    assert to_multiset(archive.read_archive(lake)) == to_multiset(rows)
