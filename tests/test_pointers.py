"""Tests for pointer-based publishing: commits are atomic when interrupted, and data files are never moved."""

from datetime import timedelta

import pytest

from bidlake.errors import ConcurrentRunError, TableNotFoundError
from bidlake.plans import bronze, editions, refresh, silver, tables
from bidlake.storage.lake import Lake
from bidlake.storage.location import Location
from bidlake.storage.pointers import write_pointer
from tests.support import to_multiset, make_filing, filings, checksum_files

FILES = "silver/2024/files"
RAW = "bronze/2024/files/raw.json"


def make_filings_df(spark, num_rows):
    """Build filings that produce ``num_rows`` rows in each of the five silver tables."""
    return filings(
        spark,
        [
            make_filing(f"A{n}", certified_date_time=f"2024-0{n + 1}-01")
            for n in range(num_rows)
        ],
    )


def get_row_counts(lake):
    return [
        df.count()
        for df in silver.read_tables(lake, "2024", tables.ALL_TABLES).values()
    ]


def publish(lake, name, text, parts=("a", "b")):
    with lake.draft(name) as draft:
        for part in parts:
            (draft.folder(part) / "part-0").write_text(text)
        return draft.commit(text)


def read_part_texts(lake, name):
    return {
        part: (folder / "part-0").read_text()
        for part, folder in lake.locate_parts(name).items()
    }


def crash_during_pointer_write(patch, fraction):
    """Simulate a crash after writing ``fraction`` of a pointer file, or before creating it if None."""
    original_write = Location.write_text

    def write_and_crash(self, text):
        if "_pointers" not in self.path:
            return original_write(self, text)
        if fraction is not None:
            original_write(self, text[: int(fraction * len(text))])
        raise KeyboardInterrupt

    patch.setattr(Location, "write_text", write_and_crash)


@pytest.mark.parametrize(
    "share, found",
    [(None, "old"), (0, "old"), (0.5, "old"), (0.999, "old"), (1, "stopped")],
)
def test_interrupted_commit_is_atomic(lake, monkeypatch, share, found):
    publish(lake, "t", "old")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        crash_during_pointer_write(patch, share)
        publish(lake, "t", "stopped")
    assert read_part_texts(lake, "t") == {"a": found, "b": found}
    publish(lake, "t", "restarted")
    assert read_part_texts(lake, "t") == {"a": "restarted", "b": "restarted"}


def test_interrupted_refresh_leaves_all_tables_consistent(spark, lake, monkeypatch):
    silver.publish_year(lake, make_filings_df(spark, 1), "2024")
    for year in ("2024", "2025"):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            crash_during_pointer_write(patch, 0.5)
            silver.publish_year(lake, make_filings_df(spark, 2), year)
    assert get_row_counts(lake) == [1] * 5 and lake.years("silver") == ["2024"]


def test_year_overwrite_and_rollback_only_add_files(spark, lake):
    refresh.backfill(lake, make_filings_df(spark, 1))
    initial = checksum_files(lake.root.path)
    refresh.backfill(lake, make_filings_df(spark, 2))
    after_overwrite = checksum_files(lake.root.path)
    assert get_row_counts(lake) == [2] * 5 and initial.items() < after_overwrite.items()
    editions.restore_edition(
        lake, "2024", lake.pointer(FILES).editions[0].name, with_bronze=True
    )
    after_rollback = checksum_files(lake.root.path)
    assert (
        get_row_counts(lake) == [1] * 5
        and bronze.read_bronze(lake, ["2024"]).count() == 1
    )
    added_paths = {
        path
        for path in after_rollback.keys() - after_overwrite.keys()
        if not path.endswith(".crc")
    }
    assert after_overwrite.items() < after_rollback.items() and added_paths == {
        f"{name}/_pointers/0000000003.json" for name in (FILES, RAW)
    }
    assert all(path.startswith((FILES, RAW)) for path in after_rollback)
    version_counts_df = (
        spark.read.json((lake.root / RAW).path).groupBy("version").count()
    )
    assert to_multiset(version_counts_df) == to_multiset(
        (edition.version, n) for n, edition in enumerate(lake.pointer(RAW).editions, 1)
    )


def test_rollback_to_expired_extract_fails_without_changes(spark, lake):
    for num_rows in (1, 2):
        bronze.land(lake, make_filings_df(spark, num_rows), "2024")
        refresh.normalize(lake, "2024")
    lake.expire(RAW, keep=1)
    before = checksum_files(lake.root.path)
    with pytest.raises(TableNotFoundError, match="raw.json"):
        editions.restore_edition(
            lake, "2024", lake.pointer(FILES).editions[0].name, with_bronze=True
        )
    assert checksum_files(lake.root.path) == before


def test_partial_publish_reuses_unchanged_tables(spark, lake):
    silver.publish_year(lake, make_filings_df(spark, 1), "2024", edition="all")
    silver.publish_year(
        lake, make_filings_df(spark, 2), "2024", [tables.CONTACTS], edition="contacts"
    )
    assert get_row_counts(lake) == [1, 1, 2, 1, 1]
    editions.restore_edition(lake, "2024", "all")
    assert get_row_counts(lake) == [1] * 5
    editions.restore_edition(lake, "2024", "contacts")
    assert editions.expire_editions(lake, "2024", keep=1) == []
    assert get_row_counts(lake) == [1, 1, 2, 1, 1]
    assert [
        len((lake.root / FILES / table.folder).names()) for table in tables.ALL_TABLES
    ] == [1] * 5


def test_commit_with_stale_pointer_is_rejected(lake):
    first_edition = publish(lake, "t", "first")
    stale_pointer = lake.pointer("t")
    publish(lake, "t", "second")
    with pytest.raises(ConcurrentRunError):
        write_pointer(
            lake.root / "t", stale_pointer, [first_edition], first_edition.version
        )
    assert read_part_texts(lake, "t") == {"a": "second", "b": "second"}


def test_expire_lists_orphaned_drafts_but_not_in_progress_drafts(spark, lake):
    other_lake = Lake(spark, lake.root.path)
    orphaned_folder = other_lake.draft("t").folder("a")
    publish(lake, "t", "live")
    in_progress_folder = other_lake.draft("t").folder("a")
    for folder in (orphaned_folder, in_progress_folder):
        (folder / "part-0").write_text("")
    assert [folder.path for folder in lake.expire("t", keep=0)] == [
        orphaned_folder.path
    ]
    assert orphaned_folder.exists() and in_progress_folder.exists()


def test_superseded_folder_is_expirable_only_after_retention_period(lake):
    old_edition = publish(lake, "deep/t", "old")
    publish(lake, "deep/t", "new", parts=["a"])
    assert lake.expirable(timedelta(days=1)) == []
    assert [folder.path for folder in lake.expirable(timedelta(0))] == [
        lake.folders("deep/t", old_edition)["a"].path
    ]


def test_unversioned_tables_are_readable_until_replaced(spark, lake):
    make_filings_df(spark, 3).write.json((lake.root / RAW).path)
    assert (
        lake.years("bronze") == ["2024"]
        and bronze.read_bronze(lake, ["2024"]).count() == 3
    )
    bronze.land(lake, make_filings_df(spark, 1), "2024")
    assert bronze.read_bronze(lake, ["2024"]).count() == 1
