import csv
import gzip
import io
import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from bidlake.errors import ConcurrentRunError, TableNotFoundError
from bidlake.plans import bronze
from bidlake.storage import journal as journal_module
from bidlake.storage.formats import read_csv, write_csv
from bidlake.storage.journal import Journal, UpsertTable
from bidlake.storage.lake import year_folder_name
from bidlake.storage.location import Location
from bidlake.storage.scratch import materialize, new_folder, owning_tables, workspace
from tests.awkward_tables import TEXTS
from tests.support import to_multiset, make_filing, filings, checksum_files, table

EDGE_CASE_TEXTS = [
    *TEXTS,
    '"',
    '""',
    ' "a" ',
    'a\\"',
    "\r",
    "\r\n",
    "\0",
    "\ufeffx",
    "\u2028",
    "x" * 50_000,
]


def test_csv_round_trips_strings_with_spark_and_stdlib_readers(spark, tmp_path):
    rng = random.Random(1)
    alphabet = [*'"",\n\r\\ aN\t#\0\x1a\x85é📚', "\ufeff", "\uffff"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=rng.choice([1, 2, 3, 5, 900])))
        for _ in range(5000)
    ]
    input_rows = [
        (text, n, other_text)
        for n, (text, other_text) in enumerate(zip(texts, reversed(texts)))
    ]
    df = table(spark, "a string, n int, b string", input_rows)
    write_csv(df, str(tmp_path / "t"))
    assert to_multiset(
        read_csv(spark, [str(tmp_path / "t")], df.schema)
    ) == to_multiset(input_rows)
    file_contents = [
        part_file.read_bytes().decode() for part_file in (tmp_path / "t").glob("part-*")
    ]
    parsed_rows = [
        row
        for content in file_contents
        for row in list(csv.reader(io.StringIO(content, newline="")))[1:]
    ]
    assert to_multiset(parsed_rows) == to_multiset(
        (a or "", str(n), b or "") for a, n, b in input_rows
    )


@pytest.mark.parametrize(
    "file_format, compression, suffix",
    [
        ("csv", "gzip", ".csv.gz"),
        ("csv", "none", ".csv"),
        ("json", "gzip", ".json.gz"),
        ("json", "bzip2", ".json.bz2"),
    ],
)
def test_bronze_round_trip_preserves_all_values(
    spark, lake, file_format, compression, suffix
):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    documents = [None, {"url": None}, {"url": ""}, {"url": 'a "b",\n'}]
    filings_df = filings(
        spark,
        [
            make_filing(text, rfp_documents=documents[n % 4], published_at=timestamp)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
    )
    bronze.land(lake, filings_df, "2024", file_format, compression)
    assert to_multiset(bronze.read_bronze(lake, ["2024"], file_format)) == to_multiset(
        filings_df
    )
    assert all(
        name.endswith(suffix)
        for name in lake.locate(f"bronze/2024/files/raw.{file_format}").names()
    )


def test_unsupported_format_is_rejected_before_writing(spark, lake):
    with pytest.raises(ValueError, match="csv or json"):
        bronze.land(lake, filings(spark, [make_filing("A")]), "2024", "xml")
    assert not lake.root.exists()


def test_landing_same_year_replaces_previous_data(spark, lake):
    bronze.land(lake, filings(spark, [make_filing("old")]), "2024")
    bronze.land(lake, filings(spark, [make_filing("new")]), "2024")
    part_files = Path(lake.locate("bronze/2024/files/raw.json").path).glob("part-*")
    text = b"".join(
        gzip.decompress(part_file.read_bytes()) for part_file in part_files
    ).decode()
    assert "new" in text and "old" not in text


@pytest.mark.parametrize("year", ["", "..", "2024/../2023", "20*", "_2024"])
def test_year_folder_name_rejects_unsafe_path_segments(year):
    with pytest.raises(ValueError):
        year_folder_name("silver", year)


def test_failed_write_preserves_table_and_leaves_no_partial_files(spark, lake):
    lake.store("t", spark.range(3))
    before = checksum_files(lake.root.path)
    with pytest.raises(Exception, match="broken"):
        lake.store(
            "t",
            spark.range(3).selectExpr(
                "CASE WHEN id < 2 THEN id ELSE raise_error('broken') END AS id"
            ),
        )
    assert checksum_files(lake.root.path) == before


def test_removed_table_does_not_fall_back_to_earlier_version(spark, lake):
    lake.store("t", spark.range(1))
    lake.store("t", spark.range(2))
    Path(lake.root.path, "t").rename(Path(lake.root.path, "withdrawn"))
    with pytest.raises(TableNotFoundError):
        lake.locate("t")


def test_missing_table_raises_table_not_found(lake, folder):
    with pytest.raises(TableNotFoundError):
        lake.locate("t")
    with pytest.raises(TableNotFoundError):
        UpsertTable(folder, ["k"]).read()


def test_scratch_uses_checkpoint_dir_and_workspace_deletes_only_its_own_files(spark):
    retained_df = materialize(spark.range(2))
    with workspace(spark) as temp_folder:
        materialize(spark.range(2), temp_folder)
    assert new_folder(spark, "x").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert not temp_folder.exists()
    assert retained_df.count() == 2


def test_owning_tables_deletes_tables_materialized_in_scope(spark):
    with owning_tables(spark):
        scoped_file = Location(spark, materialize(spark.range(2)).inputFiles()[0])
        assert scoped_file.exists()
    assert not scoped_file.exists() and materialize(spark.range(2)).count() == 2


def test_local_mode_neither_requires_nor_sets_checkpoint_dir():
    spark_context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    assert new_folder(
        SimpleNamespace(conf={}, sparkContext=spark_context), "x"
    ).path.startswith("file:")


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "x")


def test_journal_excludes_uncommitted_entries(spark, folder):
    journal = Journal(folder)
    journal.append("-1", spark.range(2))
    with pytest.raises(RuntimeError), journal.appending("2") as entry:
        spark.range(5).write.parquet((entry / "rows").path)
        raise RuntimeError
    assert list(journal.entries()) == ["-1"]
    assert journal.read().count() == 2


def test_batch_retried_after_failed_commit_is_applied_once_without_moving_files(
    spark, folder, monkeypatch
):
    def fail_write(*_):
        raise OSError("stopped")

    upsert_table = UpsertTable(folder, ["id"])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "write_text", fail_write)
        upsert_table.upsert("a.1", spark.range(9))
    (orphaned_folder,) = Path(folder.path).glob("_attempts/*")
    assert upsert_table.batches() == [] and upsert_table.expirable() == []
    upsert_table.upsert("a.1", spark.range(2))
    assert upsert_table.batches() == ["a.1"] and to_multiset(
        upsert_table.read()
    ) == to_multiset([(0,), (1,)])
    assert [location.path for location in upsert_table.expirable()] == [
        str(orphaned_folder)
    ]
    with upsert_table.journal.appending("b") as entry:
        (entry / "rows").write_text("")
    assert upsert_table.journal.entries()["b"].path == entry.path


def test_journal_rejects_concurrent_writer_that_commits_last(spark, folder):
    with pytest.raises(ConcurrentRunError), Journal(folder).appending("slow") as entry:
        (entry / "rows").write_text("")
        Journal(folder).append("fast", spark.range(1))
    assert list(Journal(folder).entries()) == ["fast"] and not entry.exists()


def test_journal_appends_after_entries_with_inline_data_files(spark, folder):
    spark.range(2).write.parquet((folder / "0000000000-first" / "rows").path)
    Journal(folder).append("second", spark.range(3))
    assert (
        list(Journal(folder).entries()) == ["first", "second"]
        and Journal(folder).read().count() == 5
    )


def test_upsert_replaces_all_rows_for_key_across_snapshots(spark, folder):
    upsert_table = UpsertTable(folder, ["k"], snapshot_every=2)
    batches = [
        [("a", 1), ("a", 2), (None, 3)],
        [("b", 4)],
        [("a", 5)],
        [],
        [(None, 6), ("c", 7)],
        [("b", 8)],
    ]
    expected_by_key = {}
    for batch_id, batch in enumerate(batches):
        upsert_table.upsert(str(batch_id), table(spark, "k string, v int", batch))
        expected_by_key |= {
            key: [row for row in batch if row[0] == key] for key, _ in batch
        }
        assert to_multiset(upsert_table.read()) == to_multiset(
            row for rows in expected_by_key.values() for row in rows
        )
    assert to_multiset(
        upsert_table.read(touching=table(spark, "k string", [(None,), ("b",), ("z",)]))
    ) == to_multiset([(None, 6), ("b", 8)])
    assert not any("0000000003-" in path for path in upsert_table.read().inputFiles())


def test_key_lookups_and_small_upserts_avoid_full_scan_and_rewrite(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(journal_module, "BUCKET_BYTES", 8000)
    upsert_table = UpsertTable(folder, ["id"], snapshot_every=2)
    upsert_table.upsert(
        "all", spark.range(40_000).selectExpr("id", "xxhash64(id) AS v")
    )
    for key in range(4):
        upsert_table.upsert(str(key), table(spark, "id long, v long", [(key, -key)]))
    keys_df = table(spark, "id long", [(3,), (-1,)])
    assert (
        to_multiset(upsert_table.read(touching=keys_df)) == to_multiset([(3, -3)])
        and upsert_table.read(touching=keys_df.limit(0)).isEmpty()
    )
    assert (
        upsert_table.read_unmerged(touching=keys_df).count() < 2000
        and upsert_table.read().count() == 40_000
    )
    assert (
        sum(entry.size() for entry in list(upsert_table.journal.entries().values())[1:])
        < 20_000
    )
    before = to_multiset(upsert_table.read())
    for index, location in enumerate(upsert_table.expirable()):
        Path(location.path).rename(Path(folder.path, f"_expired-{index}"))
    assert index == 5 and to_multiset(UpsertTable(folder, ["id"]).read()) == before
