"""Tests for the jobs that publish a funding year and the reports on their output."""

import gzip
import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from bidlake.dataset import load
from bidlake.errors import (
    ReferentialIntegrityError,
    EmptyExtractError,
    FeedError,
    TableNotFoundError,
    UnreadableTableError,
)
from bidlake.plans import bronze, linked, refresh, reports, silver, tables
from bidlake.plans.queries import table_inventory
from bidlake.storage.lake import ALL_YEARS, Lake
from tests.fake_feed import FAST_PAGING, FakeFeed
from tests.support import (
    to_multiset,
    with_row_counter,
    make_filing,
    filings,
    checksum_files,
)

RECORDS = [
    make_filing(
        "A1",
        quantity="9",
        certified_date_time="2024-01-05",
        form_nickname="not in the schema",
    ),
    make_filing(
        "A1",
        "Current",
        quantity="2",
        entities="2",
        certified_date_time="2024-01-10",
        contact_zip="02134",
    ),
    make_filing(
        "A2",
        certified_date_time="2024-01-20",
        rfp_documents="a bare string",
        billed_entity_name="after it",
    ),
    make_filing(None, quantity="5"),
    make_filing(
        "B1", funding_year="2023", quantity="7", certified_date_time="2023-03-01"
    ),
]
YEAR_FOLDERS = [
    "billed_entities_table.csv",
    "contacts_table.csv",
    "monthly_summary.csv",
    "rfp_table.csv",
    "services_table.csv",
]


@pytest.fixture
def feed(tmp_path):
    return FakeFeed(RECORDS, tmp_path / "requests")


def checksum_layers(lake, *layers):
    return {
        layer: checksum_files(f"{lake.root.path}/{layer}")
        for layer in layers or ("bronze", "silver")
    }


def read_silver_rows(lake, year):
    return {
        name: to_multiset(df)
        for name, df in silver.read_tables(lake, year, tables.ALL_TABLES).items()
    }


def read_application_numbers(lake, year):
    return {row[0] for row in silver.read_table(lake, tables.RFP, [year]).collect()}


def test_refresh_writes_bronze_and_silver_and_returns_report(lake, feed):
    report = refresh.refresh(lake, feed, "2024", FAST_PAGING).first().asDict()
    assert {name: value for name, value in report.items() if value is not None} == {
        "ano": "2024",
        "total_files_created": 4,
        "rfps_analyzed": 3,
        "january": 3.0,
        "unknown_month": 5.0,
    }
    root = Path(lake.root.path)
    part_files = (root / "bronze/2024/files/raw.json").glob("version=*/part-*.gz")
    bronze_records = [
        json.loads(line)
        for part_file in part_files
        for line in gzip.decompress(part_file.read_bytes()).splitlines()
    ]
    assert bronze_records == RECORDS[:4]
    assert (lake.root / "silver/2024/files").names() == YEAR_FOLDERS
    summary_csv = next(
        (root / "silver/2024/files/monthly_summary.csv").glob("version=*/part-*")
    ).read_text()
    assert (
        summary_csv.startswith("month_name,avg_services_requested,month\n")
        and "january,3.0,1\n" in summary_csv
    )
    silver_tables = silver.read_tables(lake, "2024")
    assert "02134" in {
        row["contact_zip"] for row in silver_tables["contacts_table"].collect()
    }
    assert "after it" in {
        row["billed_entity_name"]
        for row in silver_tables["billed_entities_table"].collect()
    }
    assert lake.root.names() == ["bronze", "silver"]


def test_refresh_all_years_reads_unfiltered_feed(lake, feed):
    assert refresh.refresh(lake, feed, ALL_YEARS, FAST_PAGING).first()[:3] == (
        "all",
        4,
        4,
    )
    assert feed.years_asked() == {None}


def test_refresh_is_idempotent_and_preserves_other_years(lake, feed):
    refresh.refresh(lake, feed, "2023", FAST_PAGING)
    refresh.refresh(lake, feed, "2024", FAST_PAGING)
    other_year_checksums = checksum_layers(lake, "bronze/2023", "silver/2023")
    first_run_rows = read_silver_rows(lake, "2024")
    refresh.refresh(lake, feed, "2024", FAST_PAGING)
    assert read_silver_rows(lake, "2024") == first_run_rows
    assert checksum_layers(lake, "bronze/2023", "silver/2023") == other_year_checksums


def test_failed_and_empty_extracts_leave_lake_unchanged(lake, feed, tmp_path):
    refresh.refresh(lake, feed, "2024", FAST_PAGING)
    before = checksum_layers(lake)
    with pytest.raises(EmptyExtractError):
        refresh.refresh(
            lake, FakeFeed(RECORDS[4:], tmp_path / "empty"), "2024", FAST_PAGING
        )
    with pytest.raises(FeedError):
        refresh.refresh(
            lake,
            FakeFeed(RECORDS * 9, tmp_path / "failing", failures={20: 3}),
            "2024",
            FAST_PAGING,
        )
    assert checksum_layers(lake) == before


def test_extract_does_not_modify_silver(spark, lake, feed):
    silver.publish_year(lake, filings(spark, [make_filing("old")]), "2024")
    before = checksum_layers(lake, "silver")
    assert bronze.extract(lake, feed, "2024", FAST_PAGING) == (
        "2024",
        "landed",
        1,
        4,
        4,
    )
    assert checksum_layers(lake, "silver") == before
    assert bronze.read_bronze(lake, ["2024"]).count() == 4


@pytest.mark.parametrize(
    "behaviour, landed", [({"connections": 1}, 95), ({"served": {20: 0}}, 20)]
)
def test_extract_lands_records_up_to_first_empty_page_and_logs_count(
    lake, tmp_path, caplog, behaviour, landed
):
    feed = FakeFeed(
        [make_filing("A", row_id=n) for n in range(95)],
        tmp_path / "requests",
        **behaviour,
    )
    with caplog.at_level("INFO", "bidlake"):
        result = bronze.extract(
            lake, feed, "2024", replace(FAST_PAGING, pages_per_task=4)
        )
        assert result.fetched_records == result.landed_records == landed
    assert f"Landed {landed} records" in caplog.text
    assert to_multiset(
        bronze.read_bronze(lake, ["2024"]).select("row_id")
    ) == to_multiset(zip(range(landed)))


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    "line",
    [
        '{"application_number":"B","form_v',
        '{"form_version":"Draft","qua',
        "<html>",
        "7",
    ],
)
def test_malformed_bronze_line_aborts_publish(lake, feed, line):
    refresh.refresh(lake, feed, "2024", FAST_PAGING)
    before = checksum_layers(lake, "silver")
    (lake.locate("bronze/2024/files/raw.json") / "part-damaged.json").write_text(
        line + "\n"
    )
    with pytest.raises(Exception, match="Unreadable JSON line in .*part-damaged"):
        refresh.normalize(lake, "2024")
    assert checksum_layers(lake, "silver") == before


def test_publishing_one_table_preserves_other_tables(spark, lake):
    silver.publish_year(lake, filings(spark, [make_filing("old")]), "2024")
    before = read_silver_rows(lake, "2024")
    silver.publish_year(
        lake, filings(spark, [make_filing("new")]), "2024", [tables.RFP]
    )
    assert read_application_numbers(lake, "2024") == {"new"}
    assert read_silver_rows(lake, "2024") | {"rfp_table": before["rfp_table"]} == before
    silver.publish_year(lake, filings(spark, [make_filing("old")]), "2024")
    assert (
        read_silver_rows(lake, "2024") == before
        and len(lake.expirable(timedelta(0))) == 5 + 1
    )


def test_uncommitted_writes_are_invisible_and_excluded_from_next_publish(spark, lake):
    silver.publish_year(lake, filings(spark, [make_filing("old")]), "2024")
    before = read_silver_rows(lake, "2024")
    uncommitted_draft = lake.draft("silver/2024/files")
    silver.write_tables(
        spark,
        {uncommitted_draft: filings(spark, [make_filing("killed")])},
        tables.MAIN_TABLES[:2],
    )
    assert read_silver_rows(lake, "2024") == before
    silver.publish_year(lake, filings(spark, [make_filing("new")]), "2024")
    assert read_application_numbers(lake, "2024") == {"new"}
    input_files = [
        path
        for df in silver.read_tables(lake, "2024").values()
        for path in df.inputFiles()
    ]
    assert input_files and not any(
        uncommitted_draft.version in path for path in input_files
    )


def test_readers_have_snapshot_isolation_across_refresh(spark, lake):
    silver.publish_year(lake, filings(spark, [make_filing("old")]), "2024")
    before = read_silver_rows(lake, "2024")
    snapshot_tables = silver.read_tables(lake, "2024", tables.ALL_TABLES)
    silver.publish_year(lake, filings(spark, [make_filing("new")]), "2024")
    assert (
        {name: to_multiset(df) for name, df in snapshot_tables.items()}
        == before
        != read_silver_rows(lake, "2024")
    )


def test_backfill_scans_source_once(spark, lake):
    source_df, row_counter = with_row_counter(
        filings(spark, [make_filing("A"), make_filing("B", funding_year="2023")])
    )
    assert (
        refresh.backfill(lake, source_df) == ["2023", "2024"] and row_counter.value == 2
    )


def test_backfill_matches_single_year_refresh(spark, lake, awkward_dir, tmp_path):
    source_df = load(spark, awkward_dir, "filings").union(
        filings(spark, [make_filing("A", "Draft", funding_year="1999")])
    )
    assert refresh.backfill(lake, source_df) == ["0021", "1999", "2023", "2024", "2025"]
    single_year_lake = Lake(spark, str(tmp_path / "alone"))
    silver.publish_year(
        single_year_lake, source_df.filter("funding_year = '2023'"), "2023"
    )
    assert read_silver_rows(lake, "2023") == read_silver_rows(single_year_lake, "2023")
    assert to_multiset(bronze.read_bronze(lake, ["0021"])) == to_multiset(
        source_df.filter("funding_year = '0021'")
    )
    assert (lake.root / "silver/1999/files").names() == YEAR_FOLDERS
    assert reports.summarize_year(lake, "1999").first()[:3] == ("1999", 4, 0)


def test_inventory_matches_files_on_disk_and_detects_mixed_writes(spark, lake):
    refresh.backfill(
        lake,
        filings(
            spark, [make_filing("A"), make_filing("B", "Draft", funding_year="2023")]
        ),
    )
    spark.range(1).write.mode("append").csv(
        silver.locate_published_tables(lake, "2024")["rfp_table"].path
    )
    expected = []
    for folder in Path(lake.root.path).glob("silver/*/files/*.csv"):
        file_sizes = [
            part_file.stat().st_size
            for part_file in folder.glob("version=*/part-*")
            if part_file.stat().st_size
        ]
        year = folder.parents[1].name
        expected.append(
            (
                year,
                folder.stem,
                len(file_sizes),
                sum(file_sizes),
                1 + ((year, folder.stem) == ("2024", "rfp_table")),
            )
        )
    assert len(expected) == 10
    assert to_multiset(reports.build_file_inventory(lake)) == to_multiset(expected)


def test_inventory_lists_every_table_of_every_year(spark, awkward_dir):
    inventory_df = table_inventory(spark, awkward_dir).select(
        "funding_year", "table_name", "writes"
    )
    years = ("0021", "2023", "2024", "2025")
    assert to_multiset(inventory_df) == to_multiset(
        (year, table.name, 1) for year in years for table in tables.ALL_TABLES
    )


def test_backfill_without_valid_years_publishes_nothing(spark, lake):
    assert (
        refresh.backfill(
            lake, filings(spark, [make_filing("A", funding_year="FY2023")])
        )
        == []
    )
    assert (
        refresh.read_monthly_summaries(lake).isEmpty()
        and reports.build_file_inventory(lake).isEmpty()
    )


def test_summary_requires_rfp_table(spark, lake):
    with pytest.raises(TableNotFoundError):
        reports.summarize_year(lake, "2024")
    silver.publish_year(
        lake, filings(spark, [make_filing("A")]), "2024", [tables.CONTACTS]
    )
    with pytest.raises(TableNotFoundError, match="rfp_table"):
        reports.summarize_year(lake, "2024")


def test_preview_distinguishes_missing_from_unreadable_and_infers_unknown_schemas(
    spark, lake
):
    silver.publish_year(
        lake,
        filings(spark, [make_filing("B"), make_filing(None), make_filing("A")]),
        "2024",
        [tables.RFP],
    )
    silver_folder = lake.root / "silver/2024/files"
    (silver_folder / "stats.csv/part-0.csv").write_text("n,share.of\n10,0.5\n9,\n")
    (silver_folder / "contacts_table.csv/part-0.csv").write_text(
        "not,this\ntable,at all\n"
    )

    def collect_preview(table_name):
        preview_df = reports.preview_table(lake, "2024", table_name, limit=2).orderBy(
            "row_no"
        )
        return [json.loads(row["row_json"]) for row in preview_df.collect()]

    assert [row["application_number"] for row in collect_preview("rfp_table.csv")] == [
        "A",
        "B",
    ]
    assert collect_preview("stats") == [{"n": 9}, {"n": 10, "share.of": 0.5}]
    assert reports.summarize_year(lake, "2024").first()["total_files_created"] == 3
    with pytest.raises(UnreadableTableError):
        collect_preview("contacts_table")
    for table_name in ("services_table", "../../2024/files/rfp_table", "*"):
        with pytest.raises(TableNotFoundError):
            collect_preview(table_name)


def test_foreign_keys_are_stable_across_amendments_and_violations_are_detected(
    spark, lake
):
    def publish_and_get_keys(rows):
        joined_df = linked.publish_linked(lake, filings(spark, rows), "2024")
        return to_multiset(joined_df.select("application_number", *linked.FOREIGN_KEYS))

    assert publish_and_get_keys(
        [make_filing("A"), make_filing(None)]
    ) == publish_and_get_keys(
        [make_filing(None), make_filing("A", "Current", contact_name="new")]
    )
    linked_tables = silver.read_tables(
        linked.get_linked_lake(lake), "2024", linked.LINKED_TABLES
    )
    contacts_df = linked_tables["contacts_table"]
    for invalid_df in (
        contacts_df.filter(col("contact_name").isNull()),
        contacts_df.union(contacts_df),
    ):
        with pytest.raises(ReferentialIntegrityError, match="contact_id"):
            linked.check_referential_integrity(
                linked_tables | {"contacts_table": invalid_df}
            )
