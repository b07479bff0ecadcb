import json
import re
from pathlib import Path

import pytest

from bidlake.catalog import all_queries
from bidlake.cli import main


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args):
        exit_code = main([str(arg) for arg in args])
        captured = capsys.readouterr()
        return (
            [json.loads(line) for line in captured.out.splitlines()]
            if exit_code == 0
            else captured.err
        )

    return invoke_cli


def test_refresh_then_report_preview_and_rebuild(run, data_dir, tmp_path):
    lake_dir = tmp_path / "lake"
    rebuilt_dir = tmp_path / "rebuilt"
    (report,) = run(
        "refresh",
        "--lake",
        lake_dir,
        "--year",
        "2023",
        "--table",
        f"{data_dir}/filings.parquet",
    )
    assert report["ano"] == "2023" and report["rfps_analyzed"] > 100
    assert run("summary", "--lake", lake_dir, "--year", "2023") == [report]
    assert (
        len(run("preview", "contacts_table.csv", "--lake", lake_dir, "--year", "2023"))
        == 100
    )
    assert [table["writes"] for table in run("inventory", "--lake", lake_dir)] == [
        1
    ] * 5
    months = run(
        "rebuild", lake_dir / "bronze/2023/files/raw.json", "--lake", rebuilt_dir
    )
    assert sum(month["applications"] for month in months) == report["rfps_analyzed"]


def test_backfill_then_renormalize_one_year(run, awkward_dir, tmp_path):
    months = run("backfill", f"{awkward_dir}/filings.parquet", "--lake", tmp_path)
    assert run("normalize", "--lake", tmp_path, "--year", "2023") == []
    first, second = run("editions", "--lake", tmp_path, "--year", "2023")
    expirable = run("expirable", "--lake", tmp_path, "--days", 0)
    assert second["live"] and [folder["path"] for folder in expirable] == list(
        first["tables"].values()
    )
    assert (
        run(
            "diff",
            first["edition"],
            "--lake",
            tmp_path,
            "--year",
            "2023",
            "--output",
            tmp_path / "diff",
        )
        == []
    )
    assert (
        run(
            "rollback",
            first["edition"],
            "--lake",
            tmp_path,
            "--year",
            "2023",
            "--with-bronze",
        )
        == []
    )
    assert [
        edition["live"]
        for edition in run("editions", "--lake", tmp_path, "--year", "2023")
    ] == [True, False]
    locations = run("locate", "--lake", tmp_path, "--year", "2023")
    assert {table["table"]: table["path"] for table in locations} == first["tables"]
    assert (
        run(
            "expire",
            "--lake",
            tmp_path,
            "--name",
            "bronze/2023/files/raw.json",
            "--keep",
            0,
        )
        == []
    )
    assert len(run("expire", "--lake", tmp_path, "--year", "2023", "--keep", 0)) == 5
    (report,) = run("summary", "--lake", tmp_path, "--year", "2023")
    assert report["rfps_analyzed"] == sum(
        month["applications"] for month in months if month["funding_year"] == "2023"
    )


def test_audit_whole_export_and_by_file(run, tmp_path):
    (tmp_path / "export.csv").write_text(
        "Quantity,Application Number,Form Version,Certified Date/Time\n2.5,A,Original,2024-01-15 10:20:30\n"
    )
    counters = {"distinct_count": 1, "total_files_created": 1, "rfps_analyzed": 1}
    assert run("audit", tmp_path) == [{"ano": "2024", **counters, "january": 2.5}]
    (month,) = run("audit", tmp_path, "--by-file")
    assert month["file_name"].endswith("/export.csv") and month["avg_quantity"] == 2.5
    with open(tmp_path / "export.csv", "a") as export_file:
        export_file.write('2.5,"B\nC",Original,2024-01-15\n')
    assert "Malformed CSV record" in run("audit", tmp_path)
    assert run("audit", tmp_path, "--multi-line")[0]["rfps_analyzed"] == 2


def test_discover_lists_declared_and_new_fields(run, tmp_path):
    (tmp_path / "raw.json").write_text('{"quantity":1}\n{"Quantity":2}\n')
    fields = run("discover", tmp_path / "raw.json", "--lake", tmp_path / "lake")
    expected = [("Quantity", "Quantity~2", False), ("quantity", "quantity", True)]
    assert [tuple(field.values()) for field in fields] == expected
    batches = [
        run(
            "discover",
            tmp_path / "raw.json",
            "--lake",
            tmp_path / "lake",
            "--batch",
            name,
        )
        for name in "ab"
    ]
    assert batches == [fields, []]


def test_failures_report_error_type_without_traceback(run, data_dir, tmp_path):
    assert run("summary", "--lake", tmp_path).startswith("TableNotFoundError")
    stderr = run(
        "extract",
        "--lake",
        tmp_path,
        "--year",
        "1900",
        "--table",
        f"{data_dir}/filings.parquet",
    )
    assert stderr.startswith("EmptyExtractError")


def test_query_prints_or_writes_results(run, spark, data_dir, tmp_path):
    assert len(run("query", "preferred_version", "--data", data_dir)) == 20
    assert (
        run(
            "query",
            "version_funnel",
            "--data",
            data_dir,
            "--output",
            tmp_path / "funnel",
        )
        == []
    )
    assert not spark.read.parquet(str(tmp_path / "funnel")).isEmpty()


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split(":")[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_documentation_lists_every_query():
    markdown = (Path(__file__).parent.parent / "docs/queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", markdown, re.MULTILINE) == list(all_queries())
