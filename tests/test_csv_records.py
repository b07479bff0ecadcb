"""Tests for reading CSV files across many input splits. All cell values, including malformed ones, are synthetic."""

import csv
import gzip
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from bidlake.errors import MalformedFileError
from bidlake.sources.exports import read_export, read_export_files
from tests.support import to_multiset, get_query_plan, setting

HEADER = "Application Number,Contact Address 1,Quantity"
FIELDS = ["application_number", "contact_address1", "quantity"]


@pytest.fixture
def small_runs(spark):
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", "2500"),
        setting(spark, "spark.sql.files.openCostInBytes", "0"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
    ):
        yield


def test_split_read_matches_written_records(spark, tmp_path, small_runs, hot_keys):
    rng = random.Random(5)

    def random_cell():
        return "".join(rng.choices('"",,\n\n aé', k=rng.randint(0, 6)))

    rows = [[str(n), random_cell(), random_cell()] for n in range(700)]
    # This cell spans several splits, and its lines look like records.
    rows[300][1] = "7,looks like a record,1\n" * 300
    for name, file_rows, line_ending in [
        ("a", rows[:600], "\n"),
        ("b", rows[600:690], "\r\n"),
        ("c", rows[690:], "\n"),
    ]:
        with open(
            tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [HEADER.split(","), *file_rows]
            )
    export_df = read_export(spark, str(tmp_path), FIELDS, multi_line=True)
    assert to_multiset(export_df) == to_multiset(
        [cell or None for cell in row] for row in rows
    )


def test_multiline_file_with_unescaped_quotes_is_read_in_parallel(
    spark, tmp_path, small_runs
):
    addresses = {
        '19" rack': '19" rack',
        "plain": "plain",
        "other": "other",
        '"two\nlines"': "two\nlines",
    }
    rows = [
        (str(n), raw_value, address)
        for n in range(150)
        for raw_value, address in addresses.items()
    ]
    (tmp_path / "export.csv").write_text(
        "\n".join([HEADER, *(f"{n},{raw_value},1" for n, raw_value, _ in rows)])
    )
    export_df = read_export(spark, str(tmp_path), FIELDS[:2], multi_line=True)
    actual = export_df.withColumn("task", spark_partition_id()).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (n, address) for n, _, address in rows
    )
    assert len({row.task for row in actual if row.contact_address1 == "plain"}) > 1


def test_skips_blank_lines_and_repeated_headers_and_replaces_invalid_utf8(
    spark, tmp_path
):
    content = f"\n{HEADER}\n1,,2\n \n{HEADER}\n".encode() + b'2,"caf\xe9",""\n'
    (tmp_path / "export.csv.gz").write_bytes(gzip.compress(content))
    assert to_multiset(read_export(spark, str(tmp_path), FIELDS)) == to_multiset(
        [("1", None, "2"), ("2", "caf\ufffd", "")]
    )


@pytest.mark.parametrize(
    "content",
    ["", "Application Number,Quantity\n1,2\n"],
    ids=["empty", "a field short"],
)
def test_rejects_export_missing_required_fields(spark, tmp_path, content):
    (tmp_path / "export.csv").write_text(content)
    with pytest.raises(MalformedFileError, match="has no header with all of"):
        read_export(spark, str(tmp_path), FIELDS)


def test_malformed_record_raises_on_count_with_or_without_filter(spark, tmp_path):
    (tmp_path / "export.csv").write_text(f"{HEADER}\n1,a,2\n2,b\n")
    export_df = read_export_files(spark, str(tmp_path), FIELDS)
    for df in (export_df, export_df.filter("application_number = '1'")):
        with pytest.raises(
            Exception, match="Malformed CSV record in .*export.csv: 2,b"
        ):
            df.count()


def test_file_without_multiline_cells_is_not_copied_or_shuffled(
    spark, tmp_path, hot_keys
):
    (tmp_path / "export.csv").write_text(f"{HEADER}\n" + '1,"a, b",2\n' * 100)
    export_df = read_export(spark, str(tmp_path), FIELDS, multi_line=True)
    assert any(file.endswith("export.csv") for file in export_df.inputFiles())
    assert (
        "hashpartitioning"
        not in export_df._jdf.queryExecution().executedPlan().toString()
    )


def test_part_files_with_same_header_are_read_without_join(spark, tmp_path, capsys):
    for part in range(5):
        (tmp_path / f"part-{part}.csv").write_text(f"{HEADER}\n{part},a,2\n")
    export_df = read_export(spark, str(tmp_path), FIELDS)
    assert "Join" not in get_query_plan(export_df, capsys)
    assert to_multiset(export_df) == to_multiset(
        (str(part), "a", "2") for part in range(5)
    )
