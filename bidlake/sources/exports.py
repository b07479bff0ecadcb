"""Read CSV exports of the filings, which use display headers such as ``Certified Date/Time``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    explode,
    forall,
    format_string,
    get,
    lit,
    raise_error,
    regexp_replace,
    size,
    substring,
    transform,
    when,
)

from bidlake.errors import MalformedFileError
from bidlake.functions.csv_text import (
    parse_field,
    is_complete_record,
    split_raw_fields,
    unquote_field,
)
from bidlake.operators.skew import (
    find_hot_keys,
    find_hot_keys_by_count,
    salted_lookup_join,
)
from bidlake.operators.versions import first_row_per_key
from bidlake.schema import EXPORT_HEADERS
from bidlake.storage.csv_records import CsvFiles, read_records
from bidlake.storage.lake import Lake
from bidlake.storage.scratch import materialize

QUARANTINE_PATH = "quarantine/bad_export_records"

_HEADER_BY_FIELD = {field: header for header, field in EXPORT_HEADERS.items()}


def read_export(
    spark: SparkSession, path: str, fields: Sequence[str], multi_line: bool = False
) -> DataFrame:
    """Read ``fields`` from an export file or a directory of part files, as string columns named as in the feed.

    Only blank lines and repeated headers are skipped. An unclosed quote or a header missing a requested field raises
    ``MalformedFileError``, and a record whose field count differs from its header's fails the job that reads it. Set
    ``multi_line`` if values contain line breaks. In both modes, a large uncompressed file is split across tasks. An
    unquoted empty value is read as null, and a quoted one as an empty string.
    """
    csv_files = read_records(spark, [path], multi_line)
    layouts = _sample_header_layouts(csv_files, fields)
    if not layouts or not layouts[0].complete:
        headers = ", ".join(_HEADER_BY_FIELD[field] for field in fields)
        raise MalformedFileError(
            f"{layouts[0].file_name if layouts else path} has no header with all of {headers}."
        )
    return _parse_fields(csv_files, fields, layouts).drop("file_name")


def read_export_files(
    spark: SparkSession, path: str, fields: Sequence[str], multi_line: bool = False
) -> DataFrame:
    """Like :func:`read_export`, for files with differing headers. Adds ``file_name``; missing fields are null."""
    csv_files = read_records(spark, [path], multi_line)
    return _parse_fields(csv_files, fields, _sample_header_layouts(csv_files, fields))


def parse_export_lines(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse CSV records from multiple files into ``fields``, using each file's own header.

    ``lines_df`` has one CSV record per row in ``line``, plus ``file_name`` and ``line_id``. The row with a file's
    lowest ``line_id`` is its header. The other rows get a ``status``: blank, header (a repeated header), bad (an
    unclosed quote or the wrong field count) or ok. Fields are populated only for ok rows. Empty values are null.
    """
    line = col("line")
    # Every line has a matching header. The left join prevents Spark from broadcasting the lines,
    # whose size it underestimates because they compress so well.
    records_df = salted_lookup_join(
        lines_df,
        _extract_headers(lines_df, fields),
        find_hot_keys(lines_df, "file_name"),
        "left",
    )
    records_df = records_df.filter(~col("line_id").eqNullSafe(col("header_id")))
    status = (
        when(line.isNull() | (line == ""), "blank")
        .when(line == col("header"), "header")
        .when(_matches_header(), "ok")
        .otherwise("bad")
    )
    split_df = records_df.withColumn("cells", _evaluate_once(split_raw_fields(line)))
    is_valid = col("status") == "ok"
    return split_df.withColumn("status", status).select(
        "line_id",
        "file_name",
        "line",
        "status",
        *(
            when(is_valid, parse_field(_get_field_value(field))).alias(field)
            for field in fields
        ),
    )


def load_export_lines(
    lake: Lake, lines_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Parse export lines once and quarantine malformed records with their raw text."""
    is_malformed = col("status") == "bad"
    parsed_df = materialize(
        parse_export_lines(lines_df, fields).withColumn(
            "line", when(is_malformed, col("line"))
        )
    )
    lake.store(
        QUARANTINE_PATH,
        parsed_df.filter(is_malformed).select("line_id", "file_name", "line"),
    )
    return parsed_df.drop("line")


def _sample_header_layouts(csv_files: CsvFiles, fields: Sequence[str]) -> list[Row]:
    """Return up to two distinct headers, each with its layout and a sample file. Incomplete headers sort first."""
    headers_df = csv_files.files.groupBy("header").agg(
        F.min("file_name").alias("file_name")
    )
    is_complete = forall(
        array(*(f"at_{field}" for field in fields)), lambda index: index >= 0
    ).eqNullSafe(True)
    return (
        _with_layout(headers_df, fields)
        .withColumn("complete", is_complete)
        .orderBy("complete", "file_name")
        .take(2)
    )


def _parse_fields(
    csv_files: CsvFiles, fields: Sequence[str], layouts: Sequence[Row]
) -> DataFrame:
    line = col("line")
    if len(layouts) == 1:
        # All part files share one header, so add its layout as literals to avoid a join.
        layout_cols = ["header", "width", *(f"at_{field}" for field in fields)]
        records_df = csv_files.records.withColumns(
            {name: lit(layouts[0][name]) for name in layout_cols}
        )
    else:
        hot_keys = find_hot_keys_by_count(csv_files.files, "file_name")
        records_df = salted_lookup_join(
            csv_files.records, _with_layout(csv_files.files, fields), hot_keys, "left"
        )
    error = raise_error(
        format_string(
            "Malformed CSV record in %s: %s", "file_name", substring(line, 1, 200)
        )
    )
    return (
        records_df.filter(~line.eqNullSafe(col("header")))
        .withColumn("cells", _evaluate_once(split_raw_fields(line)))
        .withColumn(
            "cells",
            _evaluate_once(when(_matches_header(), col("cells")).otherwise(error)),
        )
        .select(
            "file_name",
            *(unquote_field(_get_field_value(field)).alias(field) for field in fields),
        )
    )


def _evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` exactly once per row: Spark neither prunes an explode nor inlines it into filters."""
    return explode(array(expr))


def _matches_header() -> Column:
    return is_complete_record(col("line"), col("cells")) & (
        size("cells") == col("width")
    )


def _get_field_value(field: str) -> Column:
    return get("cells", col(f"at_{field}"))


def _extract_headers(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    headers_df = first_row_per_key(lines_df, ["file_name"], ["line_id"]).select(
        "file_name",
        col("line_id").alias("header_id"),
        regexp_replace("line", r"\A\uFEFF", "").alias("header"),
    )
    return _with_layout(headers_df, fields)


def _with_layout(files_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the field count of each file's ``header`` and the index of each requested field (-1 if missing).

    A missing or malformed header has a null field count, which marks all of the file's records as bad.
    """
    cells = split_raw_fields(col("header"))
    names = when(
        is_complete_record(col("header"), cells),
        transform(cells, lambda cell: parse_field(cell)),
    )
    return files_df.withColumn("names", names).select(
        *files_df.columns,
        array_size("names").alias("width"),
        *(
            (array_position("names", _HEADER_BY_FIELD[f]) - 1)
            .cast("int")
            .alias(f"at_{f}")
            for f in fields
        ),
    )
