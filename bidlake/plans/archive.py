"""Compaction of small landed files into a few large files per month, to reduce file listing and open overhead.

The archive is compressed Parquet and preserves every line, including null and empty ones. Each month's size sets its
file count, and lines are hash partitioned by key, so a large month or source file is written by many tasks.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    ifnull,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    trunc,
    xxhash64,
)

from bidlake.errors import LostLinesError, TableNotFoundError
from bidlake.operators.skew import null_safe_join
from bidlake.schema import LANDED_LINES_SCHEMA
from bidlake.storage.lake import VERSION, Draft, Lake
from bidlake.storage.location import Location

ARCHIVE_PATH = "archive/landed_lines"
# Target size of each archive file, in bytes of uncompressed text.
TARGET_FILE_BYTES = 128 << 20

_LINE_KEY_COLS = ("file_name", "landed_at", "line_id")
_MONTH_COL = "month"


def compact(
    lake: Lake, landed_df: DataFrame, file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Archive the lines, partitioned by month of ``landed_at``; return the start date of each month written.

    Lines are upserted by key into the existing months, so the job is idempotent and safe to restart. The output
    is read back and validated before the months are replaced atomically; a mismatch raises ``LostLinesError``.
    """
    lines = landed_df.select(*LANDED_LINES_SCHEMA.names)
    expected = _compute_monthly_stats(lines)
    if existing_months := sorted(expected.keys() & _list_archived_months(lake)):
        lines = lines.union(
            null_safe_join(
                read_archive(lake, existing_months),
                lines.select(*_LINE_KEY_COLS),
                _LINE_KEY_COLS,
                "anti",
            )
        )
        expected = _compute_monthly_stats(lines)
    if not expected:
        return []
    with lake.draft(ARCHIVE_PATH) as draft:
        paths = [draft.folder(f"{_MONTH_COL}={month}").path for month in expected]
        _write(
            lines,
            {month: 1 + stats.bytes // file_bytes for month, stats in expected.items()},
            draft,
        )
        actual = _compute_monthly_stats(
            lake.spark.read.schema(LANDED_LINES_SCHEMA).parquet(*paths)
        )
        if mismatched := [
            month
            for month in sorted({*expected, *actual})
            if actual.get(month) != expected.get(month)
        ]:
            raise LostLinesError(
                f"The months {mismatched} were not written as they were read; nothing was replaced."
            )
        draft.commit()
    return sorted(expected)


def read_archive(lake: Lake, months: Sequence[str] | None = None) -> DataFrame:
    """Read the archived lines for ``months``, or for all months by default."""
    month_dirs = _list_archived_months(lake)
    months = list(month_dirs) if months is None else months
    if missing := [month for month in months if month not in month_dirs]:
        raise TableNotFoundError(f"The months {missing} are not archived.")
    return lake.spark.read.schema(LANDED_LINES_SCHEMA).parquet(
        *(month_dirs[month].path for month in months)
    )


def archive_report(lake: Lake) -> DataFrame:
    """Return per-month counts of source files, lines, null lines, text bytes and archive files."""
    return (
        read_archive(lake)
        .groupBy(
            _landing_month().alias("landed_month"),
            "file_name",
            col("_metadata.file_path").alias("path"),
        )
        .agg(
            count("*").alias("lines"),
            count_if(isnull("line")).alias("nulls"),
            _text_bytes().alias("bytes"),
        )
        .groupBy("landed_month")
        .agg(
            count_distinct("file_name").alias("source_files"),
            F.sum("lines").alias("line_count"),
            F.sum("nulls").alias("null_lines"),
            F.sum("bytes").alias("text_bytes"),
            count_distinct("path").alias("archive_files"),
        )
    )


def _list_archived_months(lake: Lake) -> dict[str, Location]:
    return {
        part.removeprefix(f"{_MONTH_COL}="): folder
        for part, folder in lake.locate_parts(ARCHIVE_PATH).items()
    }


def _write(lines: DataFrame, files: dict[str, int], draft: Draft) -> None:
    """Write each month as ``files[month]`` files, using one task per file."""
    offsets = [0, *accumulate(files.values())]
    ranges = [
        (month, draft.version, offset, files[month])
        for month, offset in zip(files, offsets)
    ]
    schema = f"{_MONTH_COL} string, {VERSION} string, first int, files int"
    # Small enough to broadcast: one row per month.
    partition_ranges = broadcast(lines.sparkSession.createDataFrame(ranges, schema))
    (
        lines.withColumn(_MONTH_COL, _month_partition_value())
        .join(partition_ranges, _MONTH_COL, "left")
        .repartitionById(
            offsets[-1], col("first") + pmod(F.hash(*_LINE_KEY_COLS), "files")
        )
        .select(_MONTH_COL, VERSION, *LANDED_LINES_SCHEMA.names)
        .sortWithinPartitions(_MONTH_COL, VERSION, *_LINE_KEY_COLS)
        .write.mode("append")
        .partitionBy(_MONTH_COL, VERSION)
        .options(compression="zstd", maxRecordsPerFile=0)
        .parquet(draft.home.path)
    )


def _compute_monthly_stats(lines: DataFrame) -> dict[str, Row]:
    """Return each month's line count, byte count and order-independent checksum of all columns."""
    checksum = F.sum(xxhash64(*LANDED_LINES_SCHEMA.names).cast("decimal(38,0)"))
    stats = struct(
        count("*").alias("lines"),
        _text_bytes().alias("bytes"),
        checksum.alias("checksum"),
    )
    return dict(lines.groupBy(_month_partition_value()).agg(stats).collect())


def _landing_month() -> Column:
    return trunc(col("landed_at").cast("date"), "month")


def _month_partition_value() -> Column:
    return ifnull(_landing_month().cast("string"), lit("undated"))


def _text_bytes() -> Column:
    return F.sum(ifnull(octet_length("line"), lit(0)))
