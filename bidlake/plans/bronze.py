"""The bronze layer: raw feed records, stored in one directory per funding year."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count, trim
from pyspark.sql.types import StructType

from bidlake.concurrency import run_concurrently
from bidlake.errors import EmptyExtractError, MalformedFileError
from bidlake.schema import FILINGS_SCHEMA
from bidlake.sources.discovery import split_records
from bidlake.sources.feeds import Feed
from bidlake.sources.paging import PagingConfig
from bidlake.sources.scans import scan_feed, scan_into, max_concurrent_scans
from bidlake.storage.formats import (
    read_csv,
    read_json,
    write_csv,
    write_json,
    write_json_text,
)
from bidlake.storage.lake import ALL_YEARS, ROOT_PART, Lake, year_folder_name
from bidlake.storage.location import Location
from bidlake.storage.scratch import workspace

_WRITERS = {"csv": write_csv, "json": write_json}
_READERS = {"csv": read_csv, "json": read_json}
_EXTRACT_RESULT_SCHEMA = "funding_year string, outcome string, pages bigint, fetched_records bigint, landed_records bigint"


class ExtractResult(NamedTuple):
    """The outcome of one extract, with counts of non-empty pages, records fetched and records written."""

    funding_year: str
    outcome: str
    pages: int
    fetched_records: int
    landed_records: int


def extract(
    lake: Lake, feed: Feed, funding_year: str, paging: PagingConfig = PagingConfig()
) -> ExtractResult:
    """Fetch one funding year (or the whole feed for ``ALL_YEARS``), land it as gzip JSON, and log the counts.

    Records are written as the raw fetched text, so fields outside the schema are preserved. If a
    page fails or there are no records, this raises and leaves the year's existing files unchanged.
    """
    raw_path = _raw_path(funding_year, "json")
    year_filter = None if funding_year == ALL_YEARS else funding_year
    with lake.draft(raw_path) as draft, lake.draft(raw_path) as retry_draft, workspace(
        lake.spark
    ) as scratch_dir:
        output_dir, write_counts = draft.folder(), []
        scan = scan_into(
            lake.spark,
            feed,
            year_filter,
            paging,
            lambda df: write_counts.append(_write(df, output_dir)),
        )
        page_count, fetched_count, landed_count = (
            scan.end - 1,
            scan.records,
            sum(write_counts),
        )
        if scan.overshot:
            # Landed lines have no page number, so refetch through a staging table that tracks it.
            records, draft = (
                scan_feed(lake.spark, feed, year_filter, paging, scratch_dir),
                retry_draft,
            )
            page_count, fetched_count = records.agg(F.max("page"), count("*")).first()
            write_json_text(records.select("record"), draft.folder().path)
            landed_count = lake.spark.read.text(draft.folder().path).count()
        if not fetched_count:
            raise EmptyExtractError(
                f"The feed has no records for funding year {funding_year!r}."
            )
        draft.commit()
    logging.getLogger(__name__).info(
        "Landed %d records in %s; fetched %d on %d pages.",
        landed_count,
        raw_path,
        fetched_count,
        page_count,
    )
    return ExtractResult(
        funding_year, "landed", page_count, fetched_count, landed_count
    )


def extract_years(
    lake: Lake, feed: Feed, years: Sequence[str], paging: PagingConfig = PagingConfig()
) -> DataFrame:
    """Run :func:`extract` per year and return the :class:`ExtractResult` rows. Years with no records are ``empty``."""

    def extract_year(year: str) -> ExtractResult:
        try:
            return extract(lake, feed, year, paging)
        except EmptyExtractError as error:
            logging.getLogger(__name__).warning("%s", error)
            return ExtractResult(year, "empty", 0, 0, 0)

    results = run_concurrently(
        lake.spark,
        (partial(extract_year, year) for year in sorted(set(years))),
        max_concurrent_scans(feed),
    )
    return lake.spark.createDataFrame(results, _EXTRACT_RESULT_SCHEMA)


def land(
    lake: Lake,
    rows: DataFrame,
    year: str,
    file_format: str = "json",
    compression: str = "gzip",
) -> dict[str, str]:
    """Overwrite a year's ``raw.json`` or ``raw.csv`` with ``rows``, and return its path mapped to the new version."""
    raw_path = _raw_path(year, file_format)
    with lake.draft(raw_path) as draft:
        _WRITERS[file_format](rows, draft.folder().path, compression)
        return {raw_path: draft.commit().version}


def read_extract(lake: Lake, year: str) -> tuple[DataFrame, dict[str, str]]:
    """Return a year's landed JSON records, plus the source path and version to record as lineage in ``inputs``."""
    raw_path = _raw_path(year, "json")
    if live := lake.pointer(raw_path).live:
        return read_json(
            lake.spark, [lake.folders(raw_path, live)[ROOT_PART].path], FILINGS_SCHEMA
        ), {raw_path: live.version}
    return read_bronze(lake, [year]), {}


def read_bronze(
    lake: Lake,
    years: Sequence[str],
    file_format: str = "json",
    schema: StructType = FILINGS_SCHEMA,
) -> DataFrame:
    """Read the landed records for ``years`` into one DataFrame. A malformed line fails the job that reads it."""
    paths = [lake.locate(_raw_path(year, file_format)).path for year in years]
    return _READERS[file_format](lake.spark, paths, schema)


def read_all_fields(lake: Lake, years: Sequence[str]) -> DataFrame:
    """Like :func:`read_bronze`, with a string column for every JSON field, including those outside the schema.

    A malformed line raises ``MalformedFileError``.
    """
    lines = lake.spark.read.text(
        [lake.locate(_raw_path(year, "json")).path for year in years]
    )
    records, malformed_lines = split_records(lines, "value")
    if bad_row := malformed_lines.filter(trim("value") != "").first():
        raise MalformedFileError(
            f"Unreadable JSON line in the bronze of {', '.join(years)}: {bad_row.value[:200]}"
        )
    return records


def _write(records: DataFrame, output_dir: Location) -> int:
    """Append the records to ``output_dir`` and return the count observed during the write."""
    observation = Observation()
    write_json_text(
        records.select("record").observe(observation, count("*").alias("records")),
        output_dir.path,
    )
    return observation.get["records"]


def _raw_path(year: str, file_format: str) -> str:
    if file_format not in _WRITERS:
        raise ValueError(f"Bronze is written as csv or json, not as {file_format!r}.")
    return f"{year_folder_name('bronze', year)}/raw.{file_format}"
