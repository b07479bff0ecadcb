"""Incremental ingestion of raw JSON records with schema evolution: each new field in the feed adds a column.

Only new lines are parsed and written. Earlier batches are not rewritten and read as null in columns added later, so
the cost of a new field is independent of table size. Columns are never renamed, even if a later field would have had
priority for the name. A single pointer update publishes a batch's records, its malformed lines and the schema
together.
"""

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    ifnull,
    inline,
    lag,
    lit,
    when,
    year,
)

from bidlake.concurrency import run_concurrently
from bidlake.errors import TableNotFoundError
from bidlake.functions.names import column_named
from bidlake.sources.discovery import (
    MAX_COLUMNS,
    get_field_column_mapping,
    split_records,
)
from bidlake.storage.lake import Lake
from bidlake.storage.scratch import owning_tables, workspace

BATCHES_PATH = "discovered/batches"
UNDATED_BATCH = "undated"

_RECORDS, _UNREADABLE = "records-", "unreadable-"


def add_batch(
    lake: Lake, landed_lines: DataFrame, batch: str, most_columns: int = MAX_COLUMNS
) -> dict[str, str]:
    """Add landed lines under the name ``batch``, and return the field-to-column mapping for any new fields.

    Values are parsed as in :func:`discovery.discover_columns`. An existing batch with the same name is replaced, so
    reruns are idempotent; the columns it introduced are retained. If the table would have more than ``most_columns``
    fields, ``TooManyColumnsError`` is raised and the table is left unchanged.
    """
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", batch):
        raise ValueError(f"{batch!r} cannot name a batch's folder.")
    existing_mapping = (
        get_field_column_mapping(read_batches(lake))
        if lake.pointer(BATCHES_PATH).live
        else {}
    )
    lines = landed_lines.select(
        lit(batch).alias("batch"), col("line_id").cast("long"), "file_name", "line"
    )
    with owning_tables(lake.spark), lake.draft(BATCHES_PATH) as draft:
        records, malformed = split_records(
            lines, "line", most_columns, existing_mapping
        )
        writes = [
            lambda: records.write.parquet(draft.folder(_RECORDS + batch).path),
            lambda: malformed.write.parquet(draft.folder(_UNREADABLE + batch).path),
        ]
        run_concurrently(lake.spark, writes)
        draft.commit(batch)
    return {
        field: column
        for field, column in get_field_column_mapping(records).items()
        if field not in existing_mapping
    }


def add_by_landing_year(lake: Lake, landed_lines: DataFrame) -> None:
    """Backfill the table from historical lines, with one batch per ``landed_at`` year and one for null timestamps.

    The input is scanned once, regardless of the number of years. Empty input produces a single empty batch.
    """
    batched = landed_lines.withColumn(
        "batch", ifnull(year("landed_at").cast("string"), lit(UNDATED_BATCH))
    )
    with workspace(lake.spark) as staging_dir:
        batched.write.partitionBy("batch").parquet(staging_dir.path)
        staged = lake.spark.read.schema(batched.schema).parquet(staging_dir.path)
        for batch in [name.removeprefix("batch=") for name in staging_dir.names()] or [
            UNDATED_BATCH
        ]:
            add_batch(lake, staged.filter(col("batch") == batch), batch)


def read_batches(lake: Lake) -> DataFrame:
    """Read all records with their ``batch``, using the latest schema. Raises ``TableNotFoundError`` if no batch exists."""
    return _read(lake, _RECORDS)


def read_malformed_lines(lake: Lake) -> DataFrame:
    """Read the raw lines that are not valid JSON objects from all batches, with their ``batch``."""
    return _read(lake, _UNREADABLE)


def schema_history(records: DataFrame) -> DataFrame:
    """Count ``records`` and non-null values (``filled``) per ``batch`` and ``field_name`` of :func:`read_batches`.

    With batches ordered by name, ``change`` is ``appeared`` if a field has values in this batch but had none in the
    previous one, ``vanished`` in the opposite case, and null otherwise. Batches without records are omitted.
    """
    mapping = get_field_column_mapping(records)
    names = lit(list(mapping)).cast("array<string>")
    counts = array(*(count(column_named(column)) for column in mapping.values())).cast(
        "array<bigint>"
    )
    field_counts = arrays_zip(names.alias("field_name"), counts.alias("filled"))
    batch_stats = records.groupBy("batch").agg(
        count("*").alias("records"), field_counts.alias("fields")
    )
    is_present = col("filled") > 0
    was_present = (
        lag("filled", 1, 0).over(Window.partitionBy("field_name").orderBy("batch")) > 0
    )
    change = when(is_present & ~was_present, "appeared").when(
        was_present & ~is_present, "vanished"
    )
    field_stats = batch_stats.select("batch", "records", inline("fields"))
    return field_stats.select(
        "batch", "field_name", "records", "filled", change.alias("change")
    )


def _read(lake: Lake, prefix: str) -> DataFrame:
    current_version = lake.pointer(BATCHES_PATH).live
    if not current_version:
        raise TableNotFoundError(
            f"No batch has been added to {(lake.root / BATCHES_PATH).path}."
        )
    paths = {
        part: folder.path
        for part, folder in lake.folders(BATCHES_PATH, current_version).items()
        if part.startswith(prefix)
    }
    # The most recently added batch has every column, so there is no need to merge schemas from the other footers.
    return lake.spark.read.schema(
        lake.spark.read.parquet(paths[prefix + current_version.name]).schema
    ).parquet(*paths.values())
