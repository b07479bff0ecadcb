"""Schema discovery for raw JSON records.

Each record is parsed once into a map. Field names are collected from all records without sampling, so even the rarest
field gets a column. Values are stored as strings, because the feed may send the same field as either a string or a
number, and because type inference would turn the ZIP code 02134 into 2134.

JSON field names are case-sensitive but Spark column names are not, so a name that differs from another only in case,
or collides with a passthrough column, gets a suffix such as ``~2``. The original field name is stored in the column
metadata, which is preserved in Parquet.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    explode,
    inline,
    inline_outer,
    lit,
    map_keys,
    when,
)

from bidlake.errors import TooManyColumnsError
from bidlake.functions.json_text import with_json_map
from bidlake.functions.names import column_named
from bidlake.operators.batches import union_by_name
from bidlake.sources.json_lines import QUARANTINE_PATH
from bidlake.storage.lake import Lake
from bidlake.storage.scratch import materialize, owning_tables

DISCOVERED_PATH = "discovered/records"
# Records with dynamic keys, such as one per ID, would produce a table too wide for query planning.
MAX_COLUMNS = 5000

_FIELD_METADATA_KEY = "member"


def discover_columns(
    lines: DataFrame, json_col: str = "line", most_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Parse each line that is exactly one JSON object into a row, with a column for every top-level field found.

    The other columns of ``lines`` come first, followed by the JSON fields in code point order. Missing and null fields
    become null. Strings are decoded, numbers and booleans keep their source text, and arrays and objects become compact
    JSON in source order. If an object has duplicate keys, the first value is used. Fields are never dropped:
    ``TooManyColumnsError`` is raised if there are more than ``most_columns``.
    """
    return split_records(lines, json_col, most_columns)[0]


def split_records(
    lines: DataFrame,
    json_col: str,
    most_columns: int = MAX_COLUMNS,
    existing_mapping: Mapping[str, str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` into parsed records, as in :func:`discover_columns`, and unchanged malformed rows.

    ``existing_mapping`` is the :func:`get_field_column_mapping` of an earlier table. Its columns are always included
    in the parsed records and keep their names.
    """
    passthrough_names = [name for name in lines.columns if name != json_col]
    existing_mapping = existing_mapping or {}
    # Rename the passthrough columns by position to avoid collisions with internal column names.
    renamed = lines.select(*map(column_named, [json_col, *passthrough_names])).toDF(
        "line", *map(str, range(len(passthrough_names)))
    )
    passthrough_cols = [
        col(str(index)).alias(name) for index, name in enumerate(passthrough_names)
    ]
    is_malformed = col("members").isNull()
    parsed = with_json_map(renamed, "members", col("line"))
    parsed = materialize(parsed.withColumn("line", when(is_malformed, col("line"))))
    mapping = _assign_column_names(
        _collect_field_names(parsed, existing_mapping, most_columns),
        passthrough_names,
        existing_mapping,
    )
    field_cols = (
        col("members")[field].alias(
            mapping[field], metadata={_FIELD_METADATA_KEY: field}
        )
        for field in sorted(mapping)
    )
    malformed = parsed.filter(is_malformed).select(
        *passthrough_cols, col("line").alias(json_col)
    )
    return parsed.filter(~is_malformed).select(
        *passthrough_cols, *field_cols
    ), malformed.select(*map(column_named, lines.columns))


def write_discovered(
    lake: Lake, landed_lines: DataFrame, most_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Overwrite the discovered table with the parsed lines, quarantine malformed ones, and return the stored table."""
    with owning_tables(lake.spark):
        records, malformed = split_records(
            landed_lines.select("line_id", "file_name", "line"), "line", most_columns
        )
        lake.store(QUARANTINE_PATH, malformed)
        lake.store(DISCOVERED_PATH, records)
    return read_discovered(lake)


def read_discovered(lake: Lake) -> DataFrame:
    """Read the discovered table using the schema stored in its Parquet files."""
    return lake.spark.read.parquet(lake.locate(DISCOVERED_PATH).path)


def get_field_column_mapping(records: DataFrame) -> dict[str, str]:
    """Map each original JSON field name to its column name in a discovered table."""
    return {
        field.metadata[_FIELD_METADATA_KEY]: field.name
        for field in records.schema
        if _FIELD_METADATA_KEY in field.metadata
    }


def unpivot_non_null_cells(records: DataFrame, key_col: str = "line_id") -> DataFrame:
    """Unpivot a discovered table to long format, with ``key_col``, ``column_name`` and ``value`` per non-null cell.

    An all-null row is listed with only its key, and an all-null column with only its name.
    """
    mapping = get_field_column_mapping(records)
    names = lit(list(mapping)).cast("array<string>")
    values = array(*map(column_named, mapping.values())).cast("array<string>")
    cells = F.filter(
        arrays_zip(names.alias("column_name"), values.alias("value")),
        lambda c: c["value"].isNotNull(),
    )
    counts = array(
        *(F.count(column_named(column)) for column in mapping.values())
    ).cast("array<bigint>")
    all_null_fields = (
        records.agg(
            arrays_zip(names.alias("column_name"), counts.alias("cells")).alias(
                "columns"
            )
        )
        .select(inline("columns"))
        .filter("cells = 0")
    )
    return union_by_name(
        [
            records.select(key_col, inline_outer(cells)),
            all_null_fields.select("column_name"),
        ]
    )


def _collect_field_names(
    parsed: DataFrame, existing_fields: Iterable[str], max_fields: int
) -> set[str]:
    key_rows = (
        parsed.select(explode(map_keys("members")))
        .distinct()
        .limit(max_fields + 1)
        .collect()
    )
    names = {*existing_fields, *(name for (name,) in key_rows)}
    if len(names) > max_fields:
        raise TooManyColumnsError(
            f"The records have more than {max_fields} different fields; the census lists them all."
        )
    return names


def _assign_column_names(
    fields: set[str],
    passthrough_names: Sequence[str],
    existing_mapping: Mapping[str, str],
) -> dict[str, str]:
    """Assign each field a case-insensitively unique column name. Suffixed names never match another field's name."""

    def fold_case(name: str) -> str:
        return name.replace("İ", "I").upper().casefold()

    used_names = set(
        map(fold_case, ["", *passthrough_names, *existing_mapping.values()])
    )
    source_names = set(map(fold_case, fields))
    mapping = dict(existing_mapping)
    # Sort in reverse so that lowercase, the feed's usual spelling, has priority for the unsuffixed name.
    for field in sorted(fields - mapping.keys(), reverse=True):
        suffixed_names = (
            name
            for suffix in count(2)
            if fold_case(name := f"{field}~{suffix}") not in source_names
        )
        mapping[field] = next(
            name
            for name in chain([field], suffixed_names)
            if fold_case(name) not in used_names
        )
        used_names.add(fold_case(mapping[field]))
    return mapping
