"""Parse raw JSON records with schema drift into a fixed set of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    explode,
    get_json_object,
    lit,
    map_keys,
    struct,
    when,
)
from pyspark.sql.types import MapType, StringType, StructField, StructType

from bidlake.functions.json_text import (
    json_type,
    mark_string_values,
    with_parsed_json,
    quote_negative_zeros,
)
from bidlake.schema import BUSINESS_FIELDS, DOCUMENTS_COL, FILINGS_SCHEMA
from bidlake.storage.lake import Lake
from bidlake.storage.scratch import materialize

QUARANTINE_PATH = "quarantine/unreadable_lines"


def from_records(
    spark: SparkSession,
    records: list[Mapping],
    schema: StructType | None = FILINGS_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from a small list of records. Missing fields are null.

    Fields outside the schema are ignored. If ``schema`` is None, the columns are the union of all record fields.
    """
    if not isinstance(records, list):
        raise ValueError("Records must be given as a list of dictionaries.")
    return spark.createDataFrame(records, schema)


def parse_records(
    lines_df: DataFrame, json_col: str, fields: Sequence[str] = BUSINESS_FIELDS
) -> DataFrame:
    """Parse the JSON strings in ``json_col``, adding a ``readable`` flag and one column per field.

    A line is readable if it is exactly one JSON object; otherwise all its fields are null. Numbers
    and booleans are kept as strings, and ``rfp_documents`` is null unless it has a URL.
    """
    schema = StructType([StructField(f, StringType()) for f in fields])
    record = col("_record")
    return with_parsed_json(
        lines_df, "_record", quote_negative_zeros(col(json_col)), schema
    ).select(
        *lines_df.columns,
        record.isNotNull().alias("readable"),
        *(
            (
                _parse_documents(record[f], col(json_col))
                if f == DOCUMENTS_COL
                else record[f]
            ).alias(f)
            for f in fields
        ),
    )


def load_landed_lines(lake: Lake, landed_df: DataFrame) -> DataFrame:
    """Parse landed lines once and quarantine unreadable ones with their raw text."""
    parsed_df = parse_records(landed_df.select("line_id", "file_name", "line"), "line")
    is_unreadable = ~col("readable")
    parsed_df = materialize(
        parsed_df.withColumn("line", when(is_unreadable, col("line")))
    )
    lake.store(
        QUARANTINE_PATH,
        parsed_df.filter(is_unreadable).select("line_id", "file_name", "line"),
    )
    return parsed_df.drop("file_name", "line")


def profile_fields(landed_df: DataFrame) -> DataFrame:
    """Profile readable lines by top-level field and JSON type: count, share, and first and last landing time."""
    marked_json = mark_string_values(col("line"))
    parsed_df = with_parsed_json(
        landed_df, "members", marked_json, MapType(StringType(), StringType())
    )
    # Append a null field name to every line so the same aggregation also yields the total line count.
    field_names = array_append(array_distinct(map_keys("members")), lit(None))
    counts_df = materialize(
        parsed_df.withColumn("field_name", explode(field_names))
        .groupBy(
            "field_name",
            json_type(col("members")[col("field_name")]).alias("json_type"),
        )
        .agg(
            count("*").alias("line_count"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    total_lines = (
        counts_df.filter(col("field_name").isNull()).select("line_count").scalar()
    )
    return counts_df.filter(col("field_name").isNotNull()).select(
        "field_name",
        "json_type",
        "line_count",
        (col("line_count") / total_lines).alias("share"),
        "first_landed_at",
        "last_landed_at",
    )


def _parse_documents(value: Column, line: Column) -> Column:
    # Only the raw line distinguishes a nested object from a string that contains JSON.
    url = when(value.startswith("{"), get_json_object(line, f"$.{DOCUMENTS_COL}.url"))
    return when(url.isNotNull(), struct(url.alias("url")))
