"""CSV and JSON readers and writers that round-trip values losslessly.

Spark's CSV defaults trim whitespace, conflate nulls with empty strings and split rows at line breaks. This
module uses RFC 4180 with LF line endings, writing null as an empty field and an empty string as ``""``.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    from_json,
    json_object_keys,
    raise_error,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from bidlake.functions.json_text import TIMESTAMP_FORMAT
from bidlake.functions.names import column_named

# Neither gzip nor multi-line CSV is splittable, so file size determines task size.
ROWS_PER_FILE = 500_000

JSON_OPTIONS = {
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "maxRecordsPerFile": ROWS_PER_FILE,
}

# Column where Spark's readers store the raw text of records that fail to parse.
_CORRUPT_RECORD_COLUMN = "_damaged_record"

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from fields containing a quote.
    "charToEscapeQuoteEscaping": '"',
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}


def write_csv(
    rows: DataFrame,
    path: str,
    compression: str = "none",
    partition_by: Sequence[str] = (),
) -> None:
    """Write CSV part files with headers to a new folder. Nested columns are serialized as JSON."""
    json_columns = {
        field.name: to_json(field.name) for field in rows.schema if _is_nested(field)
    }
    rows.withColumns(json_columns).write.partitionBy(*partition_by).options(
        **_CSV_DIALECT,
        lineSep="\n",
        compression=compression,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None
) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on rows or headers that do not match the schema.

    Without a schema the types are inferred, which scans all files and reads ``02134`` as a number.
    """
    reader = _csv_reader(spark).options(lineSep="\n", multiLine=True, mode="FAILFAST")
    if schema is None:
        return reader.csv(list(paths), inferSchema=True)
    flat_fields = [
        StructField(f.name, StringType()) if _is_nested(f) else f for f in schema
    ]
    df = reader.csv(list(paths), schema=StructType(flat_fields), enforceSchema=False)
    return df.withColumns(
        {f.name: from_json(f.name, f.dataType) for f in schema if _is_nested(f)}
    )


def write_json(
    rows: DataFrame,
    path: str,
    compression: str = "gzip",
    partition_by: Sequence[str] = (),
) -> None:
    """Write the rows as JSON lines to a new folder."""
    writer = rows.write.partitionBy(*partition_by)
    writer.options(**JSON_OPTIONS, compression=compression).json(path)


def write_json_text(lines: DataFrame, path: str, compression: str = "gzip") -> None:
    """Append a single column of JSON strings to a folder verbatim, one per line. Spark names the part files ``.txt``."""
    lines.write.mode("append").options(
        compression=compression, maxRecordsPerFile=ROWS_PER_FILE
    ).text(path)


def read_json(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read JSON lines with an explicit schema. A line that is not a JSON object fails the job that reads it.

    Fields not in the schema are ignored, and fields with a mismatched type are null.
    """
    reader = spark.read.schema(
        StructType([*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())])
    )
    df = reader.json(list(paths), columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN)
    is_corrupt = (
        col(_CORRUPT_RECORD_COLUMN).isNotNull()
        & json_object_keys(_CORRUPT_RECORD_COLUMN).isNull()
    )
    return _fail_on_corrupt_rows(df, is_corrupt, "Unreadable JSON line")


def _fail_on_corrupt_rows(df: DataFrame, is_corrupt: Column, message: str) -> DataFrame:
    # Embed the check in every column. If it were a filter, other filters could drop a corrupt row first.
    snippet = substring(_CORRUPT_RECORD_COLUMN, 1, 200)
    error = raise_error(
        format_string(f"{message} in %s: %s", col("_metadata.file_path"), snippet)
    )
    data_columns = [name for name in df.columns if name != _CORRUPT_RECORD_COLUMN]
    validated = df.withColumn("_sound", when(is_corrupt, error).otherwise(True))
    return validated.select(
        *(when(col("_sound"), column_named(name)).alias(name) for name in data_columns)
    )


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    # Spark reads every field equal to nullValue as null, even a quoted one. A random sentinel
    # ensures that only unquoted empty fields are null.
    return spark.read.options(**_CSV_DIALECT, nullValue=uuid.uuid4().hex)


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, MapType, StructType))
