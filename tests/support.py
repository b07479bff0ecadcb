"""Helpers for building small test DataFrames and comparing results."""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bidlake.dataset import SCHEMAS
from bidlake.equivalents import equivalent_sql
from bidlake.schema import FILINGS_SCHEMA

START = datetime(2024, 1, 1)
# Row count at which a key is treated as hot, set low enough for small test tables to reach.
LOW_HOT_KEY_THRESHOLD = "20"


def arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        arrow_table(schema, (dict(zip(schema.names, row)) for row in rows)), schema
    )


def make_filing(
    application_number: str | None, version: str | None = "Original", **fields
) -> dict:
    return {
        "application_number": application_number,
        "form_version": version,
        "funding_year": "2024",
        **fields,
    }


def filings(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = FILINGS_SCHEMA
) -> DataFrame:
    """Build a filings DataFrame, deriving any missing `row_id` or `published_at` from the row's position."""
    rows_with_defaults = (
        {"row_id": n, "published_at": START + timedelta(minutes=n), **row}
        for n, row in enumerate(rows, 1)
    )
    return spark.createDataFrame(arrow_table(schema, rows_with_defaults), schema)


def evaluate(spark: SparkSession, column_fn, texts: Iterable[str | None]) -> dict:
    """Apply a column function to each text and return the results keyed by text."""
    result: Column = column_fn(col("text"))
    return dict(
        table(spark, "text string", [(text,) for text in texts])
        .select("text", result)
        .collect()
    )


def to_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Return rows as an unordered multiset, with floats rounded to 12 significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def run_equivalent_sql(query: Callable, data_dir: str) -> pa.Table:
    """Run a query's SQL equivalent in DuckDB and return the result."""
    return connect_duckdb(data_dir).sql(equivalent_sql(query)).to_arrow_table()


def assert_equals_sql(actual: pa.Table, query: Callable, data_dir: str) -> None:
    expected = run_equivalent_sql(query, data_dir)
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts them as Spark reads them."""
    rows_scanned = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_scanned


def checksum_files(folder: str) -> dict[str, str]:
    """Return the SHA-256 checksum of every file under a local folder, keyed by relative path."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {
        str(path.relative_to(folder)): hashlib.sha256(path.read_bytes()).hexdigest()
        for path in files
    }


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, Decimal):
        return int(value)
    return repr(value) if isinstance(value, (dict, list)) else value
