"""Profiling of string columns: missing values, cardinality, inferred types and frequent values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    explode,
    get,
    ifnull,
    inline,
    length,
    lit,
    spark_partition_id,
    struct,
    when,
)

from bidlake.functions.dates import iso_date

CELL_CLASSES = ("null", "int", "bigint", "double", "timestamp", "string")

# At this sketch size, the error in any count is at most a few ten-thousandths of the total row count.
_MAX_TRACKED_VALUES = 10_000
_SKETCH_GROUPS = 64


def profile_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Compute null, empty, padded and distinct counts, maximum length and mode for each named string column."""
    indices = [str(index) for index in range(len(columns))]
    cells = df.select(
        *(column.alias(index) for column, index in zip(columns.values(), indices))
    )
    value_counts = (
        cells.unpivot([], indices, "number", "value").groupBy("number", "value").count()
    )
    # Zero-count placeholders guarantee an output row for each column, even if the input is empty.
    placeholders = df.sparkSession.range(len(columns), numPartitions=1).select(
        col("id").cast("string"), lit(None).cast("string"), lit(0)
    )
    value, count = col("value"), col("count")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("fewer"), value))
    )
    return (
        value_counts.union(placeholders)
        .groupBy("number")
        .agg(
            get(lit(list(columns)), col("number").cast("int")).alias("column_name"),
            count_where(value.isNull()).alias("null_count"),
            count_where(value == "").alias("empty_count"),
            count_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            ifnull(-most_frequent["fewer"], lit(0)).alias("top_count"),
        )
        .drop("number")
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each string column's values by detected type, and infer the narrowest type that fits them all."""
    cell_types = df.unpivot([], list(columns), "column_name", "cell").select(
        "column_name", _classify_cell(col("cell")).alias("class")
    )
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))), lit(None)
    )
    type_counts = (
        cell_types.union(placeholders)
        .groupBy("column_name")
        .agg(
            *(
                count_if(col("class") == name).alias(f"{name}_cells")
                for name in CELL_CLASSES
            )
        )
    )
    has_type = {name: col(f"{name}_cells") > 0 for name in CELL_CLASSES}
    has_numeric = has_type["int"] | has_type["bigint"] | has_type["double"]
    inferred_type = (
        when(has_type["string"] | (has_numeric == has_type["timestamp"]), "string")
        .when(has_type["timestamp"], "timestamp")
        .when(has_type["double"], "double")
        .when(has_type["bigint"], "bigint")
        .otherwise("int")
    )
    return type_counts.select(
        "column_name", inferred_type.alias("inferred_type"), *type_counts.columns[1:]
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.0015
) -> DataFrame:
    """Find values with an estimated relative frequency of at least ``min_support``, using mergeable sketches.

    Only the sketches are shuffled, and they are merged in two stages so that no single task receives them all.
    ``min_support`` should be at least 0.001.
    """
    max_tracked = lit(_MAX_TRACKED_VALUES)
    sketches = df.groupBy((spark_partition_id() % _SKETCH_GROUPS).alias("_group")).agg(
        F.count("*").alias("_rows"),
        *(
            call_function("approx_top_k_accumulate", col(name), max_tracked).alias(name)
            for name in columns
        ),
    )
    merged = (
        sketches.unpivot("_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("_rows").alias("rows"),
            call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
        )
    )
    # Upper bound on how many values can reach min_support; the sketch also counts null as a value.
    top_k = lit(int(1 / min_support) + 2)
    return (
        merged.select(
            "column_name",
            "rows",
            inline(call_function("approx_top_k_estimate", "sketch", top_k)),
        )
        .filter(col("item").isNotNull() & (col("count") >= min_support * col("rows")))
        .select(
            "column_name",
            col("item").alias("key_value"),
            col("count").alias("estimated_rows"),
        )
    )


def _classify_cell(cell: Column) -> Column:
    number = cell.try_cast("bigint")
    int_type = (
        when(number.between(-(2**31), 2**31 - 1), "int")
        .when(number.isNotNull(), "bigint")
        .otherwise("double")
    )
    has_timestamp_format = cell.rlike(
        r"\A[0-9-]{10}(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"
    )
    return (
        when(cell.isNull() | (cell == ""), "null")
        .when(cell.rlike(r"\A[+-]?[0-9]+\z"), int_type)
        .when(cell.rlike(r"\A[+-]?(?:[0-9]+\.[0-9]*|\.[0-9]+)\z"), "double")
        .when(has_timestamp_format & iso_date(cell).isNotNull(), "timestamp")
        .otherwise("string")
    )
