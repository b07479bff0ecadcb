"""Compute a column-level diff between two snapshots of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    expr,
    inline_outer,
    lit,
    when,
)

from bidlake.functions.names import column_named

CHANGES_SCHEMA = (
    "row_key string, change string, column_name string, before string, after string"
)


def diff_snapshots(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Diff two snapshots with the same columns and a unique ``key``, returning rows in :data:`CHANGES_SCHEMA`.

    An ``added`` or ``removed`` row appears once, with a null column name. A ``changed`` row appears once per changed
    column, with both values cast to strings. Keys are compared null-safely, and null is distinct from the empty
    string. Each side is shuffled once, and only rows that differ are exploded.
    """
    value_cols = [name for name in before_df.columns if name != key]
    values = array(*(column_named(name).cast("string") for name in value_cols)).cast(
        "array<string>"
    )

    def pack_snapshot(df: DataFrame, label: str) -> DataFrame:
        return df.select(
            column_named(key).cast("string").alias(f"{label}_key"), values.alias(label)
        )

    old_values = col("before")
    new_values = col("after")
    joined_df = pack_snapshot(before_df, "before").join(
        pack_snapshot(after_df, "after"), expr("before_key <=> after_key"), "full"
    )
    cells = arrays_zip(
        lit(value_cols).cast("array<string>").alias("column_name"),
        old_values,
        new_values,
    )
    return joined_df.filter(~old_values.eqNullSafe(new_values)).select(
        coalesce("before_key", "after_key").alias("row_key"),
        when(old_values.isNull(), "added")
        .when(new_values.isNull(), "removed")
        .otherwise("changed")
        .alias("change"),
        inline_outer(
            F.filter(cells, lambda cell: ~cell["before"].eqNullSafe(cell["after"]))
        ),
    )
