"""Drift detection: compare new batches with the existing feed to catch format changes and missing values early."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    greatest,
    lit,
    posexplode,
    regexp_replace,
    when,
)

from bidlake.operators.skew import null_safe_join
from bidlake.storage.scratch import materialize


def shape(text: Column) -> Column:
    """Return the format pattern: each run of ASCII digits becomes ``9`` and each run of ASCII letters becomes ``a``."""
    return regexp_replace(regexp_replace(text, "[0-9]+", "9"), "[A-Za-z]+", "a")


def compute_format_drift(
    baseline: DataFrame, batches: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Compare format patterns with the baseline for each ``batch_no`` and named string column.

    Returns the batch's ``row_count``, both null rates, the number of rows whose pattern is absent from the baseline
    (``new_shape_rows``), and the total variation ``distance`` between the two pattern distributions, from 0 to 1.
    Null is treated as its own pattern, and duplicate rows are counted. If the baseline is empty, its null rate and
    the distance are null.
    """
    baseline_counts = materialize(
        _count_format_patterns(baseline, columns).withColumnRenamed("count", "known")
    )
    batch_counts = materialize(_count_format_patterns(batches, columns, "batch_no"))
    baseline_totals = baseline_counts.groupBy("number").agg(
        *_row_and_null_aggregates("known", "known_rows", "baseline_null_share")
    )
    totals = batch_counts.groupBy("batch_no", "number").agg(
        *_row_and_null_aggregates("count", "row_count", "null_share")
    )
    totals = totals.join(baseline_totals, "number", "left")
    # Positive and negative differences balance, so only positive ones are summed and baseline-only patterns need no row.
    scaled_diff = _exact_product("count", "known_rows") - _exact_product(
        "known", "row_count"
    )
    return (
        null_safe_join(batch_counts, baseline_counts, ["number", "shape"], "left")
        .fillna(0, "known")
        .join(totals, ["batch_no", "number"])
        .groupBy(*totals.columns)
        .agg(
            F.sum(when(col("known") == 0, col("count")).otherwise(0)).alias(
                "new_shape_rows"
            ),
            F.sum(greatest(scaled_diff, lit(0))).cast("double").alias("excess"),
        )
        .select(
            "batch_no",
            get(lit(list(columns)), col("number")).alias("column_name"),
            "row_count",
            "null_share",
            "baseline_null_share",
            "new_shape_rows",
            (
                col("excess") / _exact_product("row_count", "known_rows").cast("double")
            ).alias("distance"),
        )
    )


def _count_format_patterns(
    df: DataFrame, columns: Mapping[str, Column], *group_cols: str
) -> DataFrame:
    cells = df.select(
        *group_cols, posexplode(array(*columns.values())).alias("number", "value")
    )
    return cells.groupBy(
        *group_cols, "number", shape(col("value")).alias("shape")
    ).count()


def _row_and_null_aggregates(
    count_col: str, row_count_alias: str, null_rate_alias: str
) -> tuple[Column, Column]:
    null_count = F.sum(when(col("shape").isNull(), col(count_col)).otherwise(0))
    return F.sum(count_col).alias(row_count_alias), (
        null_count / F.sum(count_col)
    ).alias(null_rate_alias)


def _exact_product(left_col: str, right_col: str) -> Column:
    """Multiply two counts as exact decimals, so that identical distributions have a distance of exactly 0."""
    return col(left_col).cast("decimal(18,0)") * col(right_col).cast("decimal(18,0)")
