"""Compute exact percentiles without collecting a group's values in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from bidlake.operators.ordered import group_sum, with_window_measures, running_sum
from bidlake.operators.skew import HotKeys, find_hot_keys
from bidlake.storage.scratch import materialize


def build_histogram(
    df: DataFrame, keys: Sequence[str], value: Column
) -> tuple[DataFrame, HotKeys]:
    """Return the ``count`` of each non-null ``value`` per key, and the hot keys by number of distinct values."""
    values_df = df.select(*keys, value.alias("value"))
    histogram_df = materialize(
        values_df.groupBy(*keys, "value").count().filter(col("value").isNotNull())
    )
    return histogram_df, find_hot_keys(histogram_df, *keys)


def compute_percentiles(
    histogram_df: DataFrame,
    hot_keys: HotKeys,
    quantiles: Mapping[str, float],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute each group's ``size`` and one named column per quantile from a histogram.

    Quantile q is linearly interpolated at zero-based index q * (size - 1) of the values in ascending
    order. Columns in ``carry`` must be constant within a group and are passed through to the output.
    """
    count = col("count")
    cumulative_df = with_window_measures(
        histogram_df,
        hot_keys,
        ["value"],
        {"reach": running_sum(count), "size": group_sum(count)},
    )

    def get_value_at(index: Column) -> Column:
        return F.min(when(col("reach") > index, col("value").cast("double")))

    def interpolate_percentile(quantile: float) -> Column:
        index = quantile * (col("size") - 1)
        lower = get_value_at(floor(index))
        upper = get_value_at(ceil(index))
        return lower + (upper - lower) * F.max(index - floor(index))

    return cumulative_df.groupBy(*hot_keys.columns, *carry).agg(
        F.max("size").alias("size"),
        *(
            interpolate_percentile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )
