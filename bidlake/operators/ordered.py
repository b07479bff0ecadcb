"""Skew-tolerant window functions for groups that may be too large for one task.

A standard window sorts an entire group in one task. Here, hot-key rows are range-partitioned into
slices and the window is evaluated per slice. A small broadcast table supplies the carry-over from
other slices, such as the running sum or the preceding row. All other keys use a standard window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    ifnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from bidlake.operators.skew import HotKeys, null_safe_join, get_shuffle_partitions
from bidlake.storage.scratch import materialize

_SLICE_COL = "_slice"
_POSITION_COL = "_place"
_BOUNDARY_COL = "_cut"


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed so that it can be computed per slice and then merged."""

    within: Callable[[WindowSpec], Column]
    """Evaluates the function over the ordered rows of a whole group or a single slice."""
    summary: Column
    """The per-slice aggregate that other slices depend on."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over from the ordered slice summaries of its group."""
    combine: Callable[[Column, Column], Column]
    """Merges the slice-local value and the carry-over into the final value."""


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(
            _cumulative_frame(window, Window.currentRow)
        ),
        summary=F.sum(value),
        across=lambda sums, slice_window: F.sum(sums).over(
            _cumulative_frame(slice_window, -1)
        ),
        combine=lambda local_sum, prefix_sum: local_sum + ifnull(prefix_sum, lit(0)),
    )


def long_row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within a group, as a 64-bit integer."""
    return running_sum(lit(1))


def group_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum of a value over the entire group."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(
            _cumulative_frame(window, Window.unboundedFollowing)
        ),
        summary=F.sum(value),
        across=lambda sums, slice_window: F.sum(sums).over(
            _cumulative_frame(slice_window, Window.unboundedFollowing)
        ),
        combine=lambda _, group_total: group_total,
    )


def first_value(column: str) -> WindowMeasure:
    """Return a measure for the value of ``column`` in the group's first row."""
    return WindowMeasure(
        within=lambda window: F.first(column).over(
            _cumulative_frame(window, Window.currentRow)
        ),
        summary=min_by(column, _POSITION_COL),
        across=lambda values, slice_window: F.first(values).over(
            _cumulative_frame(slice_window, Window.currentRow)
        ),
        combine=lambda _, first: first,
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a lag measure: a struct of ``columns`` from the previous row, or null for a group's first row."""
    return _offset_measure(struct(*columns), lag, max_by)


def next_row(*columns: str) -> WindowMeasure:
    """Return a lead measure: a struct of ``columns`` from the next row, or null for a group's last row."""
    return _offset_measure(struct(*columns), lead, min_by)


def with_window_measures(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
    distinct: bool = False,
) -> DataFrame:
    """Add one column per measure, partitioned by ``hot_keys.columns`` and ordered by ``order_by``.

    If ``distinct`` is set, rows are deduplicated first. The ordering should have no other ties within a
    group, because tied rows cannot be split across slices.
    """
    non_hot_df = df.filter(~hot_keys.matches) if hot_keys else df
    if distinct:
        # Partitioning by the group key co-locates duplicates, so deduplication and the window share one shuffle.
        non_hot_df = non_hot_df.repartition(*hot_keys.columns).distinct()
    window = Window.partitionBy(*hot_keys.columns).orderBy(*order_by)
    windowed_df = non_hot_df.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )
    if not hot_keys:
        return windowed_df
    hot_df = df.filter(hot_keys.matches)
    return windowed_df.unionByName(
        with_sliced_window_measures(
            hot_df.distinct() if distinct else hot_df,
            hot_keys.columns,
            order_by,
            measures,
        )
    )


def with_sliced_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Like :func:`with_window_measures`, but treat every key as hot. If ``keys`` is empty, all rows form one group."""
    # Range boundaries are sampled, so materialize once to give both downstream reads the same slices.
    num_partitions = get_shuffle_partitions(df)
    sliced_df = materialize(
        df.repartitionByRange(num_partitions, *keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                _SLICE_COL: spark_partition_id(),
                _POSITION_COL: monotonically_increasing_id(),
            }
        )
    )
    carry_cols = {name: f"_told_{name}" for name in measures}
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COL)
    carry_df = (
        sliced_df.groupBy(*keys, _SLICE_COL)
        .agg(
            *(
                measure.summary.alias(carry_cols[name])
                for name, measure in measures.items()
            )
        )
        .withColumns(
            {
                carry_cols[name]: m.across(col(carry_cols[name]), slice_window)
                for name, m in measures.items()
            }
        )
        .withColumn(
            _BOUNDARY_COL,
            count("*").over(_cumulative_frame(slice_window, Window.unboundedFollowing))
            > 1,
        )
        .filter(_BOUNDARY_COL)
    )
    window = Window.partitionBy(*keys, _SLICE_COL).orderBy(_POSITION_COL)
    partial_df = sliced_df.repartitionById(num_partitions, _SLICE_COL).withColumns(
        {name: m.within(window) for name, m in measures.items()}
    )
    merged_cols = {
        name: when(
            col(_BOUNDARY_COL), measure.combine(col(name), col(carry_cols[name]))
        ).otherwise(col(name))
        for name, measure in measures.items()
    }
    # Only a slice's first and last groups can cross a boundary, so at most two rows per slice are broadcast.
    return (
        null_safe_join(partial_df, broadcast(carry_df), [*keys, _SLICE_COL], "left")
        .withColumns(merged_cols)
        .drop(_SLICE_COL, _POSITION_COL, _BOUNDARY_COL, *carry_cols.values())
    )


def _offset_measure(
    row: Column, offset_fn: Callable, boundary_agg: Callable
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda window: offset_fn(row).over(window),
        summary=boundary_agg(row, _POSITION_COL),
        across=lambda boundary_rows, slice_window: offset_fn(boundary_rows).over(
            slice_window
        ),
        combine=coalesce,
    )


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
