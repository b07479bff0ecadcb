"""Hot key detection, and skew-aware joins and aggregations that avoid straggler tasks."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from bidlake.storage.scratch import materialize

# A key is hot if it has at least this many rows and would fill half of an average shuffle partition.
MIN_HOT_KEY_ROWS = 20_000
# Maximum row pairs per key that a many-to-many join produces in a single tile.
PAIRS_PER_TILE = 65_536
# Session config that overrides both thresholds with a fixed row count.
HOT_KEY_ROWS_CONF = "spark.bidlake.hotKeyRows"

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 40
_SALT_COL = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Key columns and the hashes of the key values that have too many rows for one task.

    The hashes only affect how rows are distributed, never the results.
    """

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def on(self, *columns: str) -> "HotKeys":
        """Return the same hot key hashes bound to different column names."""
        return HotKeys(columns, self.hashes)

    @cached_property
    def matches(self) -> Column:
        """Whether a row has one of the hot keys."""
        return xxhash64(*self.columns).isin(*self.hashes)


def find_hot_keys(df: DataFrame, *columns: str) -> HotKeys:
    """Estimate the hot keys of ``columns`` from a sample. Triggers one lightweight Spark job."""
    fraction = min(
        1.0,
        _SAMPLES_PER_HOT_KEY / (get_configured_hot_key_rows(df) or MIN_HOT_KEY_ROWS),
    )
    sampled = df.select(*columns).sample(fraction, seed=0)
    return find_hot_keys_by_count(
        sampled.withColumn("count", lit(1 / fraction)), *columns
    )


def find_hot_keys_by_count(counts_df: DataFrame, *columns: str) -> HotKeys:
    """Like :func:`find_hot_keys`, for rows weighted by a ``count`` column."""
    configured_threshold = get_configured_hot_key_rows(counts_df)
    top_key_counts = dict(
        counts_df.select(xxhash64(*columns).alias("hash"), "count")
        .rollup("hash")
        .agg(F.sum("count").alias("rows"))
        .filter(col("rows") >= (configured_threshold or MIN_HOT_KEY_ROWS))
        .orderBy(desc("rows"))
        .limit(_MAX_HOT_KEYS + 1)
        .collect()
    )
    total_rows = top_key_counts.pop(None, 0)
    min_rows = (
        0
        if configured_threshold
        else total_rows / get_shuffle_partitions(counts_df) / 2
    )
    return HotKeys(
        columns,
        tuple(
            key_hash
            for key_hash, row_count in top_key_counts.items()
            if row_count >= min_rows
        ),
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named keys using null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_, (col(key).eqNullSafe(col(right_aliases[key])) for key in keys)
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Run :func:`null_safe_join` on the columns of ``hot_keys``, salting hot keys to spread them across tasks.

    The salt is derived from the input partition ID, which also spreads identical rows and is
    stable across task retries. ``lookup`` rows are replicated once per salt for hot keys only.
    Join keys must have the same types on both sides, or their hashes would differ.
    """
    df_types = dict(df.dtypes)
    lookup_types = dict(lookup.dtypes)
    if mismatched_keys := [
        key for key in hot_keys.columns if df_types[key] != lookup_types[key]
    ]:
        raise TypeError(
            f"The keys {mismatched_keys} have different types on the two sides of the join."
        )
    if not hot_keys:
        return null_safe_join(df, lookup, hot_keys.columns, how)
    num_salts = when(hot_keys.matches, get_shuffle_partitions(df)).otherwise(1)
    salted_df = df.withColumn(_SALT_COL, spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        _SALT_COL, explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(
        salted_df, replicated_lookup, [*hot_keys.columns, _SALT_COL], how
    ).drop(_SALT_COL)


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a many-to-many inner join, distributing the output of skewed keys across all tasks.

    Rows are counted per key. If a key would produce more than :data:`PAIRS_PER_TILE` pairs, both sides are
    bucketed by row hash, and each pair of buckets is joined as a separate tile. Both inputs are read twice.
    """
    max_pairs = get_configured_hot_key_rows(left) or PAIRS_PER_TILE
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    left_count = count_if("is_left")
    right_count = count_if(~col("is_left"))
    num_tiles = ceil(left_count.cast("double") * right_count / max_pairs)
    # Square tiles minimize row replication.
    left_buckets = greatest(
        least(
            F.round(sqrt(try_divide(num_tiles * left_count, right_count))), num_tiles
        ),
        lit(1),
    ).cast("long")
    bucket_counts = tagged_keys.groupBy(key).agg(
        left_buckets.alias("_lefts"), ceil(num_tiles / left_buckets).alias("_rights")
    )
    bucket_counts = materialize(bucket_counts.filter("_lefts * _rights > 1"))
    if bucket_counts.isEmpty():
        return left.join(right, key)

    def assign_tiles(
        df: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> DataFrame:
        bucket_ids = {
            bucket_col: pmod(xxhash64(*df.columns), col(bucket_col)),
            other_bucket_col: explode(sequence(lit(0), col(other_bucket_col) - 1)),
        }
        tiled_df = (
            df.join(bucket_counts, key, "left")
            .fillna(1, ["_lefts", "_rights"])
            .withColumns(bucket_ids)
        )
        # Tiles are small in bytes but expensive to join, so set the partition count explicitly.
        return tiled_df.repartition(
            get_shuffle_partitions(df), key, "_lefts", "_rights"
        )

    pairs = assign_tiles(left, "_lefts", "_rights").join(
        assign_tiles(right, "_rights", "_lefts"), [key, "_lefts", "_rights"]
    )
    return pairs.drop("_lefts", "_rights")


def with_key_aggregates(
    df: DataFrame,
    hot_keys: HotKeys,
    aggregates: Mapping[str, Column],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Add per-key aggregate columns to every row, then apply ``transform``.

    Regular keys use a window, which needs a single shuffle that ``transform`` can reuse. Hot key rows
    are not shuffled: their aggregates, one row for each of a bounded number of keys, are broadcast
    joined to them. ``transform`` is applied to the two subsets separately and must treat keys independently.
    """
    key_window = Window.partitionBy(*hot_keys.columns)
    window_aggregates = {
        name: aggregate.over(key_window) for name, aggregate in aggregates.items()
    }
    if not hot_keys:
        return transform(df.withColumns(window_aggregates))
    hot_df = df.filter(hot_keys.matches)
    hot_aggregates = hot_df.groupBy(*hot_keys.columns).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    regular_df = df.filter(~hot_keys.matches).withColumns(window_aggregates)
    return transform(regular_df).unionByName(
        transform(null_safe_join(hot_df, broadcast(hot_aggregates), hot_keys.columns))
    )


def get_configured_hot_key_rows(df: DataFrame) -> int:
    """Return the session's hot key row threshold, or 0 if it is not set."""
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, "0"))
