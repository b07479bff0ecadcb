"""Assigns documents to shards using jump consistent hashing (Lamping and Veach, 2014).

A document's shard depends only on its id and the number of shards, so no lookup table is needed. Going from n to
n + 1 shards moves 1 / (n + 1) of the documents, all of them into the new shard.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    count,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)

from bidlake.llm.documents import unique_column_name
from bidlake.operators.skew import get_shuffle_partitions
from bidlake.storage.scratch import new_folder

# Stored sort key that increases within a shard. Its high bits identify the task that wrote the row.
SHARD_ORDER_COL = "shard_order"
_ROW_BITS = 33
# The multiplier of the published algorithm's random number generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the zero-based shard id of each unsigned 64-bit key."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys
    while len(active_indices):
        states = states * _MULTIPLIER + np.uint64(1)
        next_shards = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((states >> np.uint64(33)) + 1.0)
        )
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def compute_shard_id(key: Column, num_shards: int) -> Column:
    """Return the shard id for a key. Keys are hashed as strings, so 7 and "7" share a shard; null is a valid key."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return jump_hash_udf(xxhash64(key.cast("string")))


def write_shards(
    docs: DataFrame,
    num_shards: int,
    path: str | None = None,
    scatter_copies: bool = False,
) -> DataFrame:
    """Write the documents as Parquet to ``path/shard=N`` and return the written rows.

    ``path`` must not exist and defaults to a new scratch directory. Each row is returned once, with its ``shard``
    and its ``slot``, a consecutive zero-based index within the shard. Slots are ordered by a hash of the id, which
    interleaves the sources. Multiple tasks write each shard, so a shard does not have to fit on one executor.

    Rows with the same id (including null) share a shard and get adjacent slots, ordered by a hash of the text. With
    ``scatter_copies``, consecutive rows with the same id, such as the copies in a mix, are numbered, and each repeat
    is placed by its id and occurrence number instead. This keeps them out of the same training batch.

    Null, empty and long texts get no special handling. Empty input produces an empty directory and no rows.
    Existing ``shard``, ``slot`` and ``shard_order`` columns are discarded; all other columns are preserved.
    """
    spark = docs.sparkSession
    path = path or new_folder(spark, "shards").path
    key_col = unique_column_name(docs, "key")
    doc_id = col("doc_id").cast("string")
    keyed = docs.drop("shard", "slot", SHARD_ORDER_COL).withColumn(
        key_col, _with_occurrence_suffix(doc_id) if scatter_copies else doc_id
    )
    # Use the input partition id as the last sort key so that duplicate rows can be split across tasks.
    sharded = keyed.withColumns(
        {
            "shard": compute_shard_id(col(key_col), num_shards),
            SHARD_ORDER_COL: spark_partition_id(),
        }
    )
    sort_keys = ["shard", xxhash64(key_col), xxhash64("text"), SHARD_ORDER_COL]
    ordered = (
        sharded.repartitionByRange(get_shuffle_partitions(docs), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(SHARD_ORDER_COL, monotonically_increasing_id())
        .drop(key_col)
    )
    ordered.write.partitionBy("shard").parquet(path)
    return with_slots(spark.read.schema(ordered.schema).parquet(path))


def with_slots(sharded: DataFrame) -> DataFrame:
    """Add ``slot`` to rows read from a shard directory. Computing it scans only the stored sort key."""
    range_col = unique_column_name(sharded, "piece")
    offset_col = unique_column_name(sharded, "shift")
    with_ranges = sharded.withColumn(
        range_col, struct("shard", shiftright(SHARD_ORDER_COL, _ROW_BITS).alias("task"))
    )
    running_window = (
        Window.partitionBy(f"{range_col}.shard")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    range_offsets = (
        with_ranges.groupBy(range_col)
        .agg(count("*").alias("rows"), F.min(SHARD_ORDER_COL).alias("first"))
        .select(
            range_col,
            (F.sum("rows").over(running_window) - col("rows") - col("first")).alias(
                offset_col
            ),
        )
    )
    # Safe to broadcast: tasks wrote contiguous ranges, so there are fewer offsets than shards plus tasks.
    with_offsets = with_ranges.join(broadcast(range_offsets), range_col)
    return with_offsets.withColumn("slot", col(SHARD_ORDER_COL) + col(offset_col)).drop(
        range_col, offset_col, SHARD_ORDER_COL
    )


def _with_occurrence_suffix(key: Column) -> Column:
    """Append ``#n`` to the key if the n immediately preceding rows in its partition have the same key."""

    @arrow_udf("long")
    def occurrence_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_hash, run_length = None, 0
        for batch in filter(len, batches):
            hashes = batch.to_numpy()
            indices = np.arange(len(batch))
            is_run_start = np.append(hashes[0] != last_hash, hashes[1:] != hashes[:-1])
            occurrences = indices - np.maximum.accumulate(
                np.where(is_run_start, indices, -run_length)
            )
            last_hash = hashes[-1]
            run_length = occurrences[-1] + 1
            yield pa.array(occurrences, mask=occurrences == 0)

    return concat_ws("#", key, occurrence_udf.asNondeterministic()(xxhash64(key)))
