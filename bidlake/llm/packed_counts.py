"""Aggregates phrase counts across shards.

Most n-grams occur once, so a shard has more n-grams than words, and shuffling them as rows would move many times the
corpus size. They are shuffled as compressed blocks instead, one per hash bucket. Fan-out is capped at a few hundred
blocks, since smaller blocks would compress poorly. Higher bucket counts take several shuffles, each of which partially
aggregates its input and splits it into finer buckets. A phrase appears once per block, so hot phrases cause no skew.
"""

import math
from collections.abc import Callable
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64
from xxhash import xxh3_64_intdigest

from bidlake.llm.documents import release_memory
from bidlake.llm.fm_index import stable_argsort
from bidlake.operators.skew import get_shuffle_partitions

COUNTS_SCHEMA = pa.schema(
    {"lang": pa.binary(), "phrase": pa.binary(), "count": pa.int64()}
)
BLOCKS_SCHEMA = "bucket int, block binary"

_MOST_BLOCKS = 256


def plan_fan_outs(buckets: int) -> list[int]:
    """Return the fan-out of each shuffle needed to reach at least ``buckets`` buckets."""
    num_shuffles = next(n for n in count(1) if _MOST_BLOCKS**n >= buckets)
    return [math.ceil(buckets ** (1 / num_shuffles))] * num_shuffles


def pack_counts(counts: pa.Table, buckets: int) -> pa.Table:
    """Pack a :data:`COUNTS_SCHEMA` table as :data:`BLOCKS_SCHEMA` rows. Phrases sharing a prefix should be adjacent."""
    hashes = [np.zeros(0, np.uint64)]
    for batch in counts.to_batches(1 << 16):
        hashes.append(
            np.fromiter(
                map(xxh3_64_intdigest, batch["phrase"].to_numpy(False)),
                np.uint64,
                len(batch),
            )
        )
    bucket_ids = (np.concatenate(hashes) % np.uint64(buckets)).astype(np.int32)
    order = stable_argsort(bucket_ids)
    starts = np.flatnonzero(np.diff(bucket_ids.take(order), prepend=-1))
    sorted_counts = counts.take(order)
    blocks = [
        _serialize_counts(sorted_counts[start:end])
        for start, end in pairwise([*starts, len(order)])
    ]
    return pa.table(
        {"bucket": bucket_ids[order[starts]], "block": pa.array(blocks, pa.binary())}
    )


def aggregate_counts(
    blocks: DataFrame, fan_outs: list[int], min_count: int
) -> DataFrame:
    """Return each ``lang`` and ``phrase`` whose total ``count`` across all blocks is at least ``min_count``.

    ``fan_outs`` comes from :func:`plan_fan_outs`, and the blocks must have been packed with the first fan-out.
    """
    num_partitions = get_shuffle_partitions(blocks)
    for level in range(1, len(fan_outs)):
        salt = pmod(
            xxhash64("block", spark_partition_id()), lit(math.prod(fan_outs[level:]))
        )
        salted = blocks.withColumn("salt", salt).repartition(
            num_partitions, "bucket", "salt"
        )
        blocks = salted.groupBy("bucket", "salt").applyInArrow(
            _make_repacker(math.prod(fan_outs[: level + 1])), BLOCKS_SCHEMA
        )

    def sum_and_filter(bucket: pa.Table) -> pa.Table:
        return _sum_blocks(bucket).filter(pc.field("count") >= min_count)

    by_bucket = blocks.repartitionById(
        min(num_partitions, math.prod(fan_outs)), "bucket"
    ).groupBy("bucket")
    totals = by_bucket.applyInArrow(
        sum_and_filter, "lang binary, phrase binary, count long"
    )
    return totals.select(
        col("lang").cast("string"), col("phrase").cast("string"), "count"
    )


def _make_repacker(buckets: int) -> Callable[[pa.Table], pa.Table]:
    return lambda blocks: pack_counts(_sum_blocks(blocks).sort_by("phrase"), buckets)


def _serialize_counts(counts: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    encodings = {
        "use_dictionary": ["lang", "count"],
        "column_encoding": {"phrase": "DELTA_BYTE_ARRAY"},
    }
    pq.write_table(
        counts,
        sink,
        compression="zstd",
        write_statistics=False,
        store_schema=False,
        **encodings
    )
    return sink.getvalue().to_pybytes()


def _sum_blocks(blocks: pa.Table) -> pa.Table:
    release_memory()
    tables = [
        pq.ParquetFile(block.as_buffer()).read(use_threads=False)
        for block in blocks["block"]
    ]
    totals = (
        pa.concat_tables(tables)
        .group_by(["lang", "phrase"], use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.rename_columns({"count_sum": "count"}).select(COUNTS_SCHEMA.names)
