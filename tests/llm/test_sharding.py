import zlib
from collections import defaultdict

import numpy as np
from xxhash import xxh64_intdigest

from bidlake.llm.documents import load
from bidlake.llm.queries import document_shards
from bidlake.llm.sharding import jump_hash, with_slots, write_shards
from tests.llm.support import (
    make_corpus,
    has_clashing_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, setting, table


def scalar_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def reference_shard(key, num_shards):
    return scalar_jump_hash(xxh64_intdigest(str(key).encode(), seed=42), num_shards)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_is_uniform_and_moves_keys_only_to_new_shard():
    keys = np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64)
    for num_shards in (1, 2, 16, 1000):
        before = jump_hash(keys, num_shards)
        after = jump_hash(keys, num_shards + 1)
        assert before[:200].tolist() == [
            scalar_jump_hash(int(key), num_shards) for key in keys[:200]
        ]
        assert set(after[before != after]) == {num_shards}
        assert abs((before != after).mean() - 1 / (num_shards + 1)) < 0.01
    assert np.ptp(np.bincount(jump_hash(keys, 16))) < 350


def test_writes_every_row_once_with_contiguous_slots(spark, folder):
    edge_case_rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (1, "other"),
        (2, random_text(0, 50_000)),
        *[(7, "copy")] * 200,
    ]
    docs_df = with_conflicting_columns(
        make_corpus(
            spark, [*edge_case_rows, *((n, random_text(n, 3)) for n in range(10, 300))]
        )
    )
    written_df = write_shards(docs_df.withColumn("slot", docs_df.text), 4, folder.path)
    assert folder.names() == [f"shard={n}" for n in range(4)]
    assert to_multiset(written_df.drop("shard", "slot")) == to_multiset(
        docs_df
    ) and has_clashing_columns(written_df)
    assert (
        written_df.select("doc_id", "shard").distinct().count()
        == docs_df.select("doc_id").distinct().count()
    )
    assert_contiguous_slots(written_df.collect())
    assert to_multiset(with_slots(spark.read.parquet(folder.path))) == to_multiset(
        written_df
    )


def test_slots_do_not_depend_on_partitioning(spark):
    docs_df = make_corpus(spark, [(n, random_text(n, 3)) for n in range(300)])
    with setting(spark, "spark.sql.adaptive.enabled", "false"), setting(
        spark, "spark.sql.shuffle.partitions", "11"
    ):
        multi_partition_rows = to_multiset(write_shards(docs_df, 3))
    assert multi_partition_rows == to_multiset(write_shards(docs_df.coalesce(1), 3))


def test_scatter_copies_shards_by_doc_id_and_copy_index(spark):
    docs_df = table(
        spark,
        "doc_id long, text string",
        [(n, "a") for n in range(40) for _ in range(n % 10)],
    ).coalesce(1)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        written_df = write_shards(docs_df, 50, scatter_copies=True)
    expected = [
        (n, reference_shard(f"{n}#{copy_index}" if copy_index else n, 50))
        for n in range(40)
        for copy_index in range(n % 10)
    ]
    assert to_multiset(written_df.select("doc_id", "shard")) == to_multiset(expected)


def test_no_documents(spark):
    assert write_shards(make_corpus(spark, []), 4).collect() == []


def test_document_shards_reports_sizes_checksums_and_assignments(spark, data_dir):
    texts = {
        row.doc_id: row.text.encode()
        for row in load(spark, data_dir, "documents").collect()
    }
    rows = document_shards(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert all(
        (row.shard, row.grown_shard)
        == tuple(reference_shard(row.doc_id, n) for n in (16, 17))
        for row in rows
    )
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    assert_contiguous_slots(rows)
