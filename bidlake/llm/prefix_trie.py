"""Builds a prefix trie over conversation turns to measure the savings from prefix sharing.

Each node is identified by a 128-bit hash of its turns. A running XOR computes it for all prefixes of a conversation
in one pass, and only text digests are shuffled. Every stage handles skew: rows stay distributed across tasks even if
one conversation, one first turn or the duplicates of one conversation make up much of the table.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_xor,
    col,
    concat,
    count,
    count_if,
    ifnull,
    lit,
    lpad,
    octet_length,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from bidlake.llm.centroids import LOCAL_WEIGHT_THRESHOLD, subtree_sums
from bidlake.operators.batches import union_by_name
from bidlake.operators.ordered import (
    WindowMeasure,
    group_sum,
    with_window_measures,
    long_row_number,
)
from bidlake.operators.skew import find_hot_keys, salted_lookup_join
from bidlake.storage.scratch import materialize

ROOT = bytes(16)

_HASH_HALVES = ("high", "low")
_DIGEST_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class Trie:
    """A prefix trie stored as two tables. The root is the node at depth 0."""

    steps: DataFrame
    """One row per ``conv_id`` and ``node`` on its path, with ``parent``, ``depth`` and ``turns_left``."""
    nodes: DataFrame
    """One row per ``node``, with its ``parent``, ``depth``, last ``turn`` digest and that turn's text size in ``bytes``.
    ``n_convs`` counts its conversations, ``conv_id`` is their minimum id, and ``n_ends`` counts those that end there."""


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build a trie with one node per distinct prefix from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    ``conversations`` may list additional ids, which have no turns and end at the root. Turns are ordered by ``turn``,
    nulls first, with ties broken by digest. A null role or text is treated as empty, a duplicate row counts as another
    turn, and rows with a null ``conv_id`` are dropped. Texts and conversations are never truncated. Other columns are
    ignored, regardless of name. With no conversations the trie is empty and has no root.
    """
    byte_length = ifnull(octet_length("text"), lit(0)).cast("long").alias("bytes")
    digests = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", col("turn").alias("order"), _turn_hash(), byte_length
    )
    hot_keys = find_hot_keys(digests, "conv_id")
    # Use the input partition id as the last sort key so that duplicate rows can be split across slices.
    numbered = with_window_measures(
        digests.withColumn("origin", spark_partition_id()),
        hot_keys,
        [asc_nulls_first("order"), "turn", "origin"],
        {"depth": long_row_number(), "turns": group_sum(lit(1))},
    )
    hash_terms = {half: xxhash64(lit(half), "depth", "turn") for half in _HASH_HALVES}
    hashed = with_window_measures(
        numbered,
        hot_keys,
        ["depth"],
        {half: _running_xor(term) for half, term in hash_terms.items()},
    )
    turn_steps = materialize(
        hashed.select(
            "conv_id",
            _to_node_id([col(half) for half in hash_terms]).alias("node"),
            _to_node_id(
                [col(half).bitwiseXOR(term) for half, term in hash_terms.items()]
            ).alias("parent"),
            "depth",
            (col("turns") - col("depth")).alias("turns_left"),
            "turn",
            "bytes",
        )
    )
    steps = union_by_name(
        [
            turn_steps,
            _root_steps(
                turn_steps, turns.limit(0) if conversations is None else conversations
            ),
        ]
    )
    nodes = steps.groupBy("node", "parent", "depth", "turn", "bytes").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        count_if(col("turns_left") == 0).alias("n_ends"),
        F.sum(col("turns_left") + 1).alias("weight"),
    )
    return Trie(steps.drop("turn", "bytes"), materialize(nodes))


def aggregate_subtrees(
    trie: Trie, light_weight: int = LOCAL_WEIGHT_THRESHOLD
) -> DataFrame:
    """Return the nodes with ``parent_conv_id``, ``n_children`` and two subtree sums that include the node itself.

    ``n_leaves`` counts the leaf nodes. ``saved_bytes`` is the amount of text that need not be stored or read again
    when each node's last turn is shared by all of its conversations.
    """
    node_metrics = {
        "n_leaves": (col("n_ends") == col("n_convs")).cast("long"),
        "saved_bytes": (col("n_convs") - 1) * col("bytes"),
    }
    nodes, steps = (
        df.withColumnRenamed("conv_id", "path")
        for df in (trie.nodes.withColumns(node_metrics), trie.steps)
    )
    sums = subtree_sums(nodes, steps, ROOT, list(node_metrics), light_weight)
    parents = trie.nodes.select(
        col("node").alias("parent"), col("conv_id").alias("parent_conv_id")
    )
    child_counts = trie.nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    with_parents = salted_lookup_join(
        trie.nodes.drop("weight"), parents, find_hot_keys(trie.nodes, "parent"), "left"
    )
    return (
        with_parents.join(child_counts, "node", "left")
        .fillna(0, "n_children")
        .join(sums, "node", "left")
    )


def with_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn (null for the root), giving a prefix-deduplicated table."""
    turn_contents = turns.select(
        "conv_id", _turn_hash(), *_turn_content_columns()
    ).dropDuplicates(["conv_id", "turn"])
    return salted_lookup_join(
        nodes, turn_contents, find_hot_keys(nodes, "conv_id", "turn"), "left"
    )


def terminal_node_digests(trie: Trie) -> DataFrame:
    """Return each ``node`` where conversations end, with the SHA-256 of their ascending, comma-separated ids.

    Sorting and formatting the ids is distributed across tasks. Hashing a node's id list cannot be parallelized, so a
    single task does it incrementally, one chunk at a time.
    """
    terminal_steps = trie.steps.filter("turns_left = 0").select("node", "conv_id")
    ordered = terminal_steps.repartitionByRange("node", "conv_id").sortWithinPartitions(
        "node", "conv_id"
    )
    chunks = ordered.mapInArrow(
        _concat_ids_by_node, terminal_steps.withColumn("ids", lit("")).schema
    )
    by_node = chunks.repartition("node").sortWithinPartitions("node", "conv_id")
    return by_node.mapInArrow(_compute_digests, "node binary, ends_sha256 string")


def _turn_content_columns() -> list[Column]:
    return [ifnull(name, lit("")).alias(name) for name in ("role", "text")]


def _turn_hash() -> Column:
    role, text = _turn_content_columns()
    serialized = concat(octet_length(role).cast("string"), lit(":"), role, text)
    return unhex(substring(sha2(serialized, 256), 1, 32)).alias("turn")


def _running_xor(value: Column) -> WindowMeasure:
    return WindowMeasure(
        within=lambda window: bit_xor(value).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        summary=bit_xor(value),
        across=lambda summaries, window: bit_xor(summaries).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        combine=lambda local, preceding: local.bitwiseXOR(ifnull(preceding, lit(0))),
    )


def _to_node_id(halves: Sequence[Column]) -> Column:
    return unhex(concat(*(lpad(F.hex(half), 16, "0") for half in halves)))


def _root_steps(turn_steps: DataFrame, conversations: DataFrame) -> DataFrame:
    all_conversations = union_by_name(
        [turn_steps.filter("turns_left = 0"), conversations.select("conv_id").dropna()]
    )
    return all_conversations.groupBy("conv_id").agg(
        lit(ROOT).alias("node"),
        lit(0).alias("depth"),
        ifnull(F.max("depth"), lit(0)).alias("turns_left"),
        lit(0).alias("bytes"),
    )


def _concat_ids_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = pa.concat_arrays(
            [pa.array([0], pa.int32()), pc.run_end_encode(batch["node"]).run_ends]
        )
        id_lists = pa.ListArray.from_arrays(offsets, batch["conv_id"].cast(pa.string()))
        yield batch.take(offsets[:-1]).append_column(
            "ids", pc.binary_join(id_lists, ",")
        )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[tuple[bytes, str]]) -> str:
        hasher = hashlib.sha256(next(chunks)[1].encode())
        for _, ids in chunks:
            hasher.update(f",{ids}".encode())
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    digests = (
        {"node": node, "ends_sha256": hash_chunks(chunks)}
        for node, chunks in groupby(rows, itemgetter(0))
    )
    while digest_batch := list(islice(digests, _DIGEST_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(digest_batch)
