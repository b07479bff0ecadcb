"""Connected components for grouping transitively linked records.

Every edge points from a ``node`` to a smaller ``root``. Edges are rewritten using the large-star and
small-star operations from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which
converge in a logarithmic number of iterations even on long chains. They use only min aggregations and
joins, so a high-degree node's neighbours are never collected in a single task.

Two optimisations reduce the number and size of iterations. Each task first collapses its edges locally,
and leaf nodes are pruned and reattached once their parent's final root is known. Iteration stops
when the remaining edges are few enough for one task to collapse in a single batch.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from bidlake.operators.skew import (
    find_hot_keys,
    get_configured_hot_key_rows,
    salted_lookup_join,
    with_key_aggregates,
)
from bidlake.storage.scratch import materialize, workspace

# Number of edges a task collapses per batch, which bounds its memory usage.
_EDGE_BATCH_SIZE = 500_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component."""
    src_col, dst_col = edges_df.columns
    pairs_df = edges_df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    pairs_df = pairs_df.filter("node != root")
    single_task_threshold = min(
        get_configured_hot_key_rows(edges_df) or _EDGE_BATCH_SIZE, _EDGE_BATCH_SIZE
    )
    with workspace(edges_df.sparkSession) as scratch_dir:
        deferred_dfs = []
        while True:
            iteration_dir = scratch_dir / f"pass-{len(deferred_dfs)}"
            # The local collapse depends on row order, so materialize it immediately.
            collapsed_df = materialize(
                pairs_df.distinct().mapInArrow(collapse_edges, pairs_df.schema),
                iteration_dir / "collapsed",
            )
            if collapsed_df.count() < single_task_threshold:
                deferred_dfs.append(
                    collapsed_df.coalesce(1).mapInArrow(collapse_edges, pairs_df.schema)
                )
                break
            marked_df = materialize(
                _mark_leaves(collapsed_df), iteration_dir / "marked"
            )
            deferred_dfs.append(marked_df.filter("leaf").drop("leaf"))
            non_leaf_df = marked_df.filter("NOT leaf").drop("leaf")
            if non_leaf_df.isEmpty():
                break
            pairs_df = _small_star(
                materialize(_large_star(non_leaf_df), iteration_dir / "large-star")
            )
        roots_df = deferred_dfs.pop()
        while deferred_dfs:
            resolved_df = materialize(
                roots_df, scratch_dir / f"roots-{len(deferred_dfs)}"
            )
            roots_df = resolved_df.union(
                _propagate_roots(deferred_dfs.pop(), resolved_df)
            )
        return materialize(roots_df)


def group_by_shared_links(
    links_df: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Assign each distinct member a ``group``: the smallest member reachable through shared ``link_col`` values.

    Members must be non-null. A member with only null links forms a singleton group.
    """
    linked_df = links_df.filter(col(link_col).isNotNull())
    star_edges_df = with_key_aggregates(
        linked_df, find_hot_keys(linked_df, link_col), {"least": F.min(member_col)}
    )
    roots_df = connected_components(
        star_edges_df.select(member_col, "least")
    ).withColumnRenamed("node", member_col)
    members_df = links_df.select(member_col).distinct()
    return members_df.join(roots_df, member_col, "left").select(
        member_col, coalesce("root", member_col).alias("group")
    )


def _mark_leaves(edges_df: DataFrame) -> DataFrame:
    """Deduplicate edges and flag a node as a ``leaf`` if it has exactly one root and no incoming edges."""
    # Add a self-loop to each root so that it appears to have a second root and is not flagged as a leaf.
    self_loops_df = edges_df.select(col("root").alias("node"), "root").distinct()
    return with_key_aggregates(
        edges_df.union(self_loops_df),
        find_hot_keys(edges_df, "node"),
        {"least": F.min("root"), "greatest": F.max("root")},
        lambda df: df.filter("node != root")
        .select("node", "root", expr("least = greatest AS leaf"))
        .distinct(),
    )


def _propagate_roots(edges_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own root from ``roots_df``, if it has one."""
    joined_df = salted_lookup_join(
        edges_df, roots_df.toDF("root", "next"), find_hot_keys(edges_df, "root"), "left"
    )
    return joined_df.select("node", coalesce("next", "root").alias("root"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return _propagate_roots(
        edges_df, edges_df.groupBy("node").agg(F.min("root"))
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = with_key_aggregates(
        edges_df, find_hot_keys(edges_df, "node"), {"least": F.min("root")}
    )
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return joined_df.select(source_node.alias("node"), col("least").alias("root"))


def collapse_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's (``node``, ``root``) edges while preserving its connected components."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= _EDGE_BATCH_SIZE:
            yield _compute_local_components(pa.Table.from_batches(buffer))
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield _compute_local_components(pa.Table.from_batches(buffer))


def _compute_local_components(edges: pa.Table) -> pa.RecordBatch:
    """Use union-find to map each non-root node to the smallest node in its component."""
    endpoints = pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    nodes = pc.unique(endpoints).sort()
    left, right = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[left] != parent[right]).any():
        left_roots = parent[left]
        right_roots = parent[right]
        np.minimum.at(
            parent,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(children), nodes.take(parent[children])], ["node", "root"]
    )
