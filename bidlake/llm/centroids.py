"""Subtree sums for every node of a trie, computed by centroid decomposition.

Aggregating level by level takes one iteration per level, and adding every node to each of its ancestors is quadratic
in the depth. Instead, each component is split at its centroid. The total of the centroid's subtree is added to every
node from the centroid up to the component's root, and each subcomponent is then processed independently. None has more
than half of the component's weight, so the iteration count is logarithmic whether the trie is a chain or a star.

Finding centroids requires each node's subtree weight, which in general is itself a subtree sum. In a trie it is known
in advance: it is the total remaining length of the paths through the node. Heavy components are split with joins,
which distribute their nodes across all tasks, while light components are fully decomposed within a single task.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    ifnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from bidlake.operators.batches import union_by_name
from bidlake.operators.skew import find_hot_keys, salted_lookup_join
from bidlake.storage.scratch import materialize

# A component's node count never exceeds its weight, so this caps the size of components decomposed within a task.
LOCAL_WEIGHT_THRESHOLD = 50_000

_NODES_PER_GROUP = 200_000


def subtree_sums(
    nodes: DataFrame,
    steps: DataFrame,
    root: bytes,
    values: Sequence[str],
    light_weight: int = LOCAL_WEIGHT_THRESHOLD,
) -> DataFrame:
    """Sum each integer column in ``values`` over the subtree of every ``node``, including the node itself.

    ``steps`` has one row for each ``node`` on each ``path`` from the ``root``, with that node's ``parent``.
    ``nodes`` has one row per ``node``, with its ``parent``, its ``depth``, an arbitrary ``path`` through it, and its
    ``weight``, which is the number of ``steps`` rows in its subtree.
    """
    initial_sums = (
        lit(0).cast("long").alias(_sum_column_name(name)) for name in values
    )
    heavy_df = nodes.select(
        "node",
        "parent",
        "depth",
        "path",
        "weight",
        *values,
        *initial_sums,
        lit(root).alias("top"),
    )
    light_dfs, total_light_nodes = [], 0
    while True:
        split_df = materialize(_split(heavy_df, steps, values))
        is_light = col("top_weight") <= light_weight
        light_dfs.append(split_df.filter(is_light))
        light_count, heavy_count = split_df.agg(
            count_if(is_light), count_if(~is_light)
        ).first()
        heavy_df = split_df.filter(~is_light).drop("top_weight")
        total_light_nodes = total_light_nodes + light_count
        if not heavy_count:
            break
    num_groups = max(
        math.ceil(total_light_nodes / _NODES_PER_GROUP),
        nodes.sparkSession.sparkContext.defaultParallelism,
    )
    group_key = pmod(xxhash64("top"), lit(num_groups)).alias("group")
    light_df = union_by_name(light_dfs).select(
        group_key,
        "node",
        "parent",
        "weight",
        "top",
        *values,
        *map(_sum_column_name, values),
    )
    schema = ", ".join(["node binary", *(f"{name} long" for name in values)])
    return light_df.groupBy("group").applyInArrow(
        lambda components: _sum_component_subtrees(components, values), schema
    )


def local_subtree_sums(
    parents: np.ndarray, weights: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Compute the subtree sums of an in-memory forest, splitting all components in each iteration.

    Roots have parent -1, and a node's weight must exceed the sum of its children's. ``values`` has one row per node.
    """
    sums = np.zeros_like(values)
    nodes = np.arange(len(parents))
    weights = weights.copy()
    while len(nodes):
        roots = _find_roots(parents)
        centroid_paths = np.flatnonzero((2 * weights > weights[roots]) | (parents < 0))
        # The extra entry is a sentinel for parent index -1.
        is_centroid = np.zeros(len(nodes) + 1, bool)
        is_centroid[centroid_paths] = True
        is_centroid[parents[centroid_paths]] = False
        parents = np.where(is_centroid[parents], -1, parents)
        is_centroid = is_centroid[:-1]

        in_centroid_subtree = is_centroid | (_find_roots(parents) != roots)
        totals = np.zeros((len(nodes), values.shape[1]), values.dtype)
        removed_weights = np.zeros_like(weights)
        np.add.at(
            totals, roots[in_centroid_subtree], values[nodes[in_centroid_subtree]]
        )
        removed_weights[roots[is_centroid]] = weights[is_centroid]
        sums[nodes[centroid_paths]] += totals[roots[centroid_paths]]
        weights[centroid_paths] -= removed_weights[roots[centroid_paths]]

        new_indices = np.append(np.cumsum(~is_centroid) - 1, -1)
        nodes = nodes[~is_centroid]
        weights = weights[~is_centroid]
        parents = new_indices[parents[~is_centroid]]
    return sums


def _split(components: DataFrame, steps: DataFrame, values: Sequence[str]) -> DataFrame:
    """Split every component once, labelling each node with its subcomponent's root (``top``) and ``top_weight``.

    Each centroid becomes a single-node component whose sums are final.
    """
    root_hot_keys = find_hot_keys(components, "top")
    roots_df = components.filter("node = top").select(
        "top", col("weight").alias("top_weight")
    )
    # Nodes with more than half of the component's weight form a path from the root that ends at the centroid.
    weighted_df = salted_lookup_join(
        components, roots_df, root_hot_keys, "left"
    ).withColumn("on_spine", expr("2 * weight > top_weight"))
    centroid = F.max(struct("depth", "node", "weight")).alias("centroid")
    centroids_df = materialize(
        weighted_df.filter("on_spine").groupBy("top").agg(centroid)
    )

    # Assign each descendant of a centroid to the child of the centroid that its path passes through.
    split_points_df = centroids_df.select("top", col("centroid.node").alias("parent"))
    child_paths_df = salted_lookup_join(
        steps, split_points_df, find_hot_keys(steps, "parent")
    ).selectExpr("top", "path", "node AS child")
    assigned_df = salted_lookup_join(weighted_df, centroids_df, root_hot_keys, "left")
    assigned_df = salted_lookup_join(
        assigned_df, child_paths_df, find_hot_keys(components, "top", "path"), "left"
    )
    is_centroid = col("node") == col("centroid.node")
    subcomponent = when(is_centroid, col("node")).when(
        col("depth") > col("centroid.depth"), col("child")
    )
    assigned_df = materialize(
        assigned_df.withColumn("part", subcomponent).drop("child")
    )

    subcomponent_totals_df = materialize(
        assigned_df.filter("part IS NOT NULL")
        .groupBy("top", "part")
        .agg(
            F.max("weight").alias("part_weight"),
            *(F.sum(name).alias(name) for name in values),
        )
    )
    centroid_totals_df = subcomponent_totals_df.groupBy("top").agg(
        struct(*(F.sum(name).alias(name) for name in values)).alias("below")
    )
    joined_df = salted_lookup_join(
        assigned_df, centroid_totals_df, root_hot_keys, "left"
    )
    joined_df = salted_lookup_join(
        joined_df,
        subcomponent_totals_df.drop(*values),
        find_hot_keys(assigned_df, "top", "part"),
        "left",
    )
    on_centroid_path = col("on_spine").cast("long")
    remaining_weight = col("top_weight") - col("centroid.weight")
    return joined_df.select(
        "node",
        "parent",
        "depth",
        "path",
        when(is_centroid, 1)
        .otherwise(col("weight") - on_centroid_path * col("centroid.weight"))
        .alias("weight"),
        *(when(is_centroid, 0).otherwise(col(name)).alias(name) for name in values),
        *(
            (col(_sum_column_name(name)) + on_centroid_path * col("below")[name]).alias(
                _sum_column_name(name)
            )
            for name in values
        ),
        ifnull("part", "top").alias("top"),
        when(is_centroid, 0)
        .otherwise(ifnull("part_weight", remaining_weight))
        .alias("top_weight"),
    )


def _sum_component_subtrees(components: pa.Table, values: Sequence[str]) -> pa.Table:
    parents = pc.index_in(components["parent"], components["node"].combine_chunks())
    in_same_component = pc.equal(components["top"].take(parents), components["top"])
    node_values = np.column_stack([components[name].to_numpy() for name in values])
    sums = local_subtree_sums(
        pc.if_else(in_same_component, parents, -1).fill_null(-1).to_numpy(),
        components["weight"].to_numpy(),
        node_values,
    )
    totals = {
        name: components[_sum_column_name(name)].to_numpy() + local_sums
        for name, local_sums in zip(values, sums.T)
    }
    return pa.table({"node": components["node"], **totals})


def _find_roots(parents: np.ndarray) -> np.ndarray:
    roots = np.where(parents < 0, np.arange(len(parents)), parents)
    while not np.array_equal(ancestors := roots[roots], roots):
        roots = ancestors
    return roots


def _sum_column_name(name: str) -> str:
    return f"{name}_sum"
