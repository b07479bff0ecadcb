"""Tests for the conversation prefix trie. All turns are synthetic."""

import hashlib
import random

import numpy as np
import pytest

from bidlake.llm import centroids
from bidlake.llm.prefix_trie import (
    build_trie,
    terminal_node_digests,
    aggregate_subtrees,
    with_turns,
)
from tests.llm import plain_trie
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, setting, table

STATS_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_bytes ends_sha256".split()


def make_turns_df(spark, rows):
    return table(
        spark, "conv_id long, turn long, role string, text string", rows
    ).repartition(3)


def conversations_to_turns(spark, conversations):
    return make_turns_df(
        spark,
        [
            (conv_id, n, *turn)
            for conv_id, turns in conversations.items()
            for n, turn in enumerate(turns)
        ],
    )


def collect_trie_stats(trie, **kwargs):
    nodes_df = aggregate_subtrees(trie, **kwargs).join(
        terminal_node_digests(trie), "node", "left"
    )
    return to_multiset(
        nodes_df.fillna(hashlib.sha256().hexdigest(), "ends_sha256").select(
            *STATS_COLUMNS
        )
    )


@pytest.mark.parametrize("reach", [1, 3, 1000])
def test_centroid_decomposition_matches_bottom_up_sums(reach):
    rng = np.random.default_rng(reach)
    parents = np.maximum(np.arange(2000) - rng.integers(1, reach + 1, 2000), -1)
    node_values = np.column_stack([rng.integers(1, 9, 2000), rng.integers(-5, 5, 2000)])
    sums = node_values.copy()
    for node in reversed(np.flatnonzero(parents >= 0)):
        sums[parents[node]] += sums[node]
    assert np.array_equal(
        centroids.local_subtree_sums(parents, sums[:, 0], node_values), sums
    )


def test_deep_skewed_trie_matches_reference_with_few_splits(
    spark, hot_keys, monkeypatch
):
    rng = random.Random(0)
    split_calls = []
    original_split = centroids._split

    def random_turns(count):
        return [
            (rng.choice(["user", "assistant"]), rng.choice(["a", "bé"]))
            for _ in range(count)
        ]

    long_conv = random_turns(200)
    duplicate_conv = random_turns(3)
    conversations = {n: random_turns(rng.randint(1, 6)) for n in range(-5, 40)} | {
        n * 7: duplicate_conv for n in range(10, 60)
    }
    conversations |= {
        1000: long_conv,
        1001: long_conv[:150] + random_turns(9),
        1002: long_conv[:60],
    }
    monkeypatch.setattr(
        centroids,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        actual = collect_trie_stats(
            build_trie(conversations_to_turns(spark, conversations)), light_weight=110
        )
    assert actual == to_multiset(plain_trie.nodes(conversations))
    assert 2 <= len(split_calls) <= 3


def test_edge_case_rows_round_trip_through_trie(spark):
    long_text = "é" * 300_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (None, 0, "a", "b"),
    ]
    rows += [(3, 0, "a", "bc"), (3, 0, "a", "bc"), (4, 0, "ab", "c")]
    turns_df = with_conflicting_columns(make_turns_df(spark, rows)).selectExpr(
        "*", "1 AS depth", "2 AS node", "3 AS bytes"
    )
    trie = build_trie(
        turns_df, table(spark, "conv_id long", [(9,), (9,), (1,), (None,)])
    )
    expected = dict.fromkeys((1, 2), [("", ""), ("user", long_text)]) | {
        3: [("a", "bc")] * 2,
        4: [("ab", "c")],
        9: [],
    }
    assert collect_trie_stats(trie) == to_multiset(plain_trie.nodes(expected))
    stored_df = with_turns(trie.nodes, turns_df).select("node", "role", "text")
    restored_df = (
        trie.steps.filter("depth > 0")
        .join(stored_df, "node")
        .selectExpr("conv_id", "depth - 1", "role", "text")
    )
    assert stored_df.count() == 6 and to_multiset(restored_df) == to_multiset(
        conversations_to_turns(spark, expected)
    )


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "x"),
        (1, 0, "user", "y"),
        (2, 7, "user", "y"),
        (2, 7, "user", "x"),
    ]
    assert to_multiset(
        build_trie(make_turns_df(spark, rows)).nodes.select("depth", "n_convs")
    ) == to_multiset([(0, 2), (1, 2), (2, 2)])


def test_no_conversations(spark):
    assert not collect_trie_stats(build_trie(make_turns_df(spark, [])))
