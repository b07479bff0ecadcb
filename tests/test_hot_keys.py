"""Check skew-handling operators against brute-force results, and that they distribute hot keys across tasks."""

import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id, when

from bidlake.operators import ordered
from bidlake.operators.quantiles import build_histogram, compute_percentiles
from bidlake.operators.skew import (
    HotKeys,
    find_hot_keys,
    null_safe_join,
    salted_lookup_join,
    tiled_join,
    with_key_aggregates,
)
from tests.support import to_multiset, setting, table


@pytest.fixture
def rows():
    rng = random.Random(3)
    keys = ["hot"] * 150 + [None] * 60 + [f"k{n % 12}" for n in range(60)] + [""]
    return [
        (key, n, rng.choice([None, 1, 2, 50, -7]))
        for n, key in enumerate(rng.sample(keys, len(keys)))
    ]


@pytest.fixture
def frame(spark, rows):
    return table(spark, "key string, n int, value int", rows)


@pytest.fixture
def spread_out(spark):
    """Disable AQE and auto-broadcast joins so small inputs shuffle into multiple partitions, as large ones would."""
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.shuffle.partitions", "8"),
    ):
        yield


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_only_frequent_keys_are_hot(frame, hot_keys):
    detected_keys = find_hot_keys(frame, "key")
    assert to_multiset(
        frame.filter(detected_keys.matches).select("key").distinct()
    ) == to_multiset([("hot",), (None,)])


def test_small_tables_have_no_hot_keys(frame):
    assert not find_hot_keys(frame, "key")


def test_hot_key_detection_uses_relative_frequency_in_large_tables(spark, spread_out):
    keys_df = spark.range(3_000_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 50 = 1 THEN -2 ELSE id END AS key"
    )
    assert to_multiset(
        keys_df.filter(find_hot_keys(keys_df, "key").matches).distinct()
    ) == to_multiset([(-1,)])


def test_tiled_join_matches_plain_join(spark, hot_keys):
    left_df = table(
        spark,
        "key int, a int",
        [(1, n % 7) for n in range(40)] + [(2, 0), (3, 0), (None, 0)] + [(4, 0)] * 50,
    )
    right_df = table(
        spark,
        "key int, b int",
        [(key, n) for key in (1, 2, None) for n in range(30)] + [(4, None), (5, 0)],
    )
    assert to_multiset(tiled_join(left_df, right_df, "key")) == to_multiset(
        left_df.join(right_df, "key")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(
    spark, frame, hot_keys, spread_out, how
):
    lookup_df = table(
        spark,
        "key string, label string",
        [("hot", "a"), ("hot", "b"), (None, "c"), ("k1", "d")],
    )
    joined_df = salted_lookup_join(frame, lookup_df, find_hot_keys(frame, "key"), how)
    assert to_multiset(joined_df) == to_multiset(
        null_safe_join(frame, lookup_df, ["key"], how)
    )


def test_salted_lookup_join_rejects_mismatched_key_types(spark, frame):
    with pytest.raises(TypeError, match="different types"):
        salted_lookup_join(frame, table(spark, "n bigint", [(1,)]), HotKeys(("n",)))


def test_salted_lookup_join_distributes_duplicate_rows_across_partitions(
    spark, hot_keys, spread_out
):
    duplicates_df = spark.range(4000, numPartitions=16).select(
        when(col("id") >= 0, "same").alias("key")
    )
    lookup_df = table(spark, "key string", [("same",)]).withColumn("label", lit(1))
    assert (
        largest_partition_share(null_safe_join(duplicates_df, lookup_df, ["key"])) == 1
    )
    assert (
        largest_partition_share(
            salted_lookup_join(
                duplicates_df, lookup_df, find_hot_keys(duplicates_df, "key")
            )
        )
        <= 0.5
    )


def test_key_aggregates_match_window_aggregates(frame, hot_keys):
    aggregates = {"size": count("*"), "top": F.max("value")}
    expected_df = frame.withColumns(
        {
            name: expr.over(Window.partitionBy("key"))
            for name, expr in aggregates.items()
        }
    )
    assert to_multiset(
        with_key_aggregates(frame, find_hot_keys(frame, "key"), aggregates)
    ) == to_multiset(expected_df)


def test_key_aggregates_do_not_shuffle_hot_key_rows(spark, hot_keys, spread_out):
    duplicates_df = spark.range(4000, numPartitions=16).select(
        when(col("id") >= 0, "same").alias("key")
    )
    with_counts_df = with_key_aggregates(
        duplicates_df, find_hot_keys(duplicates_df, "key"), {"size": count("*")}
    )
    assert largest_partition_share(with_counts_df.filter("size = 4000")) == 1 / 16


@pytest.mark.parametrize("sliced", [False, True])
def test_window_measures_match_brute_force(frame, rows, hot_keys, sliced):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: -row[1]):
        groups[row[0]].append(row)
    expected = []
    for group in groups.values():
        running_sums = list(accumulate(n for _, n, _ in group))
        values = [None, *({"value": value} for *_, value in group), None]
        expected += [
            (
                *row,
                i + 1,
                running_sums[i],
                running_sums[-1],
                group[0][2],
                values[i],
                values[i + 2],
            )
            for i, row in enumerate(group)
        ]
    measures = {
        "place": ordered.long_row_number(),
        "so_far": ordered.running_sum(col("n")),
        "total": ordered.group_sum(col("n")),
        "first": ordered.first_value("value"),
        "before": ordered.previous_row("value"),
        "after": ordered.next_row("value"),
    }
    detected_keys = find_hot_keys(frame, "key") if sliced else HotKeys(("key",))
    assert to_multiset(
        ordered.with_window_measures(frame, detected_keys, [desc("n")], measures)
    ) == to_multiset(expected)
    assert to_multiset(
        ordered.with_window_measures(
            frame.union(frame), detected_keys, [desc("n")], measures, distinct=True
        )
    ) == to_multiset(expected)


def test_hot_key_row_numbering_is_distributed_across_tasks(spark, hot_keys, spread_out):
    skewed_df = spark.range(4000).withColumn("key", when(col("id") >= 0, "same"))
    numbered_df = ordered.with_window_measures(
        skewed_df,
        find_hot_keys(skewed_df, "key"),
        ["id"],
        {"place": ordered.long_row_number()},
    )
    assert largest_partition_share(numbered_df.filter("place = id + 1")) < 0.25
    assert numbered_df.filter("place = id + 1").count() == 4000


def test_percentiles_match_numpy(frame, rows, hot_keys):
    quantiles = {"least": 0.0, "quarter": 0.25, "tail": 0.9, "greatest": 1.0}
    histogram_df, detected_keys = build_histogram(
        frame, ["key"], col("n") * col("value")
    )
    values_by_key = defaultdict(list)
    for key, n, value in rows:
        if value is not None:
            values_by_key[key].append(n * value)
    probabilities = list(quantiles.values())
    expected = [
        (key, len(group), *np.quantile(group, probabilities).tolist())
        for key, group in values_by_key.items()
    ]
    assert detected_keys
    assert to_multiset(
        compute_percentiles(histogram_df, detected_keys, quantiles)
    ) == to_multiset(expected)
