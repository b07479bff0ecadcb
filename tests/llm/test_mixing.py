from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from bidlake.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    plan_mix,
    word_count,
)
from bidlake.llm.queries import source_mix
from tests.llm.support import (
    make_corpus,
    has_clashing_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, evaluate, get_query_plan, setting, table


def weights(spark, *pairs):
    return table(spark, "source string, weight double", pairs)


def test_word_count_splits_on_ascii_whitespace_only(spark):
    expected = {None: 0, "": 0, " \t\r\n\x0b\x0c": 0, " a\tb\x0bc ": 3, "a b\x1fc": 1}
    assert evaluate(spark, word_count, expected) == expected


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = make_corpus(
        spark,
        [(1, "", source) for source in ["b", None, "a", "B", "é", "a"]],
        "source string",
    )
    assert dict(assign_round_robin_weights(docs, (1, 2, 3)).collect()) == {
        "B": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }


def test_copy_counts_match_reference_systematic_sampling(spark):
    sizes = {"a": range(1, 40), "b": range(3, 90, 4)}
    shares = {"a": 0.75, "b": 0.25}
    docs = make_corpus(
        spark,
        [(n, random_text(0, n), source) for source in sizes for n in sizes[source]],
        "source string",
    )
    expected, scale = [], 1 << 24
    for source, doc_sizes in sizes.items():
        step = round(
            shares[source] * sum(map(sum, sizes.values())) / sum(doc_sizes) * scale
        )
        position = (
            xxh64_intdigest(bytes(4), seed=xxh64_intdigest(source.encode(), seed=42))
            % scale
        )
        for size in doc_sizes:
            expected.append(
                (source, size, (position + step) // scale - position // scale)
            )
            position += step
    assert to_multiset(
        plan_mix(docs, weights(spark, *shares.items())).select(
            "source", "size", "copies"
        )
    ) == to_multiset(expected)


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Of 1,000 words, a is allocated 500 and capped at 30. Only then does b exceed its cap: allocated 485, capped at 270.
    sizes = {"a": 10, "b": 90, None: 900}
    docs = make_corpus(
        spark,
        [(size, random_text(0, size), source) for source, size in sizes.items()],
        "source string",
    )
    plan_rows = plan_mix(
        docs, weights(spark, ("a", 2.0), ("b", 1.0), (None, 1.0))
    ).collect()
    assert {row.source: row.target for row in plan_rows} == {
        "a": 30,
        "b": 270,
        None: 700,
    }
    assert [row.copies for row in plan_rows if row.source] == [3, 3]


def test_skewed_source_is_within_one_document_of_target_regardless_of_partitioning(
    spark,
):
    rows = [
        (n, random_text(n, 1 + n % 40), "hot" if n % 5 else "rare") for n in range(1000)
    ]
    docs = make_corpus(spark, rows, "source string")
    weights_df = weights(spark, ("hot", 2.0), ("rare", 1.0))
    plan_rows = plan_mix(docs, weights_df).collect()
    for source in ("hot", "rare"):
        source_rows = [row for row in plan_rows if row.source == source]
        sampling_rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} == {
            int(sampling_rate),
            int(sampling_rate) + 1,
        }
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            < 40
        )
    with setting(spark, "spark.sql.shuffle.partitions", "7"):
        assert to_multiset(plan_mix(docs, weights_df)) == to_multiset(plan_rows)
    assert to_multiset(plan_mix(docs, weights_df, seed=1)) != to_multiset(plan_rows)


@pytest.mark.parametrize("shared_id", [None, 7])
def test_documents_with_same_id_are_sampled_individually(spark, shared_id):
    docs = make_corpus(
        spark,
        [(n if n % 3 == 0 else shared_id, random_text(n, 10), "x") for n in range(300)],
        "source string",
    )
    mixed_rows = mix_sources(docs, weights(spark, ("x", 1.0)), share=0.5).collect()
    assert len(mixed_rows) == len({row.text for row in mixed_rows}) == 150


@pytest.mark.parametrize("share", [0.5, 1.5, 2.0])
def test_hot_key_duplicates_are_sampled_individually(spark, hot_keys, share):
    rows = [
        (n, random_text(n, 10), "x", 0) if n % 3 else (None, random_text(0, 10), "x", n)
        for n in range(600)
    ]
    docs = make_corpus(spark, rows, "source string, tag int")
    weights_df = weights(spark, ("x", 1.0))
    plan_rows = plan_mix(docs, weights_df, share).collect()
    assert [row.size for row in plan_rows] == [10] * 600
    assert sum(row.copies for row in plan_rows if row.doc_id is None) == 200 * share
    mixed_counts = Counter(
        map(
            tuple,
            mix_sources(with_conflicting_columns(docs), weights_df, share)
            .select(docs.columns)
            .collect(),
        )
    )
    assert set(mixed_counts) <= set(rows)
    assert to_multiset((row[0], mixed_counts[row]) for row in rows) == to_multiset(
        (row.doc_id, row.copies) for row in plan_rows
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, None, "x"),
        (3, "", "blank"),
        (4, "d", "other"),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [*rows, (5, random_text(0, 50_000), "x")], "source string")
    )
    mixed_df = mix_sources(
        docs,
        weights(spark, ("x", 1.0), ("blank", 1.0), ("other", None)),
        share=5,
        max_repeats=2,
    )
    assert mixed_df.columns == docs.columns and has_clashing_columns(mixed_df)
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        1: 4,
        None: 2,
        2: 2,
        5: 2,
    }


def test_handles_empty_input(spark):
    docs = make_corpus(spark, [], "source string")
    assert mix_sources(docs, assign_round_robin_weights(docs, (1, 2))).collect() == []


def test_query_allocates_full_word_budget_without_python_udfs(spark, data_dir, capsys):
    mix_df = source_mix(spark, data_dir)
    rows = mix_df.collect()
    assert sum(
        {(row.source_size, row.target): row.target for row in rows}.values()
    ) == pytest.approx(sum(row.size for row in rows))
    assert all(row.taken <= 3 * row.size for row in rows)
    assert not any(
        keyword in get_query_plan(mix_df, capsys) for keyword in ("Python", "Arrow")
    )
