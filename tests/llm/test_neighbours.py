import math

import numpy as np
import pytest

from bidlake.llm import neighbours
from bidlake.llm.documents import load
from bidlake.llm.neighbours import (
    SearchParams,
    build_index,
    tune_search_params,
    nearest_neighbours,
    search,
    mean_scan_fraction,
)
from bidlake.llm.queries import nearest_embeddings
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, table


def make_embeddings_df(spark, rows):
    return table(spark, "vec_id long, embedding array<double>", rows).repartition(3)


def brute_force_knn(vectors, k):
    """Return the exact top-k neighbours by inner product for every 20th vector, using row indices as IDs."""
    results = []
    for query_id in range(0, len(vectors), 20):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return results


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_meets_recall_target_with_varying_norms_and_many_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 100)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 16)) * rng.lognormal(sigma=0.5, size=(6000, 1))
    vectors[1::3] = vectors[40]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    index = build_index(embeddings_df, 256, 16, 500)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    expected = brute_force_knn(vectors, 10)
    assert to_multiset(index.entries.groupBy("segment").count()) == to_multiset(
        (segment, 500) for segment in range(12)
    )
    assert (
        recall(
            search(
                index, queries_df, 10, tune_search_params(index, queries_df, 10)
            ).collect(),
            expected,
        )
        > 0.93
    )
    assert to_multiset(
        search(index, queries_df, 10, SearchParams(256, 1.0))
    ) == to_multiset(expected)


def test_clustered_vectors_need_few_probes_and_low_scan_fraction(spark):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(60, 32)), 100, axis=0) + rng.normal(
        scale=0.2, size=(6000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors))
    index = build_index(embeddings_df, 256, 16, 500)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    params = tune_search_params(index, queries_df, 10)
    assert (
        params.probes < 10
        and params.share < 0.5
        and mean_scan_fraction(index, queries_df, 10, params) < 0.15
    )
    assert (
        recall(
            search(index, queries_df, 10, params).collect(),
            brute_force_knn(vectors, 10),
        )
        > 0.93
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [math.inf, 1]]
    valid_rows = [
        (1, [1, 0]),
        (2, [2, 5]),
        (3, [2, -5]),
        (3, [2, -5]),
        (4, [-1, 0]),
        (4, [9, 9]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(
            spark, [*valid_rows, (None, [1, 1]), *enumerate(invalid_vectors, 10)]
        )
    )
    neighbours_df = search(
        build_index(embeddings_df), embeddings_df, 20, SearchParams(1, 0.01)
    )
    assert {row.query_id for row in neighbours_df.collect()} == {1, 2, 3, 4}
    assert to_multiset(neighbours_df.filter("query_id = 1")) == to_multiset(
        [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    )


def test_mixed_dimensions_are_searched_separately_or_rejected(spark):
    embeddings_df = make_embeddings_df(
        spark, [(1, [1, 0]), (2, [2, 5]), (3, [3, 1]), (4, [1, 1, 1]), (5, [1, 2, 3])]
    )
    expected = [(1, 1, 3, 3.0), (1, 2, 2, 2.0), (4, 1, 5, 6.0)]
    assert to_multiset(
        nearest_neighbours(embeddings_df, embeddings_df.filter("vec_id IN (1, 4)"), 5)
    ) == to_multiset(expected)
    with pytest.raises(ValueError, match="lengths"):
        build_index(embeddings_df)
    with pytest.raises(Exception, match="is not of length 2"):
        search(
            build_index(embeddings_df.filter("vec_id < 4")),
            embeddings_df,
            5,
            SearchParams(9, 1.0),
        )


def test_handles_empty_input(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(0, [1.0])])
    for embeddings_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        index = build_index(embeddings_df)
        assert (
            search(
                index, queries_df, 5, tune_search_params(index, queries_df, 5)
            ).collect()
            == []
        )


def test_query_meets_recall_target_with_exact_scores(spark, data_dir):
    vectors = np.array(
        [
            row.embedding
            for row in load(spark, data_dir, "embeddings").orderBy("vec_id").collect()
        ]
    )
    actual = nearest_embeddings(spark, data_dir).collect()
    expected = brute_force_knn(vectors, 20)
    assert len(actual) == len(expected) and recall(actual, expected) > 0.93
    assert all(
        row.score == (vectors[row.query_id] * vectors[row.vec_id]).sum()
        for row in actual
    )
