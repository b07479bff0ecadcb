import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from bidlake.llm import quality
from bidlake.llm.additive import fit_additive
from bidlake.llm.documents import fold_id, load
from bidlake.llm.quality import fit_quality_model, score_quality
from bidlake.llm.queries import quality_scores
from tests.llm.support import (
    make_corpus,
    has_clashing_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, table


def labels(spark, rows):
    return table(spark, "doc_id long, quality int", rows)


def test_pairwise_terms_capture_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 5))
    features[:, 4] = 7
    targets = ((features[:, 1] > 0) != (features[:, 3] > 0)) & (
        np.abs(features[:, 0]) < 0.8
    )
    main_effects_model, pairwise_model = (
        fit_additive(features[:4000], targets[:4000], pairs=pairs) for pairs in (0, 2)
    )
    accuracy = [
        ((model.probabilities(features[4000:]) >= 0.5) == targets[4000:]).mean()
        for model in (main_effects_model, pairwise_model)
    ]
    assert accuracy[0] < 0.65 and accuracy[1] > 0.95
    assert pairwise_model.terms[5].features == (1, 3)


def test_held_out_recall_is_high_for_both_classes(spark, data_dir):
    rows = (
        quality_scores(spark, data_dir)
        .filter("held_out")
        .join(load(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    for label in (0, 1):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            > 0.85
        )


def test_probabilities_match_scalar_table_lookups():
    features = np.random.default_rng(1).integers(0, 9, (300, 3)).astype(float)
    model = fit_additive(
        features, features[:, 0] * features[:, 1] > 12, cycles=5, pairs=2
    )
    for row, actual in zip(features + 0.5, model.probabilities(features + 0.5)):
        logit = model.intercept
        for term in model.terms:
            logit += term.table[
                tuple(
                    sum(edges < row[feature])
                    for feature, edges in zip(term.features, term.edges)
                )
            ]
        assert actual == pytest.approx(1 / (1 + math.exp(-logit)))


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, folder):
    flipped_label = when(fold_id(3) == 1, 1 - col("quality")).otherwise(col("quality"))
    load(spark, data_dir, "labels").withColumn("quality", flipped_label).write.parquet(
        (folder / "labels.parquet").path
    )
    load(spark, data_dir, "documents").write.parquet(
        (folder / "documents.parquet").path
    )
    assert to_multiset(quality_scores(spark, folder.path)) == to_multiset(
        quality_scores(spark, data_dir)
    )


def test_feature_extraction_covers_long_text_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(quality, "_PIECE_CHARACTERS", 12_000)
    text = "plain words " * 60_000 + "SHOUT " * 120_000
    char_classes = quality._build_char_class_table()
    tracemalloc.start()
    features = dict(
        zip(quality.FEATURES, quality._extract_features(text, char_classes))
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < len(text)
    assert (features["log_words"], features["upper_case_share"]) == pytest.approx(
        (math.log(240_000), 0.5)
    )


def test_handles_edge_case_rows(spark):
    # The spam text is synthetic.
    examples = [(n, random_text(n, 80) if n % 2 else "BUY!! " * 80) for n in range(60)]
    label_rows = [
        *((n, n % 2) for n in range(60)),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (99, 0),
        (60, 0),
    ]
    model = fit_quality_model(
        make_corpus(spark, [*examples, examples[0], (60, None), (None, "a")]),
        labels(spark, label_rows),
    )
    texts = [
        None,
        "",
        " \n",
        "\0",
        random_text(99, 80),
        random_text(99, 80),
        random_text(0, 80) + " BUY!!" * 100_000,
    ]
    docs_df = with_conflicting_columns(
        make_corpus(
            spark, [(n, text, "x") for n, text in enumerate(texts)], "score string"
        )
    )
    scored_df = score_quality(docs_df, model)
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert scores[0] == scores[1] == scores[2] and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[4] == scores[5] > 0.5 > scores[6]
    assert has_clashing_columns(scored_df)


def test_training_sample_is_bounded_and_deterministic(spark):
    docs_df = make_corpus(spark, [(n, random_text(n, 5 + n)) for n in range(99)])
    labels_df = labels(spark, [(n, 1) for n in range(99)])
    first_model = fit_quality_model(docs_df, labels_df, sample_size=9)
    second_model = fit_quality_model(docs_df.coalesce(1), labels_df, sample_size=9)
    assert first_model.intercept == np.log(10)
    assert np.array_equal(first_model.terms[0].edges, second_model.terms[0].edges)


def test_empty_tables(spark):
    model = fit_quality_model(make_corpus(spark, []), labels(spark, []))
    assert score_quality(make_corpus(spark, [(1, "text")]), model).first().score == 0.5
    assert score_quality(make_corpus(spark, []), model).collect() == []
