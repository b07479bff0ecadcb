import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from bidlake.errors import NoTrainingDataError
from bidlake.llm import characters, documents
from bidlake.llm.documents import fold_id, load
from bidlake.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from bidlake.llm.queries import predicted_languages
from tests.llm.support import (
    make_corpus,
    has_clashing_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

ALPHABETS = {"latin": "abcdefg", "greek": "αβγδεζη"}
TRAINING_ROWS = [
    (n, random_text(n, 200, letters), name)
    for name, letters in ALPHABETS.items()
    for n in range(10)
]


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [(1, "xyz", None), (2, None, "other"), (3, "xyz", "und")]
    return fit_language_model(
        make_corpus(spark, [*TRAINING_ROWS, *ignored_rows], "lang string")
    )


def test_identifies_language_of_held_out_documents(spark, data_dir):
    docs = load(spark, data_dir, "documents").select("doc_id", "lang")
    rows = (
        predicted_languages(spark, data_dir)
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert (
        len(rows) > 100 and np.mean([row.lang_pred == row.lang for row in rows]) > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_case_rows(spark, model, monkeypatch):
    monkeypatch.setattr(documents, "_BYTES_AT_A_TIME", 10)
    # The last text switches language only after many blocks.
    long_text = random_text(0, 30_000, ALPHABETS["latin"]) + random_text(
        0, 60_000, ALPHABETS["greek"]
    )
    texts = [
        None,
        "",
        "12 ² ?!\0",
        "FACE BAD",
        "ΑΒΓ δεζ",
        "ΑΒΓ δεζ",
        "𠀀漢字仮名交じり文",
        long_text,
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [(None, text, "x") for text in texts], "score string")
    )
    predictions = {row.text: row for row in identify_languages(docs, model).collect()}
    assert model.languages == ("greek", "latin")
    assert [
        (predictions[text].lang_pred, predictions[text].score) for text in texts[:3]
    ] == [("und", 0)] * 3
    assert [predictions[text].lang_pred for text in (*texts[3:5], long_text)] == [
        "latin",
        "greek",
        "greek",
    ]
    assert (
        predictions[texts[6]].lang_pred != "und" and predictions[texts[6]].score < 0.2
    )
    filtered_df = filter_by_language(docs, model)
    assert to_multiset(filtered_df.select("text")) == to_multiset(
        zip([*texts[3:6], long_text])
    )
    assert filtered_df.columns == docs.columns and has_clashing_columns(filtered_df)


def test_counts_are_independent_of_partitioning_and_block_size(
    spark, model, monkeypatch
):
    monkeypatch.setattr(characters, "_BLOCK_CHARACTERS", 50)
    monkeypatch.setattr(documents, "_BYTES_AT_A_TIME", 3000)
    refitted_model = fit_language_model(
        make_corpus(spark, TRAINING_ROWS, "lang string").coalesce(1)
    )
    assert np.array_equal(refitted_model.log_probabilities, model.log_probabilities)


def test_breaks_ties_alphabetically(spark):
    docs = make_corpus(spark, [(1, "same", "b"), (2, "same", "a")], "lang string")
    assert to_multiset(
        identify_languages(docs, fit_language_model(docs)).select("lang_pred", "score")
    ) == to_multiset([("a", 0.5)] * 2)


def test_handles_empty_input(spark, model):
    empty_df = make_corpus(spark, [], "lang string")
    assert identify_languages(empty_df, model).collect() == []
    assert identify_languages(
        make_corpus(spark, [(1, "text")]), fit_language_model(empty_df)
    ).first()[2:] == ("und", 0)


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="different values"):
        fit_language_model(
            make_corpus(spark, TRAINING_ROWS, "lang string"), most_languages=1
        )


def test_filter_selects_requested_languages_and_rejects_untrained_ones(spark, model):
    docs = make_corpus(spark, TRAINING_ROWS, "lang string")
    assert to_multiset(
        filter_by_language(docs, model, languages=["greek"]).select("lang")
    ) == to_multiset([("greek",)] * 10)
    for fitted_model, languages in (
        (model, ["greek", "welsh"]),
        (fit_language_model(docs.limit(0)), None),
    ):
        with pytest.raises(NoTrainingDataError):
            filter_by_language(docs, fitted_model, languages=languages)


def test_scores_match_reference_naive_bayes(spark):
    def extract_ngrams(text):
        padded = f"### {text} "
        return [
            padded[end - size : end]
            for end in range(4, len(padded) + 1)
            for size in range(1, 5)
        ]

    training_rows = [(1, "abc cab", "x"), (2, "aab", "x"), (3, "bcd cb", "y")]
    texts = ["ab", "cb", "b c", "dz"]
    counts = {
        lang: Counter(
            g
            for _, text, label in training_rows
            if label == lang
            for g in extract_ngrams(text)
        )
        for lang in "xy"
    }
    model = fit_language_model(make_corpus(spark, training_rows, "lang string"))
    for row in identify_languages(
        make_corpus(spark, enumerate(texts)), model
    ).collect():
        scores = {
            lang: prior
            * math.prod(
                (lang_counts[ngram] + 0.1) / (lang_counts.total() + 0.1 * 2**18)
                for ngram in extract_ngrams(row.text)
            )
            ** 0.25
            for (lang, lang_counts), prior in zip(counts.items(), (2, 1))
        }
        vocab_coverage = np.mean(
            [ngram in counts["x"] + counts["y"] for ngram in extract_ngrams(row.text)]
        )
        assert row.lang_pred == max(scores, key=scores.get)
        assert row.score == pytest.approx(
            scores[row.lang_pred] / sum(scores.values()) * vocab_coverage, rel=1e-4
        )


def test_held_out_labels_do_not_affect_predictions(spark, data_dir, folder):
    relabelled = when(fold_id(5) == 0, "xx").otherwise(col("lang"))
    load(spark, data_dir, "documents").withColumn("lang", relabelled).write.parquet(
        (folder / "documents.parquet").path
    )
    actual_df, expected_df = (
        predicted_languages(spark, input_dir).drop("score")
        for input_dir in (folder.path, data_dir)
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)
