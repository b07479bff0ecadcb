"""Scores text quality with an additive model over surface features.

The model is fitted on a bounded sample of labelled documents, and only their features are collected to the driver.
Scoring extracts features from each full text and sums table lookups one batch at a time, with no shuffle.
"""

import operator
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from bidlake.llm.additive import AdditiveModel, fit_additive
from bidlake.llm.characters import all_characters, code_points
from bidlake.llm.documents import decode_texts, text_bytes
from bidlake.llm.sampling import sample_by_hash
from bidlake.storage.scratch import materialize

FEATURES = (
    "log_words",
    "mean_word_length",
    "words_per_line",
    "symbol_share",
    "lower_case_share",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "distinct_line_share",
    "finished_line_share",
)

_SYMBOL, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SPACE = range(6)
# Punctuation used in ordinary prose; any other mark counts as a symbol.
_PUNCTUATION_MARKS = ".,;:?'\"()-’“”。，"
_LINE_ENDINGS = tuple('.!?"”。')
# A text split into words takes twenty times its size in memory, so split at most this many characters at a time.
_PIECE_CHARACTERS = 1 << 20


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 50_000
) -> AdditiveModel:
    """Fit the model on at most ``sample_size`` documents whose ``quality`` in ``labels`` is 0 or 1.

    Sampling is deterministic, based on a hash of ``doc_id``. Other labels and null ids are ignored, duplicate rows
    count once, and conflicting labels both count. With no labelled documents, every score is 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality")
    matched_labels = valid_labels.join(
        docs.select("doc_id"), "doc_id", "semi"
    ).distinct()
    sampled_labels = sample_by_hash(
        materialize(matched_labels), sample_size, "doc_id", "quality"
    )
    features_col = _apply_feature_udf(
        "array<double>", lambda matrix: pa.array(list(matrix), pa.list_(pa.float64()))
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", features_col.alias("features"))
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id", "quality", "features")
        .limit(sample_size)
        .toArrow()
    )
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive(feature_matrix, sample["quality"].to_numpy())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add a ``score`` to every row, including duplicates: the probability that its full text has label 1.

    Null text is scored as empty text, whose features are all zero. Identical texts get identical scores. An existing
    ``score`` column is replaced, all other columns are preserved, and empty input returns no rows.
    """
    return docs.withColumn(
        "score",
        _apply_feature_udf(
            "double", lambda matrix: pa.array(model.probabilities(matrix))
        ),
    )


def _apply_feature_udf(
    result_type: str, transform: Callable[[np.ndarray], pa.Array]
) -> Column:
    """Return a column that applies ``transform`` to the :data:`FEATURES` matrix of each batch of texts."""

    @arrow_udf(result_type)
    def feature_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        char_classes = _build_char_class_table()
        for texts in batches:
            yield transform(
                np.array(
                    [
                        _extract_features(text, char_classes)
                        for text in decode_texts(texts)
                    ]
                ).reshape(-1, len(FEATURES))
            )

    return feature_udf(text_bytes())


def _build_char_class_table() -> np.ndarray:
    characters = all_characters()
    predicates = (
        np.strings.isupper,
        np.strings.isalpha,
        np.strings.isdigit,
        np.strings.isspace,
    )
    char_classes = np.select(
        [predicate(characters) for predicate in predicates],
        [_UPPER, _LOWER, _DIGIT, _SPACE],
        _SYMBOL,
    ).astype(np.uint8)
    char_classes[code_points(_PUNCTUATION_MARKS)] = _PUNCTUATION
    return char_classes


def _extract_features(text: str, char_classes: np.ndarray) -> list[float]:
    """Return a text's feature vector. Very long texts are chunked and their features averaged, weighted by word count."""
    starts = range(0, len(text) or 1, _PIECE_CHARACTERS)
    chunk_features = [
        _extract_chunk_features(text[start : start + _PIECE_CHARACTERS], char_classes)
        for start in starts
    ]
    non_empty = [
        features for features in chunk_features if any(features)
    ] or chunk_features[:1]
    if len(non_empty) == 1:
        return non_empty[0]
    word_counts = np.exp([features[0] for features in non_empty])
    return [
        np.log(word_counts.sum()),
        *np.average(non_empty, axis=0, weights=word_counts)[1:],
    ]


def _extract_chunk_features(text: str, char_classes: np.ndarray) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    class_counts = np.bincount(
        char_classes.take(code_points(text)), minlength=_SPACE + 1
    )[:_SPACE]
    non_space_count = max(class_counts.sum(), 1)
    word_counts = Counter(words)
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    return [
        np.log(len(words)),
        non_space_count / len(words),
        len(words) / len(lines),
        *class_counts / non_space_count,
        sum(count for word, count in word_counts.items() if 2 <= len(word) <= 3)
        / len(words),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        len(set(lines)) / len(lines),
        sum(line.endswith(_LINE_ENDINGS) for line in lines) / len(lines),
    ]
