"""Language identification using multinomial naive Bayes over hashed character n-grams.

Each task counts the n-grams in its labelled texts, and Spark aggregates the partial counts. The result is a matrix of
log probabilities whose size is independent of the corpus size. It is broadcast and multiplied by the sparse n-gram
counts of each batch of texts, so prediction needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from bidlake.errors import NoTrainingDataError
from bidlake.llm.characters import (
    GAP,
    CharacterStream,
    build_folding_table,
    ngram_hashes,
)
from bidlake.llm.documents import (
    decode_texts,
    split_batches,
    unique_column_name,
    text_bytes,
)

UNDETERMINED = "und"
# Limits the size of the broadcast matrix, which takes 1 MB per language.
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_SMOOTHING = 0.1
# Number of languages whose counts a task buffers before flushing.
_LANGUAGE_BATCH_SIZE = 32


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Priors and probabilities have one row per language, in code point order."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    seen: np.ndarray
    """Mask of the hash buckets that received at least one n-gram during training."""


def fit_language_model(
    docs: DataFrame, most_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Fit the classifier on the full ``text`` of every row with a ``lang`` label. Rows are not deduplicated.

    Rows with a null in either column, or labelled ``und``, are ignored. If none remain, the model has no
    languages. Raises ``ValueError`` if there are more than ``most_languages`` distinct labels.
    """
    labelled = docs.filter(col("text").isNotNull() & (col("lang") != UNDETERMINED))
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(most_languages + 1).collect()
    )
    if len(doc_counts) > most_languages:
        raise ValueError(
            f"The column lang has more than {most_languages} different values."
        )
    languages = tuple(sorted(doc_counts))
    counts = np.zeros((len(languages), _NUM_BUCKETS), np.float32)
    bucket_counts = (
        labelled.select("lang", text_bytes())
        .mapInArrow(_count_ngrams, "lang string, bucket int, count long")
        .groupBy("lang", "bucket")
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    rows = pc.index_in(
        bucket_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[rows, bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    totals = counts.sum(axis=1, keepdims=True) + _SMOOTHING * _NUM_BUCKETS
    priors = np.array([doc_counts[language] for language in languages]) / max(
        sum(doc_counts.values()), 1
    )
    return LanguageModel(
        languages,
        np.log(priors),
        np.log((counts + _SMOOTHING) / totals),
        counts.any(axis=0),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and a confidence ``score`` from 0 to 1.

    The score is that language's probability times the fraction of the text's n-grams seen in training, so unknown
    scripts score low. Ties resolve to the first language. Texts that are null or have no letters get ``und`` with
    score 0, as do all texts if the model has no languages. All rows are returned, including duplicates, and empty
    input returns no rows. Existing columns with those two names are overwritten, and all others are preserved.
    """
    prediction_col = unique_column_name(docs, "language")
    return (
        docs.withColumn(prediction_col, _predict_language(docs.sparkSession, model))
        .withColumns(
            {
                "lang_pred": col(prediction_col).lang_pred,
                "score": col(prediction_col).score,
            }
        )
        .drop(prediction_col)
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows that :func:`identify_languages` assigns to ``languages`` (default: any) with at least ``min_score``.

    Rows are returned unchanged. To avoid silently dropping data for lack of labels, raises ``NoTrainingDataError`` if
    any text contains letters and the model has no languages or is missing a requested one.
    """
    target_languages = list(languages or model.languages)
    missing_languages = sorted(set(target_languages) - set(model.languages))
    if (missing_languages or not target_languages) and not docs.filter(
        col("text").rlike(r"\p{L}")
    ).isEmpty():
        raise NoTrainingDataError(
            f"No text is labelled with {' or '.join(missing_languages) or 'a language'}."
        )
    prediction = _predict_language(docs.sparkSession, model)
    return docs.filter(
        prediction.lang_pred.isin(target_languages) & (prediction.score >= min_score)
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_matrix = spark.sparkContext.broadcast(
        np.vstack([model.log_probabilities, model.seen.astype(np.float32)])
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    log_priors = model.log_priors

    @arrow_udf("lang_pred string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        folding_table = build_folding_table(keep_digits=False)
        for texts in split_batches(batches):
            label_indices, scores = _classify(
                decode_texts(texts), folding_table, broadcast_matrix.value, log_priors
            )
            yield pa.StructArray.from_arrays(
                [labels.take(label_indices), pa.array(scores)], ["lang_pred", "score"]
            )

    return predict(text_bytes())


def _classify(
    texts: Sequence[str], table: np.ndarray, matrix: np.ndarray, log_priors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's predicted language index and score. The index is ``len(log_priors)`` if undetermined."""
    if not len(log_priors):
        return np.zeros(len(texts), np.int64), np.zeros(len(texts))
    sums = np.zeros((len(matrix), len(texts)))
    char_counts = np.zeros(len(texts))
    for rows, buckets in _iter_ngram_buckets(texts, table):
        # Each text's n-grams are contiguous, so they form a compressed sparse row (CSR) matrix of ones.
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        char_counts[rows[starts]] += np.diff(starts, append=len(rows))
        for weights, total in zip(matrix, sums):
            total[rows[starts]] += np.add.reduceat(
                weights.take(buckets).sum(axis=0), starts, dtype=np.float64
            )
    # Each character ends one n-gram of every length, so divide to correct for overcounting its evidence.
    logits = log_priors[:, None] + sums[:-1] / _MAX_NGRAM_LENGTH
    probability = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
    seen_fraction = sums[-1] / (char_counts * _MAX_NGRAM_LENGTH)
    # A text without letters is folded to a single space.
    has_letters = char_counts > 1
    return (
        np.where(has_letters, logits.argmax(axis=0), len(log_priors)),
        has_letters * probability * seen_fraction,
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    folding_table = build_folding_table(keep_digits=False)
    counts = defaultdict(lambda: np.zeros(_NUM_BUCKETS, np.int64))

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while counts:
            language, bucket_counts = counts.popitem()
            buckets = np.flatnonzero(bucket_counts).astype(np.int32)
            columns = [
                pa.repeat(language, len(buckets)),
                buckets,
                bucket_counts[buckets],
            ]
            yield pa.record_batch(columns, ["lang", "bucket", "count"])

    for batch in split_batches(batches):
        for language in pc.unique(batch["lang"]):
            texts = decode_texts(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            for _, buckets in _iter_ngram_buckets(texts, folding_table):
                counts[language.as_py()] += np.bincount(
                    buckets.ravel(), minlength=_NUM_BUCKETS
                )
            if len(counts) >= _LANGUAGE_BATCH_SIZE:
                yield from flush_counts()
    yield from flush_counts()


def _iter_ngram_buckets(
    texts: Sequence[str], table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per block, each character's row index and the hash buckets of the n-grams ending at it, one per length."""
    context_size = _MAX_NGRAM_LENGTH - 1
    for block in CharacterStream(texts, table, gap=context_size).blocks(
        overlap=context_size
    ):
        positions = np.flatnonzero(block.codes[context_size:] != GAP)
        hashes_by_length = enumerate(ngram_hashes(block.codes, _MAX_NGRAM_LENGTH))
        hashes = [
            grams[context_size - prefix_length :].take(positions)
            for prefix_length, grams in hashes_by_length
        ]
        yield block.rows[context_size:].take(positions), (
            np.stack(hashes) >> (32 - _BUCKET_BITS)
        ).astype(np.intp)
