"""Scan documents for licence notices with a trained paragraph classifier. No Python runs on the executors.

A paragraph's features are the unigrams and bigrams it shares with known licence wording. One logistic regression
estimates the probability that it is a notice rather than ``unknown``, calibrated on fully held-out sentence templates.
One regression per family estimates the probability that the notice grants that family. A family is predicted when both
exceed the threshold, so a dual licence gets two labels. Template matching can confirm a prediction but never makes one.

The fitted weights form a small table, so scoring is a join and a sum. Raw text is not shuffled: paragraphs without
features are treated as ``unknown``, and the rest are reduced to their sparse features first.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_intersect,
    array_max,
    array_remove,
    array_sort,
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    exists,
    exp,
    explode,
    explode_outer,
    from_json,
    get,
    ifnull,
    inline,
    lit,
    log1p,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from bidlake.llm import license_wording as wording
from bidlake.llm.documents import document_key
from bidlake.llm.sampling import sample_by_hash
from bidlake.operators.batches import union_by_name
from bidlake.storage.location import Location
from bidlake.storage.scratch import materialize

UNKNOWN = "unknown"

# Split on a line break only after a sentence or before a blank line, so hard-wrapped notices stay intact.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?]\r\n)|[ \t\r]*+\n)\s*+"
# Keep Creative Commons modifiers in the same token, so CC BY does not match inside CC BY-NC.
_WORD_PATTERN = (
    r"[\p{L}\p{N}]++(?:-(?:nc|nd|sa|noncommercial|noderivatives|sharealike)\b)?"
)
# N-grams made up only of these words are not features. The last two mark the start and end of a paragraph.
_STOP_WORDS = "an and are as at be by for from in into is it of on or that this to was with ^ $".split()
# Licence names are masked for notice detection, so patterns learned for one licence generalize to all.
_MASK = "#"
_NAME_WORDS = sorted(
    set(re.findall(_WORD_PATTERN.replace(r"\p{L}\p{N}", "a-z0-9"), wording.all_names()))
    - {*_STOP_WORDS}
)
_CALIBRATION_SCALES = [tenths / 10 for tenths in range(3, 16)]
_CALIBRATION_SHIFTS = [quarters / 4 for quarters in range(-8, 9)]


@dataclass(frozen=True)
class LicenseModel:
    """A fitted licence classifier. Its weights cover only the built-in vocabulary and are small enough to broadcast."""

    families: Sequence[str]
    """Family names by class index. Index 0 is ``unknown``, but its logit is for *not* being unknown."""
    weights: DataFrame
    """One row per ``gram``, with its ``hash`` and its ``weights`` by class index."""
    intercepts: Sequence[float]
    templates: Sequence[Sequence[Sequence[str]]]
    """The n-grams of each confirmation template, by class index."""


def fit_license_model(docs: DataFrame, sample_size: int = 2000) -> LicenseModel:
    """Train the classifier on the built-in grants, mentions and denials, plus negatives sampled from ``docs``.

    Up to ``sample_size`` paragraphs are sampled as extra ``unknown`` examples, excluding any that match a multi-word
    template. ``docs`` may be empty.
    """
    spark = docs.sparkSession
    template_rows = wording.templates()
    families = [UNKNOWN, *sorted({family for family, _ in template_rows})]
    synthetic_df = _table(
        spark,
        wording.generate_examples(),
        "body string, notice boolean, families array<string>, held_out boolean",
    )
    templates_df = _table(spark, template_rows, "family string, body string")
    vocabulary = materialize(
        _build_vocabulary(
            synthetic_df.filter("NOT held_out")
            .select("body")
            .union(templates_df.select("body"))
        )
    )
    literal_grams = F.filter("grams", lambda gram: ~gram.rlike(f"[{_MASK}$^]"))
    template_grams = (
        _with_features(templates_df, ["family", "number"], vocabulary)
        .select("family", literal_grams)
        .collect()
    )
    templates = [
        sorted(_with_cues(grams for name, grams in template_grams if name == family))
        for family in families
    ]

    features_df = _with_features(
        synthetic_df, synthetic_df.drop("body").columns, vocabulary, keep_all=True
    )
    negatives_df = _sample_negative_paragraphs(
        docs,
        sample_size,
        vocabulary,
        [grams for _, grams in template_grams if len(grams) > 1],
    )
    # The training set is bounded in size, and a single sorted partition makes the fit deterministic.
    examples = materialize(
        union_by_name([features_df, negatives_df])
        .repartition(1)
        .sortWithinPartitions("number")
    )
    template_words = sorted(
        {gram for _, grams in template_grams for gram in grams if " " not in gram}
    )
    weights_by_gram = _fit_regressions(
        examples.filter("NOT held_out"), families, template_words
    )
    scale, shift = _calibrate(
        _with_logits(
            examples.filter("held_out"),
            ["number", "notice"],
            *_build_weight_table(spark, weights_by_gram),
        )
    )
    calibrated = {
        gram: [scale * first + (shift if not gram else 0), *rest]
        for gram, (first, *rest) in weights_by_gram.items()
    }
    weights, intercepts = _build_weight_table(spark, calibrated)
    return LicenseModel(
        families,
        materialize(vocabulary.join(weights, "gram", "left")),
        intercepts,
        templates,
    )


def save_license_model(model: LicenseModel, folder: Location) -> None:
    """Save the model to a new folder so later runs can reuse it without refitting."""
    model.weights.write.parquet((folder / "weights").path)
    (folder / "model.json").write_text(
        json.dumps([model.families, model.intercepts, model.templates])
    )


def load_license_model(folder: Location) -> LicenseModel:
    """Load a model saved by :func:`save_license_model`."""
    families, intercepts, templates = json.loads((folder / "model.json").read_text())
    return LicenseModel(
        families,
        folder.spark.read.parquet((folder / "weights").path),
        intercepts,
        templates,
    )


def find_notices(
    docs: DataFrame,
    model: LicenseModel,
    threshold: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Detect licence notices and return one row per notice paragraph and predicted family.

    The notice and family probabilities must each exceed ``threshold``. The output columns are ``doc_id``,
    ``paragraph`` (zero-based index), ``family``, ``probability`` (joint probability of notice and family), ``notice``
    (notice probability alone), ``similarity`` (fraction of the family's best-matching template found in the paragraph)
    and ``confirmed`` (whether the similarity reaches ``min_similarity``).

    A notice with no predicted family, such as one for an unlisted licence, produces one unconfirmed row with family
    ``unknown``. Texts are not truncated. Null and empty texts produce no rows, duplicate rows are reported once, and
    null ids are preserved.
    """
    keys, label = ["key", "paragraph"], col("label")
    features_df = _with_features(
        _split_paragraphs(docs), keys, model.weights.select("hash", "gram")
    )
    notice_prob = _sigmoid(get("logits", 0))

    def family_prob(label: Column) -> Column:
        return when(label == 0, 1).otherwise(_sigmoid(get("logits", label)))

    predicted_labels = F.filter(
        sequence(lit(1), lit(len(model.families) - 1)),
        lambda i: family_prob(i) > threshold,
    )
    similarity = _max_template_coverage(
        get(_json_literal(model.templates, "array<array<array<string>>>"), label)
    )
    return (
        _with_logits(features_df, keys, model.weights, model.intercepts)
        .filter(notice_prob > threshold)
        .withColumn("label", explode_outer(predicted_labels))
        .fillna(0, "label")
        .select(
            "key.doc_id",
            "paragraph",
            get(lit(list(model.families)), label).alias("family"),
            (notice_prob * family_prob(label)).alias("probability"),
            notice_prob.alias("notice"),
            similarity.alias("similarity"),
            ifnull(similarity >= min_similarity, lit(False)).alias("confirmed"),
        )
    )


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Aggregate the results of :func:`find_notices` to one row per ``doc_id``, including a null id.

    ``licenses`` is the sorted list of confirmed families. ``license`` and ``probability`` describe the most probable
    one, with ties broken alphabetically. If none is confirmed, as for null or empty text, these columns are empty,
    ``unknown`` and null respectively. ``unidentified`` flags documents with a notice whose family is unknown or
    unconfirmed. Texts are not truncated, other columns are ignored, and empty input produces no rows.
    """
    confirmed = col("confirmed")
    best_match = F.min(
        when(confirmed, struct((-col("probability")).alias("doubt"), "family"))
    )
    return (
        union_by_name([find_notices(docs, model), docs.select("doc_id")])
        .groupBy("doc_id")
        .agg(
            ifnull(best_match.family, lit(UNKNOWN)).alias("license"),
            (-best_match.doubt).alias("probability"),
            array_sort(collect_set(when(confirmed, col("family")))).alias("licenses"),
            (count_if(~confirmed) > 0).alias("unidentified"),
        )
    )


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    keyed_df = docs.select(document_key().alias("key"), "text")
    return keyed_df.select(
        "key",
        posexplode(split("text", _PARAGRAPH_BREAK_PATTERN)).alias("paragraph", "body"),
    )


def _extract_bigrams(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tokenize ``body`` into ``(word, next)`` rows, dropping "the" and "a" and adding start and end markers."""
    words = array_remove(
        array_remove(regexp_extract_all(lower("body"), lit(_WORD_PATTERN), 0), "the"),
        "a",
    )
    return (
        df.select(*keys, concat(lit(["^"]), words, lit(["$"])).alias("words"))
        .select(*keys, "words", posexplode_outer("words").alias("place", "word"))
        .select(*keys, "word", get("words", col("place") + 1).alias("next"))
    )


def _ngram_columns() -> list[list[Column]]:
    """Return the columns of each n-gram starting at ``word``: unigram, bigram, and bigram with licence names masked."""
    bigram = [col("word"), col("next")]
    return [
        bigram[:1],
        bigram,
        [when(word.isin(_NAME_WORDS), _MASK).otherwise(word) for word in bigram],
    ]


def _build_vocabulary(df: DataFrame) -> DataFrame:
    grams = (
        struct(xxhash64(*cols).alias("hash"), concat_ws(" ", *cols).alias("gram"))
        for cols in _ngram_columns()
    )
    has_content_word = exists(split("gram", " "), lambda word: ~word.isin(_STOP_WORDS))
    return (
        _extract_bigrams(df, [])
        .select(inline(array(*grams)))
        .distinct()
        .filter(has_content_word)
    )


def _with_features(
    df: DataFrame, keys: Sequence[str], vocabulary: DataFrame, keep_all: bool = False
) -> DataFrame:
    """Collect the in-vocabulary ``grams`` of each ``body``. Rows with none are dropped unless ``keep_all`` is set."""
    hashes = explode(array(*(xxhash64(*cols) for cols in _ngram_columns()))).alias(
        "hash"
    )
    return (
        _extract_bigrams(df, keys)
        .select(*keys, hashes)
        .join(broadcast(vocabulary), "hash", "left" if keep_all else "inner")
        .groupBy(*keys)
        .agg(array_sort(collect_set("gram")).alias("grams"))
    )


def _json_literal(value: Sequence, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a small DataFrame from local rows, indexed by ``number``, that can be read without Python workers."""
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(column_names, row)) for row in rows])
    # Reference a column to prevent constant folding, which would embed the parsed table in the plan and its output.
    parsed = from_json(when(col("id") == 0, rows_json), f"array<struct<{schema}>>")
    indexed_df = spark.range(1, numPartitions=1).select(posexplode(parsed))
    return materialize(
        indexed_df.select(col("pos").cast("long").alias("number"), "col.*")
    )


def _with_cues(templates: Iterable[list[str]]) -> Iterator[list[str]]:
    for grams in templates:
        is_ambiguous = set(grams) <= set(wording.AMBIGUOUS_WORDS)
        yield from ([*grams, cue] for cue in wording.CUES) if is_ambiguous else [grams]


def _max_template_coverage(templates: Column) -> Column:
    """Return the highest fraction of any template's n-grams found in ``grams``."""
    return array_max(
        transform(templates, lambda t: size(array_intersect(t, "grams")) / size(t))
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


def _sample_negative_paragraphs(
    docs: DataFrame,
    sample_size: int,
    vocabulary: DataFrame,
    templates: Sequence[Sequence[str]],
) -> DataFrame:
    sampled_docs = sample_by_hash(
        docs.select("doc_id", "text"), sample_size // 10, "doc_id", "text"
    )
    paragraphs = (
        _split_paragraphs(sampled_docs)
        .withColumn("number", xxhash64("key", "paragraph"))
        .orderBy("number")
        .limit(sample_size)
    )
    features_df = _with_features(paragraphs, ["number"], vocabulary, keep_all=True)
    negatives_df = features_df.filter(
        _max_template_coverage(_json_literal(templates, "array<array<string>>")) < 1
    )
    return negatives_df.withColumns(dict.fromkeys(["notice", "held_out"], lit(False)))


def _fit_regressions(
    examples: DataFrame, families: Sequence[str], template_words: Sequence[str]
) -> dict[str, list[float]]:
    """Fit the regressions and return each n-gram's weights by class index, with the intercepts under the key ``""``.

    The classes have disjoint features, so all regressions are fitted as a single model. The family regressions train
    only on notices, using the n-grams that contain one of ``template_words``.
    """

    def contains_any(gram: Column, words: Sequence[str]) -> Column:
        return exists(split(gram, " "), lambda word: word.isin(words))

    label = col("label")
    grams = array_append(when(label == 0, col("masked")).otherwise(col("naming")), "")
    train_df = materialize(
        examples.withColumn(
            "naming", F.filter("grams", lambda gram: contains_any(gram, template_words))
        )
        .withColumn(
            "masked", F.filter("grams", lambda gram: ~contains_any(gram, _NAME_WORDS))
        )
        .withColumn(
            "label",
            explode(sequence(lit(0), col("notice").cast("int") * (len(families) - 1))),
        )
        .select(
            transform(grams, lambda gram: concat_ws(":", label, gram)).alias("terms"),
            when(label == 0, col("notice"))
            .otherwise(array_contains("families", get(lit(families), label)))
            .cast("int")
            .alias("truth"),
        )
    )
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", binary=True
    ).fit(train_df)
    regression = LogisticRegression(labelCol="truth", regParam=1e-5, maxIter=40)
    model = regression.setParams(fitIntercept=False, standardization=False).fit(
        vectorizer.transform(train_df)
    )
    weights = defaultdict(lambda: [0.0] * len(families))
    for term, weight in zip(
        vectorizer.vocabulary, model.coefficients.toArray().tolist()
    ):
        class_index, gram = term.split(":")
        weights[gram][int(class_index)] = round(weight, 4)
    return weights


def _build_weight_table(
    spark: SparkSession, weights_by_gram: Mapping[str, list[float]]
) -> tuple[DataFrame, list[float]]:
    return (
        _table(
            spark, weights_by_gram.items(), "gram string, weights array<double>"
        ).drop("number"),
        weights_by_gram[""],
    )


def _with_logits(
    features_df: DataFrame,
    keys: Sequence[str],
    weights: DataFrame,
    intercepts: Sequence[float],
) -> DataFrame:
    """Add per-class ``logits`` alongside ``grams``. The input is already grouped by ``keys``, which avoids a shuffle."""
    logits = (
        ifnull(F.sum(get("weights", label)), lit(0.0)) + intercept
        for label, intercept in enumerate(intercepts)
    )
    return (
        features_df.select(*keys, explode_outer("grams").alias("gram"))
        .join(broadcast(weights), "gram", "left")
        .groupBy(*keys)
        .agg(collect_list("gram").alias("grams"), array(*logits).alias("logits"))
    )


def _calibrate(held_out_df: DataFrame) -> tuple[float, float]:
    """Grid-search for the scale and shift of the notice logit that minimize log loss on the held-out examples."""
    grid_df = held_out_df.withColumn(
        "scale", explode(lit(_CALIBRATION_SCALES))
    ).withColumn("shift", explode(lit(_CALIBRATION_SHIFTS)))
    logit = get("logits", 0) * col("scale") + col("shift")
    loss = log1p(exp(when(col("notice"), -logit).otherwise(logit)))
    return (
        grid_df.groupBy("scale", "shift")
        .agg(avg(loss).alias("loss"))
        .orderBy("loss", "scale", "shift")
        .first()[:2]
    )
