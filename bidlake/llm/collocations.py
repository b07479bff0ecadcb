"""Collocation extraction from exact, corpus-wide n-gram counts.

Each task splits its texts into shards of bounded size, dictionary-encodes each shard's words, and enumerates its
n-grams with an FM-index. Counts are summed across shards before rare phrases are filtered out. Texts are not shuffled
and nothing is broadcast, not even a vocabulary, so the job tolerates arbitrary skew by language or phrase.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    explode,
    expr,
    greatest,
    ifnull,
    lit,
    octet_length,
    posexplode,
    replace,
    sequence,
    struct,
    when,
)

from bidlake.llm.documents import release_memory, text_bytes
from bidlake.llm.fm_index import SEPARATOR_ID, LEFT, FMIndex, stable_argsort
from bidlake.llm.language import UNDETERMINED
from bidlake.llm.packed_counts import (
    BLOCKS_SCHEMA,
    COUNTS_SCHEMA,
    aggregate_counts,
    plan_fan_outs,
    pack_counts,
)
from bidlake.operators.ordered import with_sliced_window_measures, long_row_number
from bidlake.operators.skew import find_hot_keys, salted_lookup_join
from bidlake.storage.scratch import materialize

# Bytes of text per FM-index. The index needs roughly 30 times this much memory.
SHARD_BYTES = 6 << 20
MAX_SCORE = 1_000_000

# Phrases never span these delimiters. Normalisation maps them to line feeds, tabs to spaces, and A-Z to lowercase.
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    b"\t" + _SEGMENT_DELIMITERS, b" " + b"\n" * len(_SEGMENT_DELIMITERS)
).lower()

_Shard = dict[bytes, list[bytes]]
"""Normalised texts keyed by language."""


def count_phrases(
    docs_df: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Count the phrases of up to ``max_words`` words in each language, keeping those that reach ``min_count``.

    The result has columns ``lang``, ``phrase``, ``count`` and ``words``. Texts are ASCII-lowercased, split into
    segments at ``. , ; : ! ?`` and line breaks, and tokenised on spaces and tabs. Phrases may overlap but never span
    segments. The count of the empty phrase is the language's total word count.

    A null ``lang`` becomes ``und``, null and empty texts have no words, and duplicate rows are all counted. Texts are
    never truncated. Other columns are ignored regardless of name, and empty input returns an empty result.
    """
    if max_words < 1 or min_count < 1:
        raise ValueError("max_words and min_count must be positive.")
    texts_df = docs_df.select(
        ifnull("lang", lit(UNDETERMINED)).cast("binary").alias("lang"), text_bytes()
    )
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    fan_outs = plan_fan_outs(
        max(
            math.ceil(total_bytes / shard_bytes),
            docs_df.sparkSession.sparkContext.defaultParallelism,
        )
    )
    count_partition = partial(
        _count_shards, max_words=max_words, shard_bytes=shard_bytes, buckets=fan_outs[0]
    )
    word_count = octet_length("phrase") - octet_length(replace("phrase", lit(" "))) + 1
    counts_df = aggregate_counts(
        texts_df.mapInArrow(count_partition, BLOCKS_SCHEMA), fan_outs, min_count
    )
    return materialize(
        counts_df.withColumn(
            "words", when(col("phrase") == "", 0).otherwise(word_count)
        )
    )


def score_phrases(counts_df: DataFrame) -> DataFrame:
    """Compute an association score for every multi-word phrase in the output of :func:`count_phrases`.

    Each split point (``cut``) gives a prefix and a suffix that occur ``left_count`` and ``right_count`` times. Its score
    is the floor of ``MAX_SCORE * count ** 2 / (left_count * right_count)``, computed exactly. A phrase's ``score`` is the
    minimum over its splits, with ties going to the first. ``left_extension`` and ``right_extension`` are the highest
    counts among phrases in ``counts_df`` that extend it by one word on that side, or 0 if there are none.
    """
    multiword_df = counts_df.filter("words > 1")
    splits_df = multiword_df.withColumn(
        "cut", explode(sequence(lit(1), col("words") - 1))
    )
    prefix_and_suffix = expr(
        "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - words))"
    )
    parts_df = splits_df.select(
        "*", posexplode(prefix_and_suffix).alias("side", "part")
    )
    lookup_df = counts_df.select(
        "lang", col("phrase").alias("part"), col("count").alias("part_count")
    )
    part_counts_df = salted_lookup_join(
        parts_df, lookup_df, find_hot_keys(parts_df, "lang", "part"), "left"
    )
    # An n-gram is a right extension of its first n-1 words and a left extension of its last n-1 words.
    extensions_df = parts_df.filter(
        "words > 2 AND cut = if(side = 0, words - 1, 1)"
    ).select(
        "lang",
        col("part").alias("phrase"),
        lit(1).alias("cut"),
        "side",
        col("count").alias("extension"),
    )
    split_stats_df = (
        part_counts_df.drop("part")
        .unionByName(extensions_df, allowMissingColumns=True)
        .repartition("lang", "phrase")
        .groupBy("lang", "phrase", "cut")
        .agg(
            F.max("count").alias("count"),
            _max_for_side(0, "part_count").alias("left_count"),
            _max_for_side(1, "part_count").alias("right_count"),
            _max_for_side(1, "extension").alias("left_extension"),
            _max_for_side(0, "extension").alias("right_extension"),
        )
    )
    score = call_function(
        "div",
        _decimal_product("count", "count") * MAX_SCORE,
        _decimal_product("left_count", "right_count"),
    )
    min_score_split = F.min(
        struct(score.alias("score"), "cut", "left_count", "right_count")
    ).alias("weakest")
    metric_cols = ["count", "left_extension", "right_extension"]
    scored_df = split_stats_df.groupBy("lang", "phrase").agg(
        min_score_split, *(F.max(name).alias(name) for name in metric_cols)
    )
    return scored_df.select("lang", "phrase", "weakest.*", *metric_cols)


def top_collocations(
    counts_df: DataFrame, top: int = 2000, nested_percent: int = 50
) -> DataFrame:
    """Return each language's ``top`` rows from :func:`score_phrases`, with a 1-based ``rank`` and its ``total_words``.

    A phrase is excluded if one longer phrase accounts for at least ``nested_percent`` percent of its occurrences, as
    with the fragment "of the united". The rest are ranked by descending score, descending count, then byte order.
    """
    # One-word extensions suffice: any longer containing phrase includes one, which is at least as frequent.
    is_nested = 100 * greatest(
        "left_extension", "right_extension"
    ) >= nested_percent * col("count")
    candidates_df = materialize(score_phrases(counts_df).filter(~is_nested))
    ranked_df = with_sliced_window_measures(
        candidates_df,
        ["lang"],
        [desc("score"), desc("count"), "phrase"],
        {"rank": long_row_number()},
    )
    totals_df = counts_df.filter("words = 0").select(
        "lang", col("count").alias("total_words")
    )
    return ranked_df.filter(col("rank") <= top).join(totals_df, "lang")


def _max_for_side(side: int, column: str) -> Column:
    return ifnull(F.max(when(col("side") == side, col(column))), lit(0))


def _decimal_product(left_col: str, right_col: str) -> Column:
    return col(left_col).cast("decimal(19,0)") * col(right_col).cast("decimal(19,0)")


def _count_shards(
    batches: Iterator[pa.RecordBatch], max_words: int, shard_bytes: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for shard, overlaps in _split_into_shards(batches, max_words - 1, shard_bytes):
        counts = pa.concat_tables(
            [
                _count_shard_phrases(shard, max_words, 1),
                _count_shard_phrases(overlaps, max_words, -1),
            ]
        )
        yield from pack_counts(counts, buckets).to_batches()
        del counts
        release_memory()


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], overlap_words: int, shard_bytes: int
) -> Iterator[tuple[_Shard, _Shard]]:
    """Yield shards of about ``shard_bytes`` bytes, each paired with its overlap with the next shard.

    When a text is split, the words just after the boundary go into both shards so that no phrase is lost.
    """
    overlap_pattern = re.compile(rb"[^ \n]*+((?: ++[^ \n]++){0,%d})" % overlap_words)
    shard = defaultdict(list)
    remaining_bytes = shard_bytes
    for batch in batches:
        for lang, text_scalar in zip(batch["lang"].to_pylist(), batch["text"]):
            text = (text_scalar.as_py() or b"").translate(_NORMALIZATION_TABLE)
            start = 0
            while len(text) - start >= remaining_bytes:
                overlap = overlap_pattern.match(text, start + remaining_bytes)
                shard[lang].append(text[start : overlap.end()])
                yield shard, {lang: [overlap[1]]}
                shard = defaultdict(list)
                remaining_bytes = shard_bytes
                start = overlap.start(1)
            shard[lang].append(text[start:])
            remaining_bytes = max(remaining_bytes - (len(text) - start) - 1, 1)
    yield shard, {}


def _count_shard_phrases(shard: _Shard, max_words: int, sign: int) -> pa.Table:
    """Count all phrases in a shard and multiply the counts by ``sign``. Each language has its own word ID range."""
    if not shard:
        return COUNTS_SCHEMA.empty_table()
    ids_by_lang = []
    vocabularies = [pa.array([b""])]
    first_id = SEPARATOR_ID + 1
    for texts in shard.values():
        word_ids, vocabulary = _encode_words(texts, first_id)
        ids_by_lang.append(word_ids)
        vocabularies.append(vocabulary)
        first_id += len(vocabulary)
    words = pa.concat_arrays(vocabularies)
    langs = pa.array(list(shard), pa.binary())
    lang_index_by_word = np.repeat(
        np.arange(-1, len(shard), dtype=np.int32),
        [len(vocab) for vocab in vocabularies],
    )
    totals = [
        sign * np.count_nonzero(word_ids != SEPARATOR_ID) for word_ids in ids_by_lang
    ]
    tables = [
        pa.table([langs, pa.repeat(b"", len(langs)), totals], schema=COUNTS_SCHEMA)
    ]
    for ngrams in FMIndex(np.concatenate(ids_by_lang), max_words).grams():
        sorted_ngrams = ngrams.take(stable_argsort(ngrams.starts[LEFT]))
        phrases = pc.binary_join_element_wise(
            *(words.take(column) for column in sorted_ngrams.words), b" "
        )
        columns = [
            langs.take(lang_index_by_word.take(sorted_ngrams.words[0])),
            phrases,
            sign * sorted_ngrams.counts.astype(np.int64),
        ]
        tables.append(pa.table(columns, schema=COUNTS_SCHEMA))
    return pa.concat_tables(tables)


def _encode_words(texts: list[bytes], first_id: int) -> tuple[np.ndarray, pa.Array]:
    """Return the texts as word IDs, with a separator after each segment, and the vocabulary starting at ``first_id``."""
    joined = b"\n".join([*texts, b""]).replace(b"\n", b" \n ")
    tokens = pc.split_pattern(pa.array([joined]), b" ").flatten().dictionary_encode()
    word_ids = np.arange(first_id, first_id + len(tokens.dictionary), dtype=np.int32)
    word_ids[pc.equal(tokens.dictionary, b"\n").to_numpy(False)] = SEPARATOR_ID
    token_indices = tokens.indices.to_numpy()
    return (
        word_ids.take(
            token_indices[
                pc.binary_length(tokens.dictionary).to_numpy().take(token_indices) > 0
            ]
        ),
        tokens.dictionary,
    )
