"""Mixes sources to target weights by systematic sampling, with DataFrame functions only.

Each source's documents are sorted by size. A running sum of their expected copy counts starts at a random
offset, and a document is sampled once for each integer boundary that its contribution crosses. Each document
therefore gets its expected count rounded up or down, and the source misses its target by less than its largest
document. The running sums are computed in slices, so that no source has to fit into one task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    get,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from bidlake.llm.documents import document_key
from bidlake.operators.ordered import (
    with_sliced_window_measures,
    long_row_number,
    running_sum,
)
from bidlake.operators.skew import (
    find_hot_keys_by_count,
    null_safe_join,
    salted_lookup_join,
)
from bidlake.storage.scratch import materialize

# Expected copy counts use fixed point with this many fractional bits, so sums do not depend on the slicing.
_DECIMAL_PLACES = 24


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weights``, in code point order with null last."""
    sources = docs.select("source").distinct()
    numbered = with_sliced_window_measures(
        sources, [], [asc_nulls_last("source")], {"number": long_row_number()}
    )
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source",
        get(lit([float(weight) for weight in weights]), weight_index).alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix, given a ``weight`` for each ``source``.

    The mix holds ``share`` times the corpus word count. Each source's target is capped at ``max_repeats`` times
    its size; the excess is redistributed by weight. Returns ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, the source's ``target`` and ``copies``. The plan is deterministic for a given seed.

    Null is treated as a regular source, and null text has no words. A source with no words or no positive weight
    gets no copies, and duplicate weights for a source are summed. Every row is sampled and returned separately,
    including duplicate rows and duplicate or null ids. Texts are never truncated, ties in size are broken at random,
    and other columns are ignored. Empty input returns no rows.
    """
    plan = _with_copy_counts(docs, weights, share, max_repeats, seed)
    return plan.select(
        "key.doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row, with all columns unchanged, as many times as :func:`plan_mix` specifies.

    Copies are distributed as evenly as possible among rows with the same id, text and source.
    """
    plan = _with_copy_counts(docs, weights, share, max_repeats, seed)
    copy_counts = materialize(
        plan.groupBy("key", "source").agg(
            count("*").alias("count"), F.sum("copies").alias("copies")
        )
    ).filter("copies > 0")
    hot_keys = find_hot_keys_by_count(copy_counts, "key", "source")
    keyed = docs.select(document_key().alias("key"), "source", struct("*").alias("row"))
    divisible = copy_counts.filter("copies % count = 0")
    indivisible = copy_counts.filter("copies % count > 0")
    allocated = salted_lookup_join(keyed, divisible, hot_keys).select(
        "row", expr("copies div count AS copies")
    )
    if not indivisible.isEmpty():
        duplicates = salted_lookup_join(
            keyed.withColumn("origin", spark_partition_id()), indivisible, hot_keys
        )
        numbered = with_sliced_window_measures(
            duplicates,
            hot_keys.columns,
            [xxhash64(to_json("row")), "origin"],
            {"number": long_row_number()},
        )
        allocated = allocated.union(
            numbered.select("row", expr("(copies + number - 1) div count"))
        )
    return allocated.select(inline(array_repeat("row", col("copies").cast("int"))))


def _with_copy_counts(
    docs: DataFrame, weights: DataFrame, share: float, max_repeats: int, seed: int
) -> DataFrame:
    """Return the sampling plan, with each row identified by its document ``key``."""
    word_counts = docs.select(
        document_key().alias("key"), "source", word_count(col("text")).alias("size")
    )
    doc_sizes = materialize(word_counts.withColumn("origin", spark_partition_id()))
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0))
    expected = null_safe_join(
        doc_sizes,
        _compute_source_targets(doc_sizes, weights, share, max_repeats),
        ["source"],
    ).withColumn(
        "expected", F.round(sampling_rate * (1 << _DECIMAL_PLACES)).cast("long")
    )
    # The input partition id is the last sort key, so that duplicate rows can be split across slices.
    sort_keys = ["size", xxhash64("key.doc_id", lit(seed)), "key", "origin"]
    summed = with_sliced_window_measures(
        expected, ["source"], sort_keys, {"reached": running_sum(col("expected"))}
    )
    cumulative = col("reached") + pmod(
        xxhash64("source", lit(seed)), lit(1 << _DECIMAL_PLACES)
    )
    copies = shiftright(cumulative, _DECIMAL_PLACES) - shiftright(
        cumulative - col("expected"), _DECIMAL_PLACES
    )
    return summed.withColumn("copies", copies.cast("int"))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        null_safe_join(source_sizes, source_weights, ["source"], "left").fillna(
            0.0, "weight"
        )
    )
    max_words = col("source_size") * max_repeats
    scale = _words_per_weight(sources, max_words, share)
    return sources.select(
        "source", "source_size", least(col("weight") * scale, max_words).alias("target")
    )


def _words_per_weight(sources: DataFrame, max_words: Column, share: float) -> float:
    """Compute the words per unit of weight by water-filling, redistributing the excess from capped sources."""
    scale = 0.0
    while True:
        is_capped = col("weight") * scale >= max_words
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_scale = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return scale
        scale = next_scale
