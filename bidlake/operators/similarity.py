"""Exact Jaccard similarity self-join on token sets, using prefix filtering to avoid an all-pairs comparison.

Tokens are sorted by ascending frequency. Two similar sets must share two tokens in their prefixes
(Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012), so only sets that share such a pair
of rare tokens are compared. Identical sets are deduplicated before comparison, and many-to-many
joins are tiled to distribute their output across tasks.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from bidlake.operators.skew import (
    find_hot_keys,
    salted_lookup_join,
    tiled_join,
    with_key_aggregates,
)
from bidlake.storage.scratch import materialize, workspace

# Sets in this size range use token-pair signatures. Smaller sets may share only one token, and
# larger ones would generate too many pairs, so both use single-token signatures.
_PAIR_SIGNATURE_SIZES = (8, 128)


def find_similar_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all item pairs within a block whose Jaccard similarity is at least ``threshold``.

    ``items`` has one row per ``block`` and ``item``, with ``tokens`` as a sorted array of distinct values.
    The result has columns ``block``, ``item_a``, ``item_b`` and ``similarity``, with ``item_a < item_b``.
    """
    set_id = unhex(sha2(to_json(struct("block", "tokens")), 256))
    valid_items = items.filter((F.size("tokens") > 0) & col("block").isNotNull())
    members = materialize(valid_items.withColumn("set_id", set_id))
    with workspace(items.sparkSession) as scratch_dir:
        sets = materialize(
            _order_tokens_by_frequency(members, threshold), scratch_dir / "sets"
        )
        candidates = materialize(
            _generate_candidate_pairs(sets, threshold), scratch_dir / "candidates"
        )
        duplicate_sets = members.groupBy("set_id").count().filter("count > 1")
        exact_matches = duplicate_sets.select("set_id", "set_id", lit(1.0))
        matches = materialize(
            _verify_candidates(candidates, sets, threshold).union(exact_matches)
        )
    return _expand_to_item_pairs(matches, members)


def _order_tokens_by_frequency(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each distinct set that could match another, with its ``size`` and ``shared`` tokens.

    Tokens are hashed together with the block and sorted by the number of sets that contain them.
    Tokens that occur in only one set are dropped.
    """

    def explode_token_hashes(df: DataFrame) -> DataFrame:
        tokens = df.select(
            "set_id",
            "block",
            F.size("tokens").alias("size"),
            explode("tokens").alias("token"),
        )
        return tokens.select(
            "set_id", "size", xxhash64("block", "token").alias("token")
        )

    tokens = explode_token_hashes(
        members.select("set_id", "block", "tokens").distinct()
    )
    return (
        with_key_aggregates(
            tokens,
            find_hot_keys(explode_token_hashes(members), "token"),
            {"count": count("*")},
        )
        .filter("count > 1")
        .groupBy("set_id", "size")
        .agg(
            sort_array(collect_list(struct("count", "token")))["token"].alias("shared")
        )
        .filter(F.size("shared") >= _ceil_fraction(col("size"), threshold))
    )


def _generate_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of sets that share a signature, with the smaller set as ``set_a``."""
    size = col("size")
    min_size = max(_PAIR_SIGNATURE_SIZES[0], math.ceil(2 / threshold))
    max_size = _PAIR_SIGNATURE_SIZES[1]
    # The smaller set of a pair determines the signature type, so the larger set must cover every
    # possible size of the smaller one. Matching a set of equal or greater size requires more overlap.
    use_pairs = size.between(min_size, max_size)
    smaller = _explode_signatures(
        sets,
        "a",
        _ceil_fraction(size, 2 * threshold / (1 + threshold)),
        use_pairs,
        ~use_pairs,
    )
    min_overlap = _ceil_fraction(size, threshold)
    larger = _explode_signatures(
        sets,
        "b",
        min_overlap,
        (size >= min_size) & (min_overlap <= max_size),
        (size > max_size) | (min_overlap < min_size),
    )
    size_a, size_b = col("size_a"), col("size_b")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (col("set_a") < col("set_b"))
    )
    return (
        tiled_join(larger, smaller, "signature")
        .filter(is_ordered & (size_a >= _ceil_fraction(size_b, threshold)))
        .select("set_a", "set_b")
        .distinct()
    )


def _explode_signatures(
    sets: DataFrame,
    side: str,
    min_overlap: Column,
    use_pairs: Column,
    use_singles: Column,
) -> DataFrame:
    """Return one row per set and signature, where a signature is a prefix token or the hash of two of them."""
    slack = F.size("shared") - min_overlap
    prefix = F.slice("shared", 1, slack + 2)
    pairs = transform(
        prefix,
        lambda token, i: transform(
            F.slice("shared", 1, i), lambda t: xxhash64(t, token)
        ),
    )
    empty_array = array().cast("array<bigint>")
    signatures = concat(
        when(use_pairs, flatten(pairs)).otherwise(empty_array),
        when(use_singles, F.slice("shared", 1, slack + 1)).otherwise(empty_array),
    )
    return sets.filter(slack >= 0).select(
        col("set_id").alias(f"set_{side}"),
        col("size").alias(f"size_{side}"),
        explode(signatures).alias("signature"),
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, with their ``similarity``."""
    hot_keys = {side: find_hot_keys(candidates, f"set_{side}") for side in "ab"}
    for side in "ab":
        tokens = sets.select("set_id", "size", "shared").toDF(
            f"set_{side}", f"size_{side}", f"shared_{side}"
        )
        candidates = salted_lookup_join(candidates, tokens, hot_keys[side])
    intersection_size = F.size(array_intersect("shared_a", "shared_b")).cast("bigint")
    union_size = col("size_a") + col("size_b") - intersection_size
    return candidates.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    ).select("set_a", "set_b", (intersection_size / union_size).alias("similarity"))


def _expand_to_item_pairs(matches: DataFrame, members: DataFrame) -> DataFrame:
    """Expand matching set pairs into the corresponding item pairs."""
    items_a = members.select(
        "block", col("set_id").alias("set_a"), col("item").alias("first")
    )
    items_b = members.select(col("set_id").alias("set_b"), col("item").alias("second"))
    pairs = tiled_join(tiled_join(items_a, matches, "set_a"), items_b, "set_b")
    return pairs.filter(
        (col("set_a") != col("set_b")) | (col("first") < col("second"))
    ).select(
        "block",
        least("first", "second").alias("item_a"),
        greatest("first", "second").alias("item_b"),
        "similarity",
    )


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Return the exact ceiling of ``size * fraction``."""
    return ceil(size.cast("bigint") * fraction.numerator / fraction.denominator).cast(
        "int"
    )
