"""Finds near duplicates using SimHash with pigeonring filtering (Qin and Xiao, 2018).

For a maximum Hamming distance d, the 64 bits are split into a ring of d + 1 segments. If two fingerprints differ in
at most d bits, there is a starting segment from which every chain of j consecutive segments stays within its
proportional budget of j * d / (d + 1) differing bits, that is j - 1. The chain's leading segments form the join key:
two, or more when there are enough fingerprints for unrelated ones to overfill the buckets. Longer chains prune the
candidate pairs, and only the remainder get the full Hamming check. No match is missed, regardless of key length.

Fingerprints are deduplicated first, and each task emits only enough edges to preserve connectivity. In an oversized
bucket, comparing each member with a few others connects almost all of a large near-duplicate group. A second pass
compares the rest with all members, in tiles. No group causes a skewed task or emits all of its pairs.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from bidlake.llm.documents import (
    document_key,
    release_memory,
    split_batches,
    unique_column_name,
    text_bytes,
)
from bidlake.operators.components import collapse_edges, connected_components
from bidlake.operators.skew import find_hot_keys, salted_lookup_join
from bidlake.storage.scratch import materialize, workspace

# Buckets with more fingerprints than this are oversized and are compared in tiles of about TILE_SIZE x TILE_SIZE.
TILE_SIZE = 512

_SEED = 42
# Each segment after the first in a chain allows one more differing bit, so a key excludes one more segment part.
_PARTS_PER_SEGMENT = 3
_KEY_SEGMENTS = (2, 3, 4)
# Approximate cost, in comparisons, of shuffling a fingerprint under one additional join key.
_COMPARISONS_PER_KEY = 100
# In the first pass, each member of an oversized bucket is compared with about this many others.
_SMALL_BUCKET_SIZE = 32
_BUCKET_COLS = ("table", "bits")
# Limits on how much of a long text is held in memory at once, as words and as hashes respectively.
_BYTES_AT_A_TIME = 1 << 20
_SHINGLE_BATCH_SIZE = 1 << 15
_WHITE_SPACE = re.compile(rb"\s")


def simhash(shingle_words: int = 4) -> Column:
    """Return the SimHash fingerprint of ``text`` as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 of more than half
    of the shingles, including duplicates. Text shorter than a shingle counts as one; null or blank text gives zero.
    """

    @arrow_udf("long")
    def fingerprint_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches(batches):
            packed = b"".join(
                _compute_fingerprint(text.as_py() or b"", shingle_words)
                for text in texts
            )
            yield pa.array(np.frombuffer(packed, "<i8"))

    return fingerprint_udf(text_bytes())


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Null and empty texts have fingerprint
    zero and are matched normally. Duplicate rows are preserved. A row with a null id still connects other rows, and a
    group with only null ids has a null ``component_id``. Empty input returns no rows. Texts are never truncated, a bit
    that is set in exactly half of the hashes is 0, and other columns are ignored.
    """
    grouped = _with_group_representative(docs, shingle_words, max_distance, tile_size)
    return grouped.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Keep the row with the minimum id (nulls last), unchanged, from each :func:`find_near_duplicate_groups` group.

    Ties between different texts with that id are broken by text hash. Rows with the same id and text are deduplicated.
    """
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    grouped = _with_group_representative(docs, shingle_words, max_distance, tile_size)
    representatives = (
        grouped.filter("key = first").select(col("key").alias(key_col)).distinct()
    )
    dedup_window = Window.partitionBy(key_col).orderBy(
        to_json(struct(docs.drop("text")["*"]))
    )
    # Cast to the stored key's exact type so the join reuses the window's shuffle and texts are shuffled only once.
    return (
        docs.withColumn(
            key_col, document_key().cast(representatives.schema[key_col].dataType)
        )
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .join(representatives, key_col)
        .drop(key_col, row_number_col)
    )


def find_hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    tile_size: int = TILE_SIZE,
    key_segments: int | None = None,
) -> DataFrame:
    """Find the connected components formed by all pairs of distinct ``fingerprint`` values within ``max_distance``.

    Returns each ``fingerprint`` other than its component's minimum, with that minimum as ``root``. ``key_segments``
    affects only performance and defaults to the result of :func:`choose_key_segments` for the input size.
    """
    rotations = _segment_rotations(max_distance)
    key_masks = build_join_key_masks(
        max_distance,
        key_segments or choose_key_segments(fingerprints.count(), max_distance),
    )
    prefix_masks = [
        [_build_bit_mask(*rotation[:length]) for rotation in rotations]
        for length in range(1, len(rotations) + 1)
    ]
    chains = np.repeat(prefix_masks, len(key_masks) // len(rotations), axis=1)

    join_keys = array(
        *(col("fingerprint").bitwiseAND(lit(int(mask))) for mask in key_masks)
    )
    bucketed = fingerprints.select(
        "fingerprint", posexplode(join_keys).alias(*_BUCKET_COLS)
    )
    candidate_buckets = bucketed.groupBy(*_BUCKET_COLS).count().filter("count > 1")
    with workspace(fingerprints.sparkSession) as scratch_dir:
        members = materialize(
            salted_lookup_join(
                bucketed, candidate_buckets, find_hot_keys(bucketed, *_BUCKET_COLS)
            ),
            scratch_dir / "members",
        )
        num_tiles = when(
            col("count") > tile_size,
            ceil(col("count") / min(_SMALL_BUCKET_SIZE, tile_size)),
        ).otherwise(1)
        tile_id = pmod(xxhash64("table", "fingerprint"), num_tiles)
        tiled = members.withColumns({"tile": tile_id, "leads": lit(True)})
        roots = connected_components(
            materialize(_build_edges(tiled, chains), scratch_dir / "links")
        ).toDF("fingerprint", "root")
        oversized = members.filter(col("count") > tile_size)
        if oversized.isEmpty():
            return roots
        oversized_with_roots = materialize(
            _with_roots(oversized, roots), scratch_dir / "crowded"
        )
        extra_edges = materialize(
            _build_edges(
                _build_unresolved_tiles(oversized_with_roots, tile_size), chains
            ),
            scratch_dir / "further",
        )
        return connected_components(extra_edges.union(roots)).toDF(
            "fingerprint", "root"
        )


def build_join_key_masks(max_distance: int, key_segments: int) -> np.ndarray:
    """Return bit masks such that any two fingerprints within ``max_distance`` are equal under at least one.

    Each mask covers a chain of ``key_segments`` segments, excluding parts where the budgets allow differences: none in
    the first segment, at most one in the first two, two in the first three, and so on. A chain's masks are consecutive.
    """
    masks = []
    for rotation in _segment_rotations(max_distance):
        first, *rest = rotation[:key_segments]
        parts = [
            part
            for segment in rest
            for part in np.array_split(segment, _PARTS_PER_SEGMENT)
        ]
        for excluded in combinations(range(len(parts)), len(rest)):
            if all(
                index // _PARTS_PER_SEGMENT >= budget_used
                for budget_used, index in enumerate(excluded)
            ):
                masks.append(
                    _build_bit_mask(
                        first,
                        *(
                            part
                            for index, part in enumerate(parts)
                            if index not in excluded
                        ),
                    )
                )
    return np.array(masks)


def choose_key_segments(num_fingerprints: int, max_distance: int) -> int:
    """Choose the cheapest segment count for :func:`build_join_key_masks`. Longer keys need more masks but collide less."""

    def estimate_cost(key_segments: int) -> float:
        num_buckets = 2.0 ** np.bitwise_count(
            build_join_key_masks(max_distance, key_segments).view(np.uint64)
        )
        return (_COMPARISONS_PER_KEY + num_fingerprints / num_buckets / 2).sum()

    return min(_KEY_SEGMENTS, key=estimate_cost)


def _segment_rotations(max_distance: int) -> list[list[np.ndarray]]:
    """Return every rotation of the segment ring, where each segment is a range of bit positions."""
    if not 0 <= max_distance < 32:
        raise ValueError("The distance must be between 0 and 31 bits.")
    ring = np.array_split(np.arange(64), max_distance + 1)
    return [ring[start:] + ring[:start] for start in range(len(ring))]


def _build_unresolved_tiles(oversized: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles covering every pair in a bucket, except pairs with both members already in its largest component.

    Each bucket is split into blocks. Blocks outside that component come first, and each is paired with every other block.
    """
    largest_components = (
        oversized.groupBy(*_BUCKET_COLS, "root")
        .agg(count("*").alias("size"))
        .groupBy(*_BUCKET_COLS)
        .agg(F.max(struct("size", "root")).alias("main"))
    )
    unresolved_blocks, resolved_blocks = (
        ceil(size / tile_size)
        for size in (col("count") - col("main.size"), col("main.size"))
    )
    is_unresolved = col("root") != col("main.root")
    block_hash = xxhash64("fingerprint")
    block_id = when(is_unresolved, pmod(block_hash, unresolved_blocks)).otherwise(
        unresolved_blocks + pmod(block_hash, resolved_blocks)
    )
    other_block_id = explode(
        sequence(
            lit(0),
            when(is_unresolved, unresolved_blocks + resolved_blocks).otherwise(
                unresolved_blocks
            )
            - 1,
        )
    )
    return (
        salted_lookup_join(
            oversized, largest_components, find_hot_keys(oversized, *_BUCKET_COLS)
        )
        .filter(unresolved_blocks > 0)
        .withColumns({"own": block_id, "other": other_block_id, "leads": is_unresolved})
        .filter("own != other")
        .withColumn("tile", struct(least("own", "other"), greatest("own", "other")))
    )


def _build_edges(members: DataFrame, chains: np.ndarray) -> DataFrame:
    """Build edges that connect the close pairs in each bucket's ``tile`` where at least one member has ``leads`` set."""
    leaders, non_leaders = (
        collect_list(when(col("leads") == is_leader, col("fingerprint")))
        for is_leader in (True, False)
    )
    return (
        members.groupBy(*_BUCKET_COLS, "tile")
        .agg(
            concat(leaders, non_leaders).alias("members"),
            count_if("leads").alias("leaders"),
        )
        .select("table", "members", "leaders")
        .mapInArrow(partial(_find_tile_edges, chains=chains), "node long, root long")
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = salted_lookup_join(df, roots, find_hot_keys(df, "fingerprint"), "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the key of its group's representative as ``first``."""
    fingerprints = materialize(
        docs.select(
            document_key().alias("key"), simhash(shingle_words).alias("fingerprint")
        )
    )
    with workspace(docs.sparkSession) as scratch_dir:
        roots = find_hamming_components(
            materialize(fingerprints.select("fingerprint").distinct(), scratch_dir),
            max_distance,
            tile_size,
        )
    components = materialize(_with_roots(fingerprints, roots))
    representatives = components.groupBy("root").agg(
        min_by("key", struct(isnull("key.doc_id"), "key")).alias("first")
    )
    return salted_lookup_join(
        components, representatives, find_hot_keys(components, "root")
    ).drop("root")


def _build_bit_mask(*positions: np.ndarray) -> np.int64:
    return np.bitwise_or.reduce(np.int64(1) << np.concatenate(positions))


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], chains: np.ndarray
) -> Iterator[pa.RecordBatch]:
    yield from collapse_edges(
        edges for tiles in batches for edges in _find_close_pairs(tiles, chains)
    )
    release_memory()


def _find_close_pairs(
    tiles: pa.RecordBatch, chains: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield close pairs by comparing each leader with the members at offset 1, 2, and so on, vectorized across tiles.

    ``chains[j, t]`` masks the first j + 1 segments of table t's chain, with budget j. The last row covers the whole ring.
    """
    sizes = tiles["members"].value_lengths().to_numpy()
    fingerprints = tiles["members"].flatten().to_numpy()
    table_ids = np.repeat(tiles["table"].to_numpy(), sizes)
    tile_ends = np.repeat(np.cumsum(sizes), sizes)
    leaders = np.flatnonzero(
        np.arange(len(fingerprints))
        < tile_ends - np.repeat(sizes - tiles["leaders"].to_numpy(), sizes)
    )
    for offset in range(1, sizes.max(initial=0)):
        leaders = candidates = leaders[leaders + offset < tile_ends[leaders]]
        diff_bits = fingerprints[candidates] ^ fingerprints[candidates + offset]
        for budget, masks in enumerate(chains):
            within_budget = (
                np.bitwise_count(
                    (diff_bits & masks[table_ids[candidates]]).view(np.uint64)
                )
                <= budget
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        yield pa.record_batch(
            [fingerprints[candidates], fingerprints[candidates + offset]],
            ["node", "root"],
        )


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    hashes = map(
        xxhash.xxh64_intdigest, _iter_shingles(text, shingle_words), repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[bytes]:
    words = chain.from_iterable(chunk.lower().split() for chunk in _iter_chunks(text))
    head = list(islice(words, shingle_words))
    if len(head) < shingle_words:
        return iter([b" ".join(head)] if head else [])
    iterators = tee(chain(head, words), shingle_words)
    return map(
        b" ".join,
        zip(
            *(
                islice(iterator, offset, None)
                for offset, iterator in enumerate(iterators)
            )
        ),
    )


def _iter_chunks(text: bytes) -> Iterator[bytes]:
    start = 0
    while boundary := _WHITE_SPACE.search(text, start + _BYTES_AT_A_TIME):
        yield text[start : boundary.start()]
        start = boundary.end()
    yield text[start:]
