"""Approximate maximum inner product search with a permutation index (Amato and Savino, 2008).

Similar vectors rank a set of pivots in nearly the same order. Each vector is represented by its nearest pivots in order
(its permutation prefix) and stored in the posting list of the first. A query probes only the lists of its nearest
pivots, ranks their vectors by Spearman's footrule distance, and scores the top candidates exactly. The number of pivots
grows with the square root of the row count, so a query scans a smaller fraction of a larger table.

The posting lists are concatenated and split into segments of bounded size, so neither a hot pivot nor a large group of
duplicate vectors causes task skew. The search parameters depend on the data and are tuned against brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    col,
    desc,
    exists,
    explode,
    explode_outer,
    expr,
    forall,
    format_string,
    get,
    lit,
    percentile,
    pmod,
    raise_error,
    row_number,
    sequence,
    when,
)

from bidlake.llm.sampling import sample_by_hash
from bidlake.operators.batches import union_by_name
from bidlake.operators.ordered import with_sliced_window_measures, long_row_number
from bidlake.operators.skew import get_shuffle_partitions
from bidlake.storage.scratch import materialize, workspace

# A query's permutation prefix is this many times longer than an indexed vector's.
_QUERY_PREFIX_FACTOR = 4
_QUERIES_PER_BLOCK = 4096
_PIVOTS_PER_SQRT_ROWS = 8
# Caps the pivots, which are serialized with every task, at 32 MB, and bounds each task's working arrays.
_MAX_CHUNK_ELEMENTS = 1 << 22
_SEARCH_RESULT_SCHEMA = (
    "query_id long, vec_id long, score double, probes long, share double"
)


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots as unit vectors, and a stored table of ``segment``, ``vec_id``, ``vector`` and ``nearest`` pivots."""

    pivots: np.ndarray
    entries: DataFrame


@dataclass(frozen=True)
class SearchParams:
    """Parameters that trade speed for recall. Probing every pivot with a share of 1 gives exact results."""

    probes: int
    """Number of posting lists to probe per query. At least ``k + 1`` are probed for ``k`` neighbours."""
    share: float
    """Maximum fraction of a segment to score exactly, taking probed vectors in order of footrule distance."""


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, recall: float = 0.97
) -> DataFrame:
    """Run :func:`search` tuned for the target recall. Each vector dimension is indexed and searched separately."""
    results = []
    for dimension in _distinct_dimensions(queries):
        has_dimension = F.size("embedding") == dimension
        index = build_index(vectors.filter(has_dimension))
        results.append(
            search(
                index,
                queries.filter(has_dimension),
                k,
                tune_search_params(index, queries.filter(has_dimension), k, recall),
            )
        )
    return union_by_name(results)


def build_index(
    vectors: DataFrame,
    num_pivots: int | None = None,
    prefix_length: int = 32,
    segment_size: int = 8192,
) -> PermutationIndex:
    """Index every ``embedding`` by its ``prefix_length`` nearest pivots.

    At most ``num_pivots`` rows are sampled as pivots, by default eight times the square root of the row count, up to
    32 MB. Rows are dropped if ``vec_id`` is null, or if the vector is null, zero, or contains a null or non-finite
    value. Duplicate ids keep the lexicographically smallest vector. Mixed dimensions raise ``ValueError``. Other
    columns are ignored, whatever their names.
    """
    dimension, *other_dimensions = _distinct_dimensions(vectors)
    if other_dimensions:
        raise ValueError(
            f"One index cannot hold vectors of the lengths {[dimension, *other_dimensions]}."
        )
    with workspace(vectors.sparkSession) as scratch_dir:
        valid_vectors = materialize(
            _deduplicate_vectors(vectors), scratch_dir / "usable"
        )
        num_rows = max(valid_vectors.count(), 1)
        num_pivots = num_pivots or min(
            _PIVOTS_PER_SQRT_ROWS * math.isqrt(num_rows),
            max(_MAX_CHUNK_ELEMENTS // dimension, 1),
        )
        pivots = np.unique(
            _unit(
                _to_matrix(
                    sample_by_hash(valid_vectors, num_pivots, "vec_id").toArrow()[
                        "vector"
                    ],
                    dimension,
                )
            ),
            axis=0,
        )
        # A permutation captures only direction, so sort each posting list to keep vectors of similar norm together.
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
        encoded = valid_vectors.withColumns(
            {
                "nearest": _nearest_pivots_column(pivots, prefix_length),
                "square": squared_norm,
            }
        )
        sort_keys = [get("nearest", 0), "square", "vec_id"]
        ranked = with_sliced_window_measures(
            materialize(encoded, scratch_dir / "described"),
            [],
            sort_keys,
            {"position": long_row_number()},
        )
        segment = expr(
            f"(position - 1) * {math.ceil(num_rows / segment_size)} div {num_rows} AS segment"
        )
        return PermutationIndex(
            pivots, materialize(ranked.select(segment, "vec_id", "vector", "nearest"))
        )


def tune_search_params(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.97,
    sample_size: int = 300,
) -> SearchParams:
    """Return the parameters with which :func:`search` reaches ``recall`` on at most ``sample_size`` sampled queries.

    Ground truth comes from scoring the whole index. The allowed recall loss is split evenly between the two parameters.
    """
    sample = sample_by_hash(_prepare_queries(index, queries), sample_size, "vec_id")
    ground_truth = _best(index, sample, k, SearchParams(len(index.pivots), 1.0))
    probes, share = ground_truth.agg(
        *(percentile(name, (1 + recall) / 2) for name in ("probes", "share"))
    ).first()
    return SearchParams(math.ceil(probes or len(index.pivots)), share or 1.0)


def search(
    index: PermutationIndex, queries: DataFrame, k: int, params: SearchParams
) -> DataFrame:
    """Find the approximate top ``k`` neighbours of each query (``vec_id``, ``embedding``), excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the inner product in double precision. Ties go
    to the smaller id. A query gets fewer than ``k`` results only if the probed posting lists hold no more. Queries are
    filtered and deduplicated as in :func:`build_index`; a dimension mismatch with the index fails the job. An empty
    table on either side returns no rows.
    """
    return _best(index, _prepare_queries(index, queries), k, params).drop(
        "probes", "share"
    )


def mean_scan_fraction(
    index: PermutationIndex, queries: DataFrame, k: int, params: SearchParams
) -> float:
    """Return the mean fraction of the index that :func:`search` scans per query."""
    valid_queries = _prepare_queries(index, queries)
    list_sizes = index.entries.groupBy(get("nearest", 0).alias("pivot")).count()
    probed = valid_queries.select(
        explode(_nearest_pivots_column(index.pivots, max(params.probes, k + 1))).alias(
            "pivot"
        )
    )
    num_scanned = probed.join(list_sizes, "pivot").agg(F.sum("count")).first()[0] or 0
    return num_scanned / max(valid_queries.count() * index.entries.count(), 1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )


def _distinct_dimensions(vectors: DataFrame) -> list[int]:
    """Return the distinct dimensions of the valid vectors, or ``[1]`` if there are none."""
    return sorted(
        size
        for (size,) in _filter_valid_vectors(vectors)
        .select(F.size("vector"))
        .distinct()
        .collect()
    ) or [1]


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(vectors)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _prepare_queries(index: PermutationIndex, queries: DataFrame) -> DataFrame:
    num_pivots, dimension = index.pivots.shape
    dimension_error = raise_error(
        format_string(f"The query %d is not of length {dimension}.", "vec_id")
    )
    validated_vector = when(F.size("vector") == dimension, col("vector")).otherwise(
        dimension_error
    )
    return (
        _deduplicate_vectors(queries)
        .filter(lit(num_pivots > 0))
        .withColumn("vector", validated_vector)
    )


def _nearest_pivots_column(pivots: np.ndarray, count: int) -> Column:
    @arrow_udf("array<int>")
    def nearest_pivots_udf(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(_nearest_pivots(_to_matrix(vectors, pivots.shape[1]), pivots, count)),
            pa.list_(pa.int32()),
        )

    return nearest_pivots_udf("vector")


def _best(
    index: PermutationIndex, queries: DataFrame, k: int, params: SearchParams
) -> DataFrame:
    queries, pivots, params = (
        materialize(queries),
        index.pivots,
        SearchParams(max(params.probes, k + 1), params.share),
    )
    pivot_segments = index.entries.select(
        get("nearest", 0).alias("pivot"), "segment"
    ).distinct()
    probed = queries.select(
        "vec_id",
        explode_outer(_nearest_pivots_column(pivots, params.probes)).alias("pivot"),
    )
    # Use a left join so that Spark never broadcasts the probes, whose size it estimates from the queries alone.
    query_segments = materialize(
        probed.join(pivot_segments, "pivot", "left")
        .select("vec_id", "segment")
        .distinct()
    )
    # Spread a hot segment across several tasks, each handling one block of its queries.
    block_counts = query_segments.groupBy("segment").agg(
        ceil(F.count("*") / _QUERIES_PER_BLOCK).alias("blocks")
    )
    query_block = pmod(F.hash("vec_id"), "blocks")
    all_blocks = explode(sequence(lit(0), col("blocks") - 1))
    query_side = (
        query_segments.join(block_counts, "segment")
        .join(queries, "vec_id")
        .select(*query_segments.columns, "vector", query_block.alias("block"))
    )
    index_side = index.entries.join(block_counts, "segment").select(
        *index.entries.columns, all_blocks.alias("block")
    )
    # Groups are small in bytes but compute-heavy, so set the partition count explicitly.
    group_keys = "segment", "block"
    query_side, index_side = (
        df.repartition(get_shuffle_partitions(df), *group_keys).groupBy(*group_keys)
        for df in (query_side, index_side)
    )
    candidates = query_side.cogroup(index_side).applyInArrow(
        lambda query_batch, segment: _search_segment(
            query_batch, segment, pivots, k, params
        ),
        _SEARCH_RESULT_SCHEMA,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), *candidates.columns[1:]
    ).filter(col("rank") <= k)


def _search_segment(
    queries: pa.Table,
    segment: pa.Table,
    pivots: np.ndarray,
    k: int,
    params: SearchParams,
) -> pa.Table:
    """Return each query's top ``k`` in a segment, with the minimum ``probes`` and ``share`` needed to find each."""
    segment = segment.sort_by("vec_id")
    ids = segment["vec_id"].to_numpy()
    vectors = _to_matrix(segment["vector"], pivots.shape[1])
    prefixes = pc.list_flatten(segment["nearest"]).to_numpy().reshape(len(ids), -1)
    query_vectors = _to_matrix(queries["vector"], pivots.shape[1])
    max_candidates = max(math.ceil(params.share * len(ids)), k + 1)
    rankings = _rank_candidates(query_vectors, prefixes, pivots, params.probes)
    results = [(ids[:0], ids[:0], np.zeros(0), ids[:0], np.zeros(0))]
    for query_id, query, (ranking, pivot_ranks) in zip(
        queries["vec_id"].to_numpy(), query_vectors, rankings
    ):
        # Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
        scores = (vectors.take(ranking[:max_candidates], axis=0) * query).sum(axis=1)
        shortlist = np.flatnonzero(
            ~(scores < np.sort(scores)[-k - 1 :].min(initial=np.inf))
        )
        top = shortlist[np.lexsort((ranking[shortlist], -scores[shortlist]))]
        top = top[ids[ranking[top]] != query_id][:k]
        min_probes = pivot_ranks[prefixes[ranking[top], 0]].astype(np.int64) + 1
        results.append(
            (
                np.full(len(top), query_id),
                ids[ranking[top]],
                scores[top],
                min_probes,
                (top + 1) / len(ids),
            )
        )
    columns = [np.concatenate(column) for column in zip(*results)]
    return pa.table(columns, ["query_id", "vec_id", "score", "probes", "share"])


def _rank_candidates(
    queries: np.ndarray, prefixes: np.ndarray, pivots: np.ndarray, probes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield the probed rows sorted by footrule distance and row index, and the rank of each pivot.

    A pivot missing from a prefix is ranked just past the end of the query's prefix. Up to a constant and a factor,
    the distance is then the sum, over the vector's pivots, of the larger of each pivot's two ranks.
    """
    query_prefix_length = _QUERY_PREFIX_FACTOR * prefixes.shape[1]
    row_bits = len(prefixes).bit_length()
    positions = np.arange(
        prefixes.shape[1], dtype=np.min_scalar_type(query_prefix_length)
    )[:, None, None]
    rows_by_pivot = np.argsort(prefixes[:, 0])
    pivot_ids, starts = np.unique(prefixes[rows_by_pivot, 0], return_index=True)
    posting_lists = [
        (rows, *np.unique(prefixes[rows].T, return_inverse=True))
        for rows in np.split(rows_by_pivot, starts[1:])
    ]
    for chunk in _split_into_chunks(queries, max(len(prefixes), len(pivots))):
        pivot_order = _nearest_pivots(chunk, pivots, max(probes, query_prefix_length))
        pivot_ranks = np.full((len(pivots), len(chunk)), len(pivots), np.int32)
        pivot_ranks[pivot_order, np.arange(len(chunk))[:, None]] = np.arange(
            pivot_order.shape[1]
        )
        clipped_ranks = np.minimum(pivot_ranks, query_prefix_length).astype(
            positions.dtype
        )
        packed_keys = []
        for pivot_id, (rows, unique_pivots, inverse) in zip(pivot_ids, posting_lists):
            query_indices = np.flatnonzero(pivot_ranks[pivot_id] < probes)
            max_ranks = np.maximum(
                clipped_ranks.take(unique_pivots, axis=0)
                .take(query_indices, axis=1)
                .take(inverse, axis=0),
                positions,
            )
            distances = max_ranks.sum(
                axis=0,
                dtype=np.min_scalar_type(query_prefix_length * prefixes.shape[1]),
            ).astype(np.int64)
            packed_keys.append(
                (
                    (query_indices * query_prefix_length**2 + distances) << row_bits
                    | rows[:, None]
                ).ravel()
            )
        sorted_keys = np.sort(np.concatenate(packed_keys))
        bounds = np.searchsorted(
            sorted_keys, np.arange(1, len(chunk)) * query_prefix_length**2 << row_bits
        )
        yield from zip(
            np.split(sorted_keys & (1 << row_bits) - 1, bounds), pivot_ranks.T
        )


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    count = min(count, len(pivots))
    if not count:
        return np.zeros((len(vectors), 0), np.int32)
    results = []
    negated_pivots = -pivots.T.astype(np.float32)
    for chunk in _split_into_chunks(vectors, len(pivots)):
        distances = _unit(chunk).astype(np.float32) @ negated_pivots
        nearest = np.argpartition(distances, count - 1, axis=1)[:, :count]
        results.append(
            np.take_along_axis(
                nearest, np.take_along_axis(distances, nearest, 1).argsort(axis=1), 1
            )
        )
    return np.concatenate(results).astype(np.int32)


def _split_into_chunks(vectors: np.ndarray, elements_per_row: int) -> list[np.ndarray]:
    return np.array_split(
        vectors,
        max(
            min(
                math.ceil(len(vectors) * elements_per_row / _MAX_CHUNK_ELEMENTS),
                len(vectors),
            ),
            1,
        ),
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dimension)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
