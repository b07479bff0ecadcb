"""Detects benchmark contamination with approximate string matching based on the q-gram lemma (Rasmussen et al., 2006).

A passage is any n consecutive characters of a benchmark item. If it occurs with at most k edits, at least
n + 1 - q(k + 1) of its q-grams are intact, and they lie on k + 1 adjacent diagonals, where a diagonal is the
position in the document minus the position in the item. Adjacent passages are indexed together as one segment. A
segment's q-gram hits are counted in each diagonal band, and in the few bands that meet the threshold, each of its
passages is verified by alignment. There are no false negatives, regardless of where in the item a match starts.

The index of distinct segments is broadcast one size-bounded benchmark block at a time. The corpus is scanned once
without a shuffle: with multiple blocks, a prefilter built from all of them selects the candidate regions to search.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from bidlake.llm.characters import (
    GAP,
    Block,
    CharacterStream,
    build_folding_table,
    ngram_hashes,
)
from bidlake.llm.documents import decode_texts, document_key, split_batches, text_bytes
from bidlake.llm.leak_filter import GramFilter
from bidlake.operators.ordered import with_sliced_window_measures, running_sum
from bidlake.operators.skew import find_hot_keys_by_count, salted_lookup_join
from bidlake.storage.scratch import materialize

# Number of benchmark characters indexed per block. A block can exceed this by at most one item.
BLOCK_CHARACTERS = 1_000_000

# Limit task memory usage on highly repetitive texts.
_HITS_AT_A_TIME = 4_000_000
_ALIGNMENT_BATCH_SIZE = 8192


@dataclass(frozen=True)
class MatchConfig:
    """Matching criteria for leaks. Lengths are measured after normalising case, punctuation and whitespace."""

    passage_length: int = 100
    """Passage length in characters. A shorter item is treated as a single passage."""
    stride: int = 1
    """Step between passage start positions. Above 1, excerpts that begin between two starts can be missed."""
    error_rate: float = 0.08
    """Edits allowed per character of a passage."""
    q: int = 10
    """The q-gram length. One q-gram must stay intact, so passages under 50 characters may be allowed one edit fewer."""
    shortest_item: int = 30
    """Shorter items, such as "yes", can occur by chance. They must match exactly as whole words, and are flagged."""

    def __post_init__(self):
        if (
            not 0 < self.q <= self.shortest_item <= self.passage_length
            or self.stride < 1
        ):
            raise ValueError(
                "Expected 0 < q <= shortest_item <= passage_length and a positive stride."
            )
        if not 0 <= self.error_rate * self.q < 1:
            raise ValueError("The q-gram lemma needs an error rate below 1 / q.")

    def edit_budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.minimum(
            np.floor(lengths * self.error_rate + 1e-9).astype(np.int64),
            lengths // self.q - 1,
        )

    def intact_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of intact q-grams in a match for each passage length."""
        return lengths + 1 - self.q * (self.edit_budget(lengths) + 1)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_characters: int = BLOCK_CHARACTERS,
    per_item: bool = False,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) with a matching passage.

    The output has ``doc_id``, ``item_id``, the best passage's ``edits``, the character range [``start``, ``end``)
    covering all matched passages (accurate to within their edits), an ``items`` count, and a ``short`` item flag.
    Unless ``per_item`` is set, items in one block that match the same span, such as those sharing an instruction, are
    collapsed into one row with their count, represented by the item with the fewest edits and then the lowest id.

    Texts are never truncated. Texts that are null or have no letters or digits never match, in either input. Null
    ids are reported as null. Duplicate rows and items are reported once, while different texts with the same
    ``doc_id`` are reported separately. Empty input returns no rows. Other columns are ignored, whatever their names.
    """
    aggregations = {
        "edits": F.min,
        "start": F.min,
        "end": F.max,
        "items": F.max,
        "short": F.min,
    }
    return (
        _find_occurrences(docs, benchmark, matching, block_characters, per_item)
        .groupBy("key", "item_id")
        .agg(*(aggregate(name).alias(name) for name, aggregate in aggregations.items()))
        .select("key.doc_id", "item_id", *aggregations)
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_characters: int = BLOCK_CHARACTERS,
    short_items: bool = False,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_leaks`. Other rows are returned unchanged, including duplicates.

    Matches on short items are ignored unless ``short_items`` is set.
    """
    matches = _find_occurrences(
        docs, benchmark, matching, block_characters, per_item=False
    )
    # Materialize the keys so that Spark knows their size and can broadcast them when small enough.
    leaked_keys = materialize(
        matches.filter(~col("short") | short_items).groupBy("key").count()
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    return salted_lookup_join(
        keyed_docs, leaked_keys, find_hot_keys_by_count(leaked_keys, "key"), "anti"
    ).select("row.*")


@dataclass(frozen=True)
class _QGramIndex:
    """An inverted index from q-gram hash slots to positions in the distinct benchmark segments."""

    owners: list[list[int]]
    """Item indices for each segment, followed by those for each short text."""
    short_texts: list[str]
    segments: np.ndarray
    openings: np.ndarray
    """Per-segment mask of the leading positions at which a passage starts."""
    lengths: np.ndarray
    """Passage length for each segment."""
    slot_bits: int
    slot_starts: np.ndarray
    postings: np.ndarray
    """Segment id in the high 32 bits, and the padded segment width minus the q-gram position in the low 32 bits."""


def _find_occurrences(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig,
    block_characters: int,
    per_item: bool,
) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    texts = docs.select(
        document_key().alias("key"), text_bytes(), lit(0).cast("long").alias("offset")
    )
    metric_fields = [
        StructField(name, LongType()) for name in ("edits", "start", "end", "items")
    ]
    item_id_field = StructField("item_id", benchmark.schema["item_id"].dataType)
    schema = StructType(
        [
            texts.schema["key"],
            item_id_field,
            *metric_fields,
            StructField("short", BooleanType()),
        ]
    )
    blocks = _split_benchmark(benchmark, block_characters)
    if len(blocks) > 1:
        broadcast = sc.broadcast(
            vars(_build_filter(blocks, block_characters, matching))
        )
        texts = materialize(
            texts.mapInArrow(
                partial(_find_candidate_regions, shared=broadcast), texts.schema
            )
        )
        broadcast.destroy()
    block_matches = []
    for block in blocks:
        items = block.toArrow().sort_by("item_id")
        broadcast = sc.broadcast(
            vars(_build_index(decode_texts(items["text"]), matching))
        )
        search_kwargs = {
            "item_ids": items["item_id"].combine_chunks(),
            "matching": matching,
            "per_item": per_item,
        }
        block_matches.append(
            materialize(
                texts.mapInArrow(
                    partial(_search, shared=broadcast, **search_kwargs), schema
                )
            )
        )
        broadcast.destroy()
    return reduce(DataFrame.union, block_matches)


def _split_benchmark(benchmark: DataFrame, block_characters: int) -> list[DataFrame]:
    """Deduplicate items and split them into blocks in text order, so items sharing an instruction stay together."""
    items = benchmark.filter(F.length("text") > 0).select(
        "item_id", text_bytes(), F.length("text").alias("length")
    )
    items = items.distinct()
    total_chars = items.agg(F.sum("length")).first()[0] or 0
    if total_chars <= block_characters:
        return [items]
    cumulative = materialize(
        with_sliced_window_measures(
            items, [], ["text", "item_id"], {"reached": running_sum(col("length"))}
        )
    )
    starts = range(0, total_chars, block_characters)
    return [
        cumulative.filter(col("reached").between(start + 1, start + block_characters))
        for start in starts
    ]


def _normalize_items(
    texts: Iterable[str], matching: MatchConfig
) -> Iterator[tuple[np.ndarray, bool]]:
    """Yield each item's normalised code points and whether it is short. Short items keep a space at both ends."""
    folding_table = build_folding_table(keep_digits=True)
    for text in texts:
        codes = np.concatenate(
            [
                block.codes
                for block in CharacterStream([text], folding_table, gap=0).blocks(
                    overlap=0
                )
            ]
        )
        is_short = len(codes) - 2 < matching.shortest_item
        yield codes if is_short and len(codes) > 2 else codes[1:-1], is_short


def _build_filter(
    blocks: Sequence[DataFrame], block_characters: int, matching: MatchConfig
) -> GramFilter:
    length = np.array(matching.passage_length)
    min_hits = int(matching.intact_grams(length))
    window_size = int(length + matching.edit_budget(length)) + 2
    gram_filter = GramFilter.sized_for(
        len(blocks) * block_characters, matching.q, min_hits, window_size
    )
    for codes, is_short in _normalize_items(
        (text for block in blocks for text in decode_texts(block.toArrow()["text"])),
        matching,
    ):
        if not is_short and len(codes) >= length:
            gram_filter.add_long(codes)
        elif len(codes):
            gram_filter.add_whole(codes)
    return gram_filter


def _find_candidate_regions(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    gram_filter = GramFilter(**shared.value)
    folding_table = build_folding_table(keep_digits=True)
    for batch in split_batches(batches):
        texts = decode_texts(batch["text"])
        if regions := list(gram_filter.regions(texts, folding_table)):
            rows, starts, _ = zip(*regions)
            region_texts = [
                texts[row][start:end].encode() for row, start, end in regions
            ]
            yield pa.record_batch(
                {
                    "key": batch["key"].take(list(rows)),
                    "text": region_texts,
                    "offset": starts,
                }
            )


def _build_index(texts: Sequence[str], matching: MatchConfig) -> _QGramIndex:
    length = matching.passage_length
    step = max(length // 4, 1)
    width = length + step - 1
    items_by_segment = defaultdict(list)
    items_by_short_text = defaultdict(list)
    for item, (codes, is_short) in enumerate(_normalize_items(texts, matching)):
        if not is_short:
            last_start = max(len(codes) - length, 0)
            start_mask = np.zeros(last_start + step, bool)
            start_mask[: last_start : matching.stride] = start_mask[last_start] = True
            for start in range(0, last_start + 1, step):
                items_by_segment[
                    codes[start : start + width].tobytes(),
                    start_mask[start : start + step].tobytes(),
                ].append(item)
        elif len(codes):
            items_by_short_text[_decode_code_points(codes)].append(item)
    unpadded = [np.frombuffer(codes, np.uint32) for codes, _ in items_by_segment]
    sizes = np.array([len(codes) for codes in unpadded], np.int64)
    segments = np.full((len(unpadded), width), GAP, np.uint32)
    for segment, codes in zip(segments, unpadded):
        segment[: len(codes)] = codes

    segment, position = np.nonzero(np.arange(width) <= (sizes - matching.q)[:, None])
    slot_bits = min(len(position).bit_length() + 3, 23)
    slots = (
        _slots(segments.ravel(), matching.q, slot_bits)[segment * width + position]
        if unpadded
        else position
    )
    slot_starts = np.concatenate(
        [[0], np.cumsum(np.bincount(slots, minlength=1 << slot_bits))]
    ).astype(np.int32)
    postings = (segment << 32 | width - position)[np.argsort(slots)]
    start_masks = np.frombuffer(
        b"".join(start_mask for _, start_mask in items_by_segment), bool
    ).reshape(-1, step)
    item_lists = [*items_by_segment.values(), *items_by_short_text.values()]
    lengths = np.minimum(sizes, length)
    return _QGramIndex(
        item_lists,
        list(items_by_short_text),
        segments,
        start_masks,
        lengths,
        slot_bits,
        slot_starts,
        postings,
    )


def _decode_code_points(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le")


def _slots(codes: np.ndarray, q: int, bits: int) -> np.ndarray:
    *_, hashes = ngram_hashes(codes, q)
    return (hashes >> (32 - bits)).astype(np.intp)


def _search(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    item_ids: pa.Array,
    matching: MatchConfig,
    per_item: bool,
) -> Iterator[pa.RecordBatch]:
    index = _QGramIndex(**shared.value)
    folding_table = build_folding_table(keep_digits=True)
    edit_budgets = matching.edit_budget(index.lengths)
    min_hits = matching.intact_grams(index.lengths)
    max_edits = int(edit_budgets.max(initial=0))
    is_occupied = np.diff(index.slot_starts) > 0
    is_short = np.zeros(len(item_ids), bool)
    is_short[list(chain.from_iterable(index.owners[len(index.lengths) :]))] = True
    automaton = ahocorasick.Automaton()
    for pattern_id, text in enumerate(index.short_texts, len(index.lengths)):
        automaton.add_word(text, pattern_id)
    automaton.make_automaton()
    lengths = np.append(
        index.lengths, np.array([len(text) - 2 for text in index.short_texts], np.int64)
    )

    def find_matches(
        codes: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        slots = _slots(codes, matching.q, index.slot_bits)
        hits = np.flatnonzero(is_occupied.take(slots))
        yield from _verify_candidates(
            codes,
            index,
            _find_candidate_bands(index, hits, slots[hits], edit_budgets, min_hits),
            edit_budgets,
            max_edits,
        )
        if index.short_texts and (
            exact_matches := list(automaton.iter(_decode_code_points(codes)))
        ):
            ends, pattern_ids = np.array(exact_matches).T
            yield pattern_ids, np.zeros_like(ends), ends

    for batch in split_batches(batches):
        # The gap stops alignments from crossing documents, and the overlap ensures every match fits in one block.
        stream = CharacterStream(
            decode_texts(batch["text"]), folding_table, gap=max_edits + 1
        )
        for block in stream.blocks(overlap=matching.passage_length + max_edits):
            if matches := [
                _locate_matches(stream, block, *chunk, lengths)
                for chunk in find_matches(block.codes)
            ]:
                rows, items, edits, start, end, counts = _group_matches_by_item(
                    np.hstack(matches), index, is_short, per_item, max_edits
                )
                offsets = batch["offset"].to_numpy()[rows]
                columns = {
                    "key": batch["key"].take(rows),
                    "item_id": item_ids.take(items),
                    "edits": edits,
                }
                columns |= {
                    "start": start + offsets,
                    "end": end + offsets,
                    "items": counts,
                    "short": is_short[items],
                }
                yield pa.record_batch(columns)


def _locate_matches(
    stream: CharacterStream,
    block: Block,
    numbers: np.ndarray,
    edits: np.ndarray,
    ends: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Map a block's matches to spans in the original texts and merge them with :func:`_merge_matches`."""
    lengths = lengths[numbers]
    rows = block.rows.take(ends - lengths // 2, mode="clip")
    start = stream.offsets(rows, block.places.take(ends - lengths, mode="clip"))
    end = stream.offsets(rows, block.places.take(ends - 1, mode="clip") + 1)
    return _merge_matches(np.stack([rows, numbers, edits, start, end]))


def _merge_matches(matches: np.ndarray) -> np.ndarray:
    """Merge matches, stored as (row, id, edits, start, end) columns, into one per (row, id), sorted by that key."""
    matches = matches[:, np.argsort(matches[0] << 32 | matches[1])]
    group_starts = np.flatnonzero(np.diff(matches[:2], prepend=-1).any(axis=0))
    return np.vstack(
        [
            np.minimum.reduceat(matches[:4], group_starts, axis=1),
            np.maximum.reduceat(matches[4], group_starts),
        ]
    )


def _group_matches_by_item(
    matches: np.ndarray,
    index: _QGramIndex,
    is_short: np.ndarray,
    per_item: bool,
    max_edits: int,
) -> np.ndarray:
    """Convert segment matches to item matches, each with a count of the items it represents."""
    matches, results = _merge_matches(matches), []
    for doc_matches in np.split(
        matches, np.flatnonzero(np.diff(matches[0])) + 1, axis=1
    ):
        item_lists = [index.owners[pattern_id] for pattern_id in doc_matches[1]]
        doc_matches = np.repeat(doc_matches, list(map(len, item_lists)), axis=1)
        doc_matches[1] = list(chain.from_iterable(item_lists))
        doc_matches = _merge_matches(doc_matches)
        short_mask = is_short[doc_matches[1]]
        # Treat spans as equal when their endpoints differ by no more than the allowed edits could shift them.
        group_ids = (
            np.arange(len(short_mask)) if per_item else short_mask.astype(np.int64)
        )
        for endpoints in doc_matches[3:]:
            order = np.lexsort((endpoints, group_ids))
            exceeds_tolerance = np.diff(endpoints[order], prepend=0) > np.where(
                short_mask[order], 0, 2 * max_edits
            )
            group_ids[order] = np.cumsum(
                exceeds_tolerance | (np.diff(group_ids[order], prepend=0) > 0)
            )
        order = np.lexsort((doc_matches[2], group_ids))
        _, group_starts, counts = np.unique(
            group_ids[order], return_index=True, return_counts=True
        )
        results.append(np.vstack([doc_matches[:, order[group_starts]], counts]))
    return np.hstack(results)


def _find_candidate_bands(
    index: _QGramIndex,
    positions: np.ndarray,
    slots: np.ndarray,
    edit_budgets: np.ndarray,
    min_hits: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the segment ids and lowest diagonals of the bands that meet the q-gram lemma's hit threshold."""
    width = index.segments.shape[1]
    posting_starts = index.slot_starts[slots]
    counts = index.slot_starts[slots + 1] - posting_starts
    num_hits = int(counts.sum())
    if num_hits > _HITS_AT_A_TIME and len(positions) > 8 * width:
        middle = len(positions) // 2
        for half in (slice(middle + width), slice(middle - width, None)):
            yield from _find_candidate_bands(
                index, positions[half], slots[half], edit_budgets, min_hits
            )
        return
    posting_indices = np.arange(num_hits) + np.repeat(
        posting_starts - (np.cumsum(counts) - counts), counts
    )
    # Sort by segment and diagonal. Each hit starts a band, which qualifies if it contains the next min_hits - 1 hits.
    hits = np.sort(index.postings[posting_indices] + np.repeat(positions, counts))
    segment_ids = hits >> 32
    window_ends = np.arange(num_hits) + min_hits[segment_ids] - 1
    bands = np.unique(
        hits[
            (window_ends < num_hits)
            & (hits.take(window_ends, mode="clip") - hits <= edit_budgets[segment_ids])
        ]
    )
    for start in range(0, len(bands), _ALIGNMENT_BATCH_SIZE):
        batch = bands[start : start + _ALIGNMENT_BATCH_SIZE]
        yield batch >> 32, (batch & 0xFFFFFFFF) - width


def _verify_candidates(
    codes: np.ndarray,
    index: _QGramIndex,
    bands: Iterator[tuple[np.ndarray, np.ndarray]],
    edit_budgets: np.ndarray,
    reach: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the segment ids, edit distances and end positions of the passages that match in the candidate bands."""
    for segment_ids, starts in bands:
        # All passages in a segment share its middle section, so that section's edit distance is a lower bound.
        last_offsets = (
            index.openings.shape[1]
            - 1
            - index.openings[segment_ids, ::-1].argmax(axis=1)
        )
        edits, _ = _align(
            codes,
            index,
            segment_ids,
            last_offsets,
            index.lengths[segment_ids] - last_offsets,
            starts,
            reach,
        )
        band_ids, offsets = np.nonzero(
            index.openings[segment_ids] & (edits <= edit_budgets[segment_ids])[:, None]
        )
        for batch_start in range(0, len(band_ids), _ALIGNMENT_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _ALIGNMENT_BATCH_SIZE)
            batch_segments = segment_ids[band_ids[batch]]
            edits, ends = _align(
                codes,
                index,
                batch_segments,
                offsets[batch],
                index.lengths[batch_segments],
                starts[band_ids[batch]],
                reach,
            )
            is_match = edits <= edit_budgets[batch_segments]
            if is_match.any():
                yield batch_segments[is_match], edits[is_match], ends[is_match]


def _align(
    codes: np.ndarray,
    index: _QGramIndex,
    segment_ids: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    starts: np.ndarray,
    reach: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment slice's banded edit distance and end position, within ``reach`` diagonals of its start."""
    max_length = int(lengths.max())
    band_width = 2 * reach + 1
    positions = starts + offsets + np.arange(-reach, max_length + reach)[:, None]
    texts = np.where(
        (positions >= 0) & (positions < len(codes)),
        codes.take(positions, mode="clip"),
        GAP,
    )
    patterns = index.segments.take(
        segment_ids * index.segments.shape[1]
        + offsets
        + np.arange(max_length)[:, None],
        mode="clip",
    )
    costs = np.zeros(
        (band_width, len(segment_ids)), np.min_scalar_type(max_length + band_width)
    )
    shifts = [1 << bit for bit in range((band_width - 1).bit_length())]
    for position in range(max_length):
        next_costs = costs + (
            texts[position : position + band_width] != patterns[position]
        )
        np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
        # Each skipped document character (an insertion) moves the alignment up one diagonal.
        for shift in shifts:
            np.minimum(
                next_costs[shift:], next_costs[:-shift] + shift, out=next_costs[shift:]
            )
        costs = np.where(position < lengths, next_costs, costs)
    return (
        costs.min(axis=0).astype(np.int64),
        starts + offsets + lengths + costs.argmin(axis=0) - reach,
    )
