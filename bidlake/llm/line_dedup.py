"""Deduplicate runs of lines across a corpus by winnowing (Schleimer et al., 2003), keeping the first occurrence.

The minimum line hash in each window long enough to count as a run is selected as a fingerprint. Identical windows
select the same line, so every duplicate shares a fingerprint with its original. Only fingerprints are joined, and
only repeated ones are extended left and right until they span a run. Each candidate run is compared with its first
occurrence rather than pairwise, so even a line shared by a third of the documents causes no join explosion. Short
texts and common single lines do not fill a window, so they are matched directly by hash. Barring 64-bit hash
collisions, the result is the same as comparing all runs.
"""

from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrays_zip,
    arrow_udf,
    col,
    collect_set,
    count_distinct,
    explode,
    get,
    inline,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from bidlake.llm.documents import document_key, unique_column_name, text_bytes
from bidlake.operators.skew import HotKeys, find_hot_keys, salted_lookup_join
from bidlake.storage.scratch import materialize, workspace


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_bytes: int = 200, min_documents: int = 10
) -> DataFrame:
    """Remove duplicate runs of lines from ``text`` and add a ``lines_removed`` count, keeping every row.

    A run is ``min_lines`` consecutive lines, fewer lines totalling at least ``min_bytes``, or a single line of any
    length found in at least ``min_documents`` documents. A run is removed if it also occurs in a document with a
    smaller id (nulls first) or starts earlier in the same document. Lines are split on LF and compared with
    surrounding whitespace stripped. Blank lines are ignored for matching and removed only between two removed lines.

    Null text stays null. A full duplicate of another text, however short, keeps only its leading and trailing blank
    lines. Rows with the same id and text count as one document and get the same result; different texts with the same
    id are ordered by hash. Empty input produces no rows. Texts are not truncated. Other columns are preserved, except
    that an existing ``lines_removed`` is overwritten.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    spans_col, result_col = (
        unique_column_name(docs, base_name) for base_name in ("spans", "cut")
    )
    with workspace(docs.sparkSession) as scratch_dir:
        winnowed_df = docs.select(
            document_key().alias("key"), _winnow(min_lines, min_bytes).alias("lines")
        )
        lines = materialize(winnowed_df.select("key", "lines.*"), scratch_dir / "lines")
        hot_keys = find_hot_keys(lines, "key")
        short_runs = _short_text_runs(lines, min_lines).union(
            _common_line_runs(lines, min_documents)
        )
        runs = materialize(
            _expand_candidate_runs(lines, hot_keys, min_lines, min_bytes).union(
                short_runs
            ),
            scratch_dir / "runs",
        )
        duplicate_spans = materialize(_find_duplicate_spans(runs))
    keyed_df = docs.select(document_key().alias("key"), struct("*").alias("row"))
    has_duplicates = col(spans_col).isNotNull()
    return (
        salted_lookup_join(keyed_df, duplicate_spans, hot_keys, "left")
        .select("row.*", col("spans").alias(spans_col))
        .withColumn(
            result_col,
            _remove_spans(when(has_duplicates, text_bytes()), col(spans_col)),
        )
        .withColumn(
            "text",
            when(has_duplicates, col(result_col).text.cast("string")).otherwise(
                col("text")
            ),
        )
        .withColumn("lines_removed", col(result_col).removed)
        .drop(spans_col, result_col)
    )


def _winnow(min_lines: int, min_bytes: int) -> Column:
    """Return the ``hashes``, ``sizes`` and ``numbers`` of non-blank lines, and the ``selected`` fingerprint indices."""

    @arrow_udf(
        "hashes array<long>, sizes array<int>, numbers array<int>, selected array<int>"
    )
    def winnow(texts: pa.Array) -> pa.Array:
        hashes, sizes, line_numbers, offsets = [], [], [], [0]
        for text in texts.to_pylist():
            lines = [line.strip() for line in (text or b"").split(b"\n")]
            hashes += map(xxhash.xxh64_intdigest, filter(None, lines))
            sizes += filter(None, map(len, lines))
            line_numbers += compress(range(len(lines)), lines)
            offsets.append(len(hashes))
        hashes = np.array(hashes, np.uint64).view(np.int64)
        sizes, line_numbers, offsets = (
            np.array(values, np.int32) for values in (sizes, line_numbers, offsets)
        )
        selected = _sliding_window_minima(hashes, sizes, offsets, min_lines, min_bytes)
        selected_offsets = np.searchsorted(selected, offsets).astype(np.int32)
        positions = (
            selected - np.repeat(offsets[:-1], np.diff(selected_offsets))
        ).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values)
            for values in (hashes, sizes, line_numbers)
        ]
        return pa.StructArray.from_arrays(
            [*list_arrays, pa.ListArray.from_arrays(selected_offsets, positions)],
            ["hashes", "sizes", "numbers", "selected"],
        )

    return winnow(text_bytes())


def _sliding_window_minima(
    hashes: np.ndarray,
    sizes: np.ndarray,
    offsets: np.ndarray,
    min_lines: int,
    min_bytes: int,
) -> np.ndarray:
    """Return the batch-level indices of each window's rightmost minimum hash, vectorized over all windows."""
    starts = min_indices = np.arange(len(hashes))
    doc_ends = np.repeat(offsets[1:], np.diff(offsets))
    window_bytes = np.zeros(len(hashes), np.int64)
    selected = np.zeros(len(hashes), bool)
    for step in range(min_lines):
        in_bounds = starts + step < doc_ends[starts]
        starts = starts[in_bounds]
        min_indices = min_indices[in_bounds]
        window_bytes = window_bytes[in_bounds] + sizes[starts + step]
        min_indices = np.where(
            hashes[starts + step] <= hashes[min_indices], starts + step, min_indices
        )
        selected[min_indices[(window_bytes >= min_bytes) | (step + 1 == min_lines)]] = (
            True
        )
    return np.flatnonzero(selected)


def _expand_candidate_runs(
    lines: DataFrame, hot_keys: HotKeys, min_lines: int, min_bytes: int
) -> DataFrame:
    """Expand repeated fingerprints into runs of up to ``min_lines``, each with its hash, document key and line span."""
    postings = lines.select("key", "hashes", explode("selected").alias("place")).select(
        "key", "place", get("hashes", "place").alias("fingerprint")
    )
    repeated_fingerprints = (
        postings.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matched_df = salted_lookup_join(
        postings, repeated_fingerprints, find_hot_keys(postings, "fingerprint"), "semi"
    )
    positions = matched_df.groupBy("key").agg(collect_set("place").alias("places"))

    candidate_windows = array(
        *(
            struct(lit(left).alias("left"), lit(width).alias("width"))
            for width in range(1, min_lines + 1)
            for left in range(width)
        )
    )
    start = col("place") - col("left")
    width = col("width")
    run_bytes = sum(
        when(width > step, get("sizes", start + step)).otherwise(0)
        for step in range(min_lines)
    )
    return (
        salted_lookup_join(lines, positions, hot_keys)
        .withColumn("place", explode("places"))
        .select("*", inline(candidate_windows))
        .filter(
            (start >= 0)
            & (start + width <= size("hashes"))
            & ((width == min_lines) | (run_bytes >= min_bytes))
        )
        .select(
            xxhash64(F.slice("hashes", start + 1, width)).alias("run"),
            "key",
            get("numbers", start).alias("first"),
            get("numbers", start + width - 1).alias("last"),
        )
    )


def _short_text_runs(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return one ``run`` per text shorter than ``min_lines``, hashed so it matches only other complete texts."""
    return lines.filter(size("hashes").between(1, min_lines - 1)).select(
        xxhash64("hashes", lit("whole")).alias("run"),
        "key",
        array_min("numbers").alias("first"),
        array_max("numbers").alias("last"),
    )


def _common_line_runs(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return a single-line ``run`` for each occurrence of a line found in at least ``min_documents`` documents."""
    postings = lines.select("key", inline(arrays_zip("hashes", "numbers"))).toDF(
        "key", "line", "number"
    )
    common_lines = postings.groupBy("line").agg(
        count_distinct("key").alias("documents")
    )
    common_lines = materialize(
        common_lines.filter(col("documents") >= min_documents).select("line")
    )
    return salted_lookup_join(
        postings, common_lines, find_hot_keys(postings, "line"), "semi"
    ).select(
        xxhash64("line").alias("run"),
        "key",
        col("number").alias("first"),
        col("number").alias("last"),
    )


def _find_duplicate_spans(runs: DataFrame) -> DataFrame:
    """Collect the line spans of duplicate runs per document, excluding each run's first occurrence in the corpus."""
    position = struct("key", "first")
    originals = runs.groupBy("run").agg(F.min(position).alias("original"))
    duplicates = salted_lookup_join(runs, originals, find_hot_keys(runs, "run")).filter(
        position != col("original")
    )
    return duplicates.groupBy("key").agg(
        collect_set(array("first", "last")).alias("spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    @arrow_udf("text binary, removed int")
    def remove_lines(texts: pa.Array, batch_spans: pa.Array) -> pa.Array:
        cleaned_texts, removed_counts = [], []
        for doc_text, doc_spans in zip(texts.to_pylist(), batch_spans.to_pylist()):
            lines = (doc_text or b"").split(b"\n")
            keep_mask = np.ones(len(lines), bool)
            for first, last in doc_spans or ():
                keep_mask[first : last + 1] = False
            for prev_index, next_index in pairwise(
                index for index, line in enumerate(lines) if line.strip()
            ):
                if not keep_mask[prev_index] and not keep_mask[next_index]:
                    keep_mask[prev_index:next_index] = False
            cleaned_texts.append(b"\n".join(compress(lines, keep_mask)))
            removed_counts.append(len(lines) - np.count_nonzero(keep_mask))
        columns = [
            pa.array(cleaned_texts, pa.binary()),
            pa.array(removed_counts, pa.int32()),
        ]
        return pa.StructArray.from_arrays(columns, ["text", "removed"])

    return remove_lines(text, spans)
