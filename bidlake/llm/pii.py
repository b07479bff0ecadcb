"""Finds and redacts email addresses, IP addresses, card numbers and phone numbers.

Patterns match the standard formats, and their spans are always kept. A character-level BiLSTM-CRF also scans every text
in full and adds what they miss, such as national phone numbers, IPv6, ``name [at] host`` and mistyped card numbers.

Texts are split into overlapping windows, so that batches have a fixed shape regardless of text length. Each window is
decoded independently. A span is kept if it overlaps the window's core, where the model has enough context on both
sides, and the spans of all windows are then merged per text. The model is a few kilobytes, and no shuffle is needed.
"""

import json
import re
import string
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    lit,
    size,
    to_json,
    transform,
    when,
    xxhash64,
)

from bidlake.llm.characters import all_characters, code_points
from bidlake.llm.documents import decode_texts, split_batches, text_bytes
from bidlake.llm.lstm_crf import (
    OUTSIDE_TAG,
    Tagger,
    decode_tags,
    fit_tagger,
    tag_scores,
)
from bidlake.llm.pii_examples import (
    SNIPPET_LENGTH,
    Snippet,
    sample_snippets,
    generate_synthetic_snippets,
)
from bidlake.llm.pii_patterns import PII_KINDS, Span, sort_spans, find_pattern_spans
from bidlake.llm.sampling import sample_by_hash
from bidlake.storage.location import Location

WINDOW_CORE = 448
WINDOW_MARGIN = 32

_WINDOWS_AT_A_TIME = 800
_SNIPPETS_PER_TEXT = 2
_NUM_SYNTHETIC_SNIPPETS = 12_000
# The model's vocabulary: unknown characters, whitespace, digits, non-ASCII letters, and then the rest of ASCII.
_ALPHABET = "\0 0é" + string.ascii_lowercase + string.punctuation
# BIO tagging: the outside tag, followed by a begin tag and an inside tag for each kind.
_NUM_TAGS = 1 + 2 * len(PII_KINDS)
# Matches a position inside a word or a grouped number, where no span may begin or end.
_MID_TOKEN_PATTERN = re.compile(
    r"(?<=[A-Za-z0-9])[A-Za-z0-9]|(?<=[0-9])[-./][0-9]|(?<=[0-9][-./])[0-9]"
)
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, learned: boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "learned": pa.bool_(),
        }
    )
)


def fit_personal_data(
    docs: DataFrame,
    spans: str | None = None,
    sample_size: int = 1000,
    hidden_size: int = 8,
    steps: int = 600,
) -> Tagger:
    """Train the tagger on a few snippets from each of at most ``sample_size`` documents, and on synthetic examples.

    ``spans`` names a label column, an array of ``kind``, ``start`` and ``end``; labels with unknown kinds or nulls are
    ignored. Unlabelled text is labelled by the patterns. Sampling hashes ``doc_id``, so reruns are deterministic, and
    the input may be empty. Inference time is proportional to ``hidden_size``, the size of the LSTM's hidden state.
    """
    labels = to_json(spans) if spans else lit(None).cast("string")
    ids = sample_by_hash(docs.select("doc_id"), sample_size, "doc_id")
    sample = docs.select("doc_id", text_bytes(), labels.alias("labels")).join(
        broadcast(ids), "doc_id", "semi"
    )
    snippets = (
        sample.mapInArrow(_cut, "snippet string")
        .distinct()
        .orderBy(xxhash64("snippet"), "snippet")
    )
    parsed = (
        json.loads(snippet)
        for (snippet,) in snippets.limit(2 * _SNIPPETS_PER_TEXT * sample_size).collect()
    )
    return fit_snippets(
        [(text, [Span(*span) for span in raw_spans]) for text, raw_spans in parsed],
        hidden_size,
        steps,
    )


def fit_snippets(labelled: Sequence[Snippet], hidden_size: int, steps: int) -> Tagger:
    """Train a tagger on labelled snippets, plus synthetic ones that use the span-free snippets as background text."""
    snippets = [
        *labelled,
        *generate_synthetic_snippets(
            [text for text, spans in labelled if not spans], _NUM_SYNTHETIC_SNIPPETS
        ),
    ]
    tags = np.full((SNIPPET_LENGTH, len(snippets)), OUTSIDE_TAG, np.uint8)
    for snippet_tags, (_, spans) in zip(tags.T, snippets):
        for span in spans:
            snippet_tags[span.start : span.end] = 2 + 2 * PII_KINDS.index(span.kind)
            snippet_tags[span.start] -= 1
    symbols = _encode_texts(
        [text for text, _ in snippets], SNIPPET_LENGTH, _build_symbol_table()
    )
    return fit_tagger(symbols, tags, len(_ALPHABET), _NUM_TAGS, hidden_size, steps)


def save_tagger(tagger: Tagger, file: Location) -> None:
    """Write the weights to a new file, so that later runs can skip training."""
    file.write_text(json.dumps([weights.tolist() for weights in tagger]))


def load_tagger(file: Location) -> Tagger:
    """Load a tagger written by :func:`save_tagger`."""
    return Tagger(
        *(np.array(weights, np.float32) for weights in json.loads(file.read_text()))
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column with the PII detected in each row's full text, sorted by start and then by kind.

    A span has a ``kind``, code point offsets ``start`` and ``end`` (exclusive), and a ``learned`` flag. The model adds
    a span only if it contains a letter or digit that no pattern matched. Spans depend only on the text, and null or
    empty text has none. An existing ``spans`` column is replaced; other columns and duplicate rows are preserved.
    Empty input returns no rows.
    """

    @arrow_udf(_SPANS_SCHEMA)
    def detect_spans_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        detect = partial(spans_of, tagger=tagger, table=_build_symbol_table())
        return (
            pa.array(detect(decode_texts(texts)), _SPANS_ARROW_TYPE)
            for texts in split_batches(batches)
        )

    return docs.withColumn("spans", detect_spans_udf(text_bytes()))


def redact(annotated_docs: DataFrame) -> DataFrame:
    """Replace the PII found by :func:`find_personal_data` with placeholders such as ``[EMAIL]``, and drop ``spans``.

    Overlapping spans share the first span's placeholder. Text without spans, including null, is unchanged.
    """

    @arrow_udf("string")
    def mask_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, decode_texts(texts), spans.to_pylist()), pa.string()
        )

    has_spans = size("spans") > 0
    text = when(
        has_spans, mask_spans_udf(when(has_spans, text_bytes()), "spans")
    ).otherwise(col("text"))
    return annotated_docs.withColumn("text", text).drop("spans")


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def spans_of(
    texts: Sequence[str], tagger: Tagger, table: np.ndarray
) -> list[list[Span]]:
    """Detect the PII spans in each text of a batch."""
    candidates = [[] for _ in texts]
    cores = (
        (row, start)
        for row, text in enumerate(texts)
        for start in range(0, len(text), WINDOW_CORE)
    )
    while batch := list(islice(cores, _WINDOWS_AT_A_TIME)):
        windows = [_extract_window(texts[row], start) for row, start in batch]
        scores = tag_scores(
            tagger, _encode_texts(windows, WINDOW_CORE + 2 * WINDOW_MARGIN, table)
        )
        for window, kind, start, end in _tags_to_spans(
            decode_tags(scores, tagger.transitions)
        ):
            row, core_start = batch[window]
            core_overlap = min(end, WINDOW_MARGIN + WINDOW_CORE) - max(
                start, WINDOW_MARGIN
            )
            if core_overlap > 0:
                offset = core_start - WINDOW_MARGIN
                candidates[row].append(
                    (
                        max(start + offset, 0),
                        min(end + offset, len(texts[row])),
                        kind,
                        core_overlap,
                    )
                )
    return [
        _merge_pattern_spans(text, _merge_overlapping_spans(text, text_candidates))
        for text, text_candidates in zip(texts, candidates)
    ]


def _extract_window(text: str, core_start: int) -> str:
    start = core_start - WINDOW_MARGIN
    return " " * -start + text[max(start, 0) : core_start + WINDOW_CORE + WINDOW_MARGIN]


def _build_symbol_table() -> np.ndarray:
    characters = all_characters()
    predicates = (np.strings.isspace, np.strings.isdecimal, np.strings.isalpha)
    table = np.select(
        [predicate(characters) for predicate in predicates],
        np.arange(1, 4, dtype=np.uint8),
        0,
    )
    for symbol, character in enumerate(_ALPHABET):
        table[[ord(character), ord(character.upper())]] = symbol
    return table


def _encode_texts(texts: Sequence[str], length: int, table: np.ndarray) -> np.ndarray:
    """Encode each text as a column of symbols, right-padded with spaces to ``length``."""
    joined = "".join(text.ljust(length) for text in texts)
    return np.ascontiguousarray(
        table.take(code_points(joined)).reshape(len(texts), length).T
    )


def _tags_to_spans(tags: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """Convert BIO tags to one ``(window, kind, start, end)`` tuple per span."""
    windows = np.flatnonzero(tags.any(axis=0))
    tags = np.pad(tags.take(windows, axis=1).T, [(0, 0), (1, 1)])
    kinds = (tags + 1) // 2
    is_boundary = (kinds[:, 1:] != kinds[:, :-1]) | (tags[:, 1:] % 2 == 1)
    rows, starts = np.nonzero(is_boundary & (kinds[:, 1:] > 0))
    _, ends = np.nonzero(is_boundary & (kinds[:, :-1] > 0))
    return zip(
        *(
            column.tolist()
            for column in (windows[rows], kinds[rows, starts + 1] - 1, starts, ends)
        )
    )


def _merge_overlapping_spans(
    text: str, candidates: list[tuple[int, int, int, int]]
) -> list[Span]:
    """Merge overlapping spans, choosing the kind predicted for the most characters within window cores.

    Spans are first widened to whole words and numbers, because masking part of a value would leave the rest readable.
    """
    merged, merged_end = [], 0
    for start, end, kind, core_overlap in sorted(candidates):
        while start >= merged_end and _MID_TOKEN_PATTERN.match(text, start):
            start -= 1
        if start >= merged_end:
            merged.append([start, end, [0] * len(PII_KINDS)])
        merged_end = max(merged_end, end)
        while _MID_TOKEN_PATTERN.match(text, merged_end):
            merged_end += 1
        merged[-1][1] = merged_end
        merged[-1][2][kind] += core_overlap
    return [
        Span(PII_KINDS[votes.index(max(votes))], start, end, True)
        for start, end, votes in merged
    ]


def _merge_pattern_spans(text: str, learned: Sequence[Span]) -> list[Span]:
    pattern_spans = find_pattern_spans(text)
    if not learned:
        return pattern_spans
    covered = np.zeros(len(text), bool)
    for span in pattern_spans:
        covered[span.start : span.end] = True

    def has_uncovered_alnum(span: Span) -> bool:
        return any(
            text[span.start + offset].isalnum()
            for offset in np.flatnonzero(~covered[span.start : span.end])
        )

    return sort_spans([*pattern_spans, *filter(has_uncovered_alnum, learned)])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        snippets = []
        for text, labels in zip(
            decode_texts(batch["text"]), batch["labels"].to_pylist()
        ):
            # The model cannot see digit values, so a failed checksum must not make a card number a negative example.
            spans = (
                find_pattern_spans(text, checksums=False)
                if labels is None
                else _parse_label_spans(labels, len(text))
            )
            snippets += map(
                json.dumps, sample_snippets(text, spans, _SNIPPETS_PER_TEXT)
            )
        yield pa.record_batch({"snippet": pa.array(snippets, pa.string())})


def _parse_label_spans(labels: str, text_length: int) -> list[Span]:
    spans = (
        Span(label.get("kind"), label.get("start", -1), label.get("end", -1))
        for label in json.loads(labels)
        if label
    )
    return [
        span
        for span in spans
        if span.kind in PII_KINDS and 0 <= span.start < span.end <= text_length
    ]


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
