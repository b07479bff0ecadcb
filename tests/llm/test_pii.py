"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from bidlake.llm import pii
from bidlake.llm.documents import load
from bidlake.llm.lstm_crf import (
    Tagger,
    decode_tags,
    init_tagger,
    loss_and_gradient,
    tabulated_tanh,
    tag_scores,
)
from bidlake.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from bidlake.llm.queries import personal_data
from tests.llm.support import (
    make_corpus,
    has_clashing_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# PII values that the regex patterns miss, in sentences held out from training.
NON_REGEX_PII_CASES = [
    ("Please call our front desk on {} before noon.", "phone", "(202) 555-0143"),
    ("Her mobile is {}, if it is urgent.", "phone", "202-555-0178"),
    ("The London office answers {} on weekdays.", "phone", "020 7946 0958"),
    ("Write to {} with any questions.", "email", "robin [at] example [dot] org"),
    ("Contact: {}", "email", "kim.lee(at)example.com"),
    (
        "The request came from {} last night.",
        "ip",
        "2001:0db8:85a3:0000:0000:8a2e:0370:7334",
    ),
    ("Block {} at the firewall.", "ip", "192[.]0[.]2[.]146"),
    ("I typed {} and it was declined.", "card", "4111 1111 1111 1112"),
    ("Card {} expires soon.", "card", "5500.0000.0000.0004"),
]
NON_PII_TEXTS = [
    "The meeting on 2031-04-17 starts at 09:30 and ends at 11:45.",
    "Version 2.14.1 fixes 37 bugs and costs $19.99, or 15% less than in 2029.",
    "Commit 9fceb02d0ae598e95dc970b74767f19372d61af8 was reverted by @maintainer.",
    "About 1,250,000 people lived there between 1914-1918 (see page 212).",
    "Look at the map on https://example.org/maps/12 or at the end of the book.",
]


def by_the_patterns(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn_sum = sum(digits[::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *m.span())
        for kind in PATTERNS
        for m in re.finditer(PATTERNS[kind], text)
        if is_valid(kind, m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark, data_dir):
    return pii.fit_personal_data(load(spark, data_dir, "documents"))


def detect_spans(texts, tagger):
    return pii.spans_of(texts, tagger, pii._build_symbol_table())


def make_small_tagger(rng):
    return Tagger(
        *(rng.normal(0, 0.5, weights.shape) for weights in init_tagger(4, 3, 2, rng))
    )


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"aé@@...  -+()\n٣",
        "1",
        "25",
        "255",
        "256",
        "0000",
        "1.2",
        "+1 ",
        "b.c",
        "4111111111111111",
        "555",
    ]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(20_000)]
    actual = [[span[:3] for span in find_pattern_spans(text)] for text in texts]
    assert actual == list(map(by_the_patterns, texts))
    assert {span[0] for spans in actual for span in spans} == set(PII_KINDS)


@pytest.mark.parametrize("run", ["a", "9", "a@", "1 ", "+1(", "999."])
def test_repetitive_input_takes_linear_time(run):
    assert find_pattern_spans(run * 300_000) == []


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model, (symbols, tags) = make_small_tagger(rng), rng.integers(3, size=(2, 5, 3))
    loss, gradients = loss_and_gradient(model, symbols, tags)
    for weights, gradient in zip(model, gradients):
        for index in np.ndindex(weights.shape):
            weights[index] += 1e-6
            assert (
                loss_and_gradient(model, symbols, tags)[0] - loss
            ) / 1e-6 == pytest.approx(gradient[index], abs=1e-4)
            weights[index] -= 1e-6


def test_scores_match_reference_lstm():
    model = make_small_tagger(np.random.default_rng(1))
    symbols = [0, 3, 1, 1, 2]
    expected = np.tile(model.biases.T, (5, 1))
    for direction, timesteps in enumerate([range(5), range(4, -1, -1)]):
        hidden_state = cell_state = np.zeros(2)
        for timestep in timesteps:
            preactivations = (
                model.gates[direction]
                @ [*hidden_state, *model.embedding[:, symbols[timestep]], 1]
            ).reshape(4, 2)
            output_gate, input_gate, forget_gate = 1 / (1 + np.exp(-preactivations[:3]))
            cell_state = forget_gate * cell_state + input_gate * np.tanh(
                preactivations[3]
            )
            hidden_state = output_gate * np.tanh(cell_state)
            expected[timestep] += model.emissions[direction] @ hidden_state
    assert np.allclose(tag_scores(model, np.array(symbols)[:, None])[:, :, 0], expected)


def test_lookup_table_scores_approximate_exact_scores():
    inputs = np.linspace(-600, 600, 1_000_001, dtype=np.float32)
    assert (
        np.abs(tabulated_tanh()(inputs, np.empty_like(inputs)) - np.tanh(inputs)).max()
        < 0.002
    )
    rng = np.random.default_rng(1)
    model = make_small_tagger(rng)
    symbols = rng.integers(4, size=(500, 20))
    float32_model = Tagger(*(weights.astype(np.float32) for weights in model))
    assert np.allclose(
        tag_scores(float32_model, symbols), tag_scores(model, symbols), atol=0.01
    )


def test_decoding_matches_exhaustive_search():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(4, 3, 300))
    transitions = rng.normal(size=(3, 3))
    scores[:, 0] += np.linspace(0, 7, 300)
    for emissions, decoded_tags in zip(
        scores.transpose(2, 0, 1), decode_tags(scores, transitions).T
    ):
        paths = np.array(list(product(range(3), repeat=4)))
        path_scores = emissions[range(4), paths].sum(axis=1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        assert np.array_equal(decoded_tags, paths[path_scores.argmax()])


def test_model_detects_pii_missed_by_patterns_without_false_positives(tagger):
    actual = detect_spans(
        [sentence.format(value) for sentence, _, value in NON_REGEX_PII_CASES], tagger
    )
    expected = [
        (kind, sentence.index("{"), len(value))
        for sentence, kind, value in NON_REGEX_PII_CASES
    ]
    assert actual == [
        [Span(kind, start, start + length, True)] for kind, start, length in expected
    ]
    assert detect_spans(NON_PII_TEXTS, tagger) == [[]] * len(NON_PII_TEXTS)


def test_detects_one_complete_span_across_window_boundaries(tagger, monkeypatch):
    monkeypatch.setattr(pii, "_WINDOWS_AT_A_TIME", 31)
    filler = random_text(0, 200)
    starts = range(pii.WINDOW_CORE - 60, pii.WINDOW_CORE + 40)
    for _, kind, value in NON_REGEX_PII_CASES[::5]:
        texts = [f"{filler[: start - 1]} {value} {filler[:200]}" for start in starts]
        assert detect_spans(texts, tagger) == [
            [Span(kind, start, start + len(value), True)] for start in starts
        ]


@pytest.mark.parametrize(
    "parts", [[(5, 8)], [(10, 11)], [(5, 9), (13, 15)], [(6, 7), (7, 17)]]
)
def test_partial_spans_merge_to_cover_full_number(parts):
    votes = [
        (start, end, PII_KINDS.index("phone"), end - start) for start, end in parts
    ]
    assert pii._merge_overlapping_spans(
        "Call 202-555-0178. 12 lines are open.", votes
    ) == [Span("phone", 5, 17, True)]


def test_scans_and_redacts_edge_case_rows(spark, tagger, folder):
    long_text = random_text(1, 100_000)
    expected = {
        None: None,
        "": "",
        "a\0": "a\0",
        "📚 é kim@example.org": "📚 é [EMAIL]",
        "to kim@192.0.2.1 or +1 (202) 555-0143.": "to [EMAIL] or [PHONE].",
        f"{long_text} 202-555-0178": f"{long_text} [PHONE]",
    }
    docs = with_conflicting_columns(
        make_corpus(spark, [(None, text, 7) for text in expected] * 2, "spans int")
    )
    pii.save_tagger(tagger, folder / "tagger.json")
    annotated_df = pii.find_personal_data(docs, pii.load_tagger(folder / "tagger.json"))
    assert annotated_df.filter("text LIKE '📚%'").first().spans == [
        ("email", 4, 19, False)
    ]
    assert to_multiset(pii.redact(annotated_df).select("text")) == to_multiset(
        [*zip(expected.values())] * 2
    )
    assert has_clashing_columns(pii.redact(annotated_df))
    assert pii.redact(pii.find_personal_data(docs.limit(0), tagger)).collect() == []


def test_training_supports_custom_labels_sample_limit_and_empty_input(
    spark, monkeypatch
):
    assert len(pii.fit_personal_data(make_corpus(spark, []), steps=1)) == len(
        Tagger._fields
    )
    monkeypatch.setattr(pii, "fit_snippets", lambda labelled, *_: labelled)
    annotations = [("phone", 5, 8), ("name", 0, 4), None, (None, 1, 2), ("ip", 3, 99)]
    rows = [(1, "dial 110", annotations), (2, "a@b.example", None), (3, None, [])]
    docs = make_corpus(
        spark, rows, "marks array<struct<kind: string, start: int, end: int>>"
    )
    expected = [
        ("", []),
        ("a@b.example", [Span("email", 0, 11)]),
        ("dial 110", [Span("phone", 5, 8)]),
    ]
    assert sorted(pii.fit_personal_data(docs, "marks")) == expected
    assert len(pii.fit_personal_data(docs, "marks", sample_size=1)) == 1


def test_query_preserves_pattern_spans_and_does_not_flag_clean_documents(
    spark, data_dir, tagger, monkeypatch
):
    monkeypatch.setattr(pii, "fit_personal_data", lambda docs: tagger)
    texts = dict(load(spark, data_dir, "documents").select("doc_id", "text").collect())
    for row in personal_data(spark, data_dir).collect():
        text = texts.pop(row.doc_id)
        pattern_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in by_the_patterns(text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in pattern_spans) for kind in PII_KINDS
        )
        assert set(row.spans.split(",")) >= set(pattern_spans)
        # Card numbers with an invalid checksum are also covered; two adjacent numbers may share one span.
        covered_offsets = {
            offset
            for span in re.findall(r"card:(\d+):(\d+)", row.spans)
            for offset in range(*map(int, span))
        }
        assert all(
            covered_offsets >= set(range(*card_match.span()))
            for card_match in re.finditer(r"\b[0-9]{16}\b", text)
        )
        assert re.search("[0-9@]", text) or not row.spans
    assert not texts
