import random

import numpy as np
import pytest

from bidlake.llm import characters, decontamination, documents
from bidlake.llm.decontamination import MatchConfig, drop_leaks, find_leaks
from bidlake.llm.documents import load
from bidlake.llm.queries import benchmark_leaks
from tests.llm.support import (
    make_corpus,
    has_clashing_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, with_row_counter, table


def make_benchmark_df(spark, *items):
    return table(spark, "item_id long, text string", items)


def substring_edit_distance(passage, text):
    """Return the minimum edit distance from the passage to any substring of the text, using the full DP table."""
    codes = np.frombuffer(text.encode(), np.uint8)
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for character in passage.encode():
        next_costs = np.minimum(
            costs + 1, [costs[0] + 1, *(costs[:-1] + (codes != character))]
        )
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return costs.min()


def apply_random_edits(text, num_edits, rng):
    """Corrupt the text with random substitutions, insertions and deletions."""
    for _ in range(num_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "b", "c"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("small_blocks", [False, True])
def test_leaks_match_brute_force_alignment(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(characters, "_BLOCK_CHARACTERS", 700)
        monkeypatch.setattr(documents, "_BYTES_AT_A_TIME", 2000)
        monkeypatch.setattr(decontamination, "_HITS_AT_A_TIME", 100)
    rng = random.Random(0)

    def random_letters(count):
        return "".join(rng.choices("abc", k=count))

    items = [random_letters(count) for count in (24, 33, 40, 41, 75)]
    texts = [
        random_letters(rng.choice([0, 90]))
        + apply_random_edits(item, edits, rng)
        + random_letters(rng.choice([0, 300]))
        for item in items
        for edits in range(14)
    ]
    expected = []
    for item_id, item in enumerate(items):
        passages = {
            item[start : start + 40]
            for start in [*range(0, len(item) - 40, 10), max(len(item) - 40, 0)]
        }
        for doc_id, text in enumerate(texts):
            edits = min(
                substring_edit_distance(passage, f" {text} ") for passage in passages
            )
            expected += [(doc_id, item_id, int(edits))] * int(
                edits <= min(len(item), 40) // 8
            )
    config = MatchConfig(
        passage_length=40, stride=10, error_rate=0.125, q=5, shortest_item=20
    )
    docs = make_corpus(spark, enumerate(texts))
    block_size = 100 if small_blocks else 1000
    leaks_df = find_leaks(
        docs, make_benchmark_df(spark, *enumerate(items)), config, block_size
    )
    assert 20 < len(expected) < len(texts)
    assert to_multiset(leaks_df.select("doc_id", "item_id", "edits")) == to_multiset(
        expected
    )


def test_finds_passage_at_any_item_offset(spark):
    item = "".join(random.Random(1).choices("abcdefghij", k=260))
    texts = {}
    for start in range(161):
        # Deliberately corrupt the passage with the maximum allowed edits, and with one more.
        for edits in (0, 8, 9):
            passage = list(item[start : start + 100])
            passage[9 : 10 * edits : 10] = "z" * edits
            texts[start * 10 + edits] = f"{'y' * 20}{''.join(passage)}{'y' * 20}"
    leaks_df = find_leaks(
        make_corpus(spark, texts.items()), make_benchmark_df(spark, (1, item))
    )
    assert to_multiset(leaks_df.select("doc_id", "edits")) == to_multiset(
        (doc_id, doc_id % 10) for doc_id in texts if doc_id % 10 < 9
    )


def test_span_offsets_refer_to_original_text(spark):
    item = random_text(0, 40)
    prefix = "É… " + random_text(1, 60_000).replace(" ", " -- ") + " "
    leak = item.upper().replace(" ", ",\n  ")
    docs = make_corpus(
        spark,
        [
            (1, f"{prefix}{leak} {random_text(2, 30)}"),
            (2, item),
            (3, item[:60]),
            (4, item[60:120]),
        ],
    )
    expected = [
        (1, 5, 0, len(prefix), len(prefix) + len(leak), 1, False),
        (2, 5, 0, 0, len(item), 1, False),
    ]
    assert to_multiset(
        find_leaks(docs, make_benchmark_df(spark, (5, item)))
    ) == to_multiset(expected)


@pytest.mark.parametrize("block", [20, 1000])
def test_short_items_match_whole_words_and_drop_documents_only_when_enabled(
    spark, block
):
    texts = [
        "Q: who wrote MOBY DICK - Melville.",
        "Who wrote Moby Dick? Melvilles eyes",
        "Yes",
    ]
    docs = make_corpus(spark, enumerate(texts, 1))
    benchmark_df = make_benchmark_df(
        spark, (7, "Who wrote Moby Dick? Melville"), (8, "yes!")
    )
    expected = [(1, 7, 0, 3, 33, 1, True), (3, 8, 0, 0, 3, 1, True)]
    assert to_multiset(
        find_leaks(docs, benchmark_df, block_characters=block)
    ) == to_multiset(expected)
    assert [
        drop_leaks(docs, benchmark_df, short_items=enabled).count()
        for enabled in (False, True)
    ] == [3, 1]


def test_multiple_blocks_scan_corpus_once_and_find_same_leaks(spark):
    items = [random_text(n, 12 * n) for n in range(1, 7)]
    texts = [
        f"É {random_text(10 + n, 900)} {item.upper()} {random_text(20 + n, 900)} {items[0]}"
        for n, item in enumerate(items)
    ]
    docs = make_corpus(spark, enumerate([*texts, random_text(99, 900), None]))
    benchmark_df = make_benchmark_df(spark, *enumerate(items))
    counted_df, rows_scanned = with_row_counter(docs)
    leaks = to_multiset(find_leaks(counted_df, benchmark_df, block_characters=600))
    assert (
        rows_scanned.value == 8
        and len(leaks) == 11
        and leaks == to_multiset(find_leaks(docs, benchmark_df))
    )
    gram_filter = decontamination._build_filter(
        [benchmark_df.select(documents.text_bytes())], 2000, MatchConfig()
    )
    regions = gram_filter.regions(
        texts, characters.build_folding_table(keep_digits=True)
    )
    assert sum(end - start for _, start, end in regions) < sum(map(len, texts)) / 8


def test_passage_shared_by_many_items_yields_one_row(spark):
    instruction = random_text(0, 40)
    texts = [f"{instruction} {random_text(n, 30)}" for n in range(1, 301)]
    docs = make_corpus(
        spark, [(1, f"{instruction} {random_text(999, 30)}"), (2, texts[77])]
    )
    benchmark_df = make_benchmark_df(spark, *enumerate(texts))
    leaks_df = find_leaks(docs, benchmark_df).select("doc_id", "item_id", "items")
    assert to_multiset(leaks_df) == to_multiset([(1, 0, 300), (2, 0, 299), (2, 77, 1)])
    assert find_leaks(docs, benchmark_df, per_item=True).count() == 600


def test_handles_edge_case_rows(spark):
    item = random_text(0, 30)
    clean_rows = [
        (1, random_text(1, 30)),
        (2, None),
        (3, ""),
        (4, "yes"),
        (4, "yes"),
        (None, "other"),
    ]
    docs = with_conflicting_columns(
        make_corpus(spark, [(1, item), (1, item), (None, item), *clean_rows])
    )
    benchmark_df = make_benchmark_df(
        spark, (None, item), (None, item), (1, None), (2, ""), (3, "yes"), (4, "?!")
    )
    leaks_df = find_leaks(docs, benchmark_df).select("doc_id", "item_id", "short")
    assert to_multiset(leaks_df) == to_multiset(
        [(1, None, False), (None, None, False), (4, 3, True)]
    )
    clean_df = drop_leaks(docs, benchmark_df)
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(clean_rows)
    assert clean_df.columns == docs.columns and has_clashing_columns(clean_df)


def test_handles_empty_input(spark):
    assert (
        drop_leaks(make_corpus(spark, [(1, "text")]), make_benchmark_df(spark)).count()
        == 1
    )
    assert (
        find_leaks(
            make_corpus(spark, []), make_benchmark_df(spark, (1, random_text(0, 30)))
        ).collect()
        == []
    )


def test_query_finds_items_copied_into_documents(spark, data_dir):
    docs, items = (
        load(spark, data_dir, name).collect() for name in ("documents", "benchmark")
    )
    verbatim_pairs = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    detected_pairs = {row[:2] for row in benchmark_leaks(spark, data_dir).collect()}
    assert (
        verbatim_pairs
        and verbatim_pairs <= detected_pairs
        and len(detected_pairs) <= 1.2 * len(verbatim_pairs)
    )
