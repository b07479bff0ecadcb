import random
import re
from collections import Counter

import numpy as np
import pytest

from bidlake.equivalents import equivalent_sql
from bidlake.llm import packed_counts
from bidlake.llm.collocations import count_phrases, score_phrases, top_collocations
from bidlake.llm.fm_index import SEPARATOR_ID, LEFT, RIGHT, FMIndex
from bidlake.llm.queries import phrase_collocations
from tests.llm.support import make_corpus, with_conflicting_columns
from tests.support import to_multiset, connect_duckdb, table


def reference_ngram_counts(rows, max_words, min_count):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\n-\r]",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ):
            words = re.findall(r"[^ \t]+", segment)
            for start in range(len(words)):
                for size in range(min(max_words, len(words) - start) + 1):
                    counts[
                        "und" if lang is None else lang,
                        " ".join(words[start : start + size]),
                        size,
                    ] += 1
    return [
        (lang, phrase, count, size)
        for (lang, phrase, size), count in counts.items()
        if count >= min_count
    ]


def make_counts_df(spark, counts):
    rows = [
        ("en", phrase, count, len(phrase.split())) for phrase, count in counts.items()
    ]
    return table(spark, "lang string, phrase string, count long, words int", rows)


@pytest.mark.parametrize("longest", [1, 2, 3, 6])
def test_fm_index_extends_ngrams_in_both_directions(longest):
    tokens = np.array(
        [
            *random.Random(longest).choices(
                [SEPARATOR_ID, 1, 1, 1, 2, 3, 70_000], k=3000
            ),
            SEPARATOR_ID,
        ],
        np.int32,
    )
    index = FMIndex(tokens, longest)

    def count_ngrams(length):
        return {
            ngram: n
            for ngram, n in Counter(zip(*(tokens[n:] for n in range(length)))).items()
            if SEPARATOR_ID not in ngram
        }

    def to_sorted_counts(ngrams):
        return sorted(zip(zip(*ngrams.words), ngrams.counts))

    for length, ngrams in enumerate(index.grams(), 1):
        assert to_sorted_counts(ngrams) == sorted(count_ngrams(length).items())
        for direction in (LEFT, RIGHT) if length < longest else ():
            assert to_sorted_counts(index.extend(ngrams, direction)) == sorted(
                count_ngrams(length + 1).items()
            )


@pytest.mark.parametrize(
    "max_words, min_count, shard_bytes", [(3, 1, 1 << 20), (4, 3, 700)]
)
def test_edge_case_counts_match_reference_for_any_shard_size(
    spark, monkeypatch, max_words, min_count, shard_bytes
):
    monkeypatch.setattr(packed_counts, "_MOST_BLOCKS", 4)
    rng = random.Random(0)
    fragments = [*"  \t   aaAbbÉé\0\xa0-", "ab ", "b a ", *".,;:!?\n\v\f\r"[::3]]
    rows = [
        (n, "".join(rng.choices(fragments, k=90)), lang)
        for n, lang in enumerate(["en", "de", "", "und", None] * 12)
    ]
    rows += [rows[0], (None, None, "fr"), (1, "", "fr"), (2, "a,b;c!d?e\vf\fg", "en")]
    rows += [
        (3, " ".join(rng.choices("abc", k=4000)), "en"),
        (4, f"a {'w' * 3000} b{' ' * 2000}c a", "en"),
    ]
    docs = with_conflicting_columns(make_corpus(spark, rows, "lang string")).selectExpr(
        "*", "1 AS phrase", "2 AS bucket"
    )
    actual = count_phrases(docs, max_words, min_count, shard_bytes)
    assert to_multiset(actual) == to_multiset(
        reference_ngram_counts(rows, max_words, min_count)
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 10**15
    counts = {
        "a": large_count + 1,
        "b": large_count,
        "a b": large_count,
        "x": 40,
        "y": 99,
        "z": 80,
        "x y": 10,
        "y z": 20,
        "x y z": 10,
    }
    scored = (
        score_phrases(make_counts_df(spark, counts))
        .filter("phrase IN ('a b', 'x y z', 'y z')")
        .drop("lang", "count")
    )
    expected = [
        ("a b", 999_999, 1, large_count + 1, large_count, 0, 0),
        ("x y z", 125_000, 1, 40, 20, 0, 0),
    ]
    assert to_multiset(scored) == to_multiset(
        [*expected, ("y z", 50_505, 1, 99, 80, 10, 0)]
    )


def test_drops_nested_phrases_and_breaks_ties_by_byte_order(spark):
    counts = {
        "": 999,
        **dict.fromkeys("abcz\uffff📚", 100),
        "a b": 20,
        "b c": 21,
        "a b c": 10,
    }
    counts |= {"z 📚": 30, "z \uffff": 30}
    actual = top_collocations(make_counts_df(spark, counts), top=3).select(
        "rank", "phrase", "total_words"
    )
    assert to_multiset(actual) == to_multiset(
        [(1, "z \uffff", 999), (2, "z 📚", 999), (3, "a b c", 999)]
    )


def test_handles_invalid_utf8_and_empty_input(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 'en' AS lang, CAST(X'FF20FF20FF' AS STRING) AS text")
    assert to_multiset(
        count_phrases(docs, min_count=2).select("words", "count")
    ) == to_multiset([(0, 3), (1, 3), (2, 2)])
    assert top_collocations(count_phrases(docs.limit(0))).collect() == []


def test_query_matches_equivalent_sql(spark, data_dir):
    connection = connect_duckdb(data_dir)
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(equivalent_sql(phrase_collocations))
    actual = phrase_collocations(spark, data_dir)
    assert actual.columns == expected.columns and {
        dtype for _, dtype in actual.dtypes
    } == {"string", "bigint"}
    assert to_multiset(actual) == to_multiset(expected.fetchall()) != to_multiset([])
