import numpy as np
import pytest

from bidlake.llm.documents import load
from bidlake.llm.queries import document_tokens
from bidlake.llm.token_counts import count_tokens
from bidlake.llm.token_files import Vocabulary, count_document_tokens, write_token_files
from tests.llm.support import make_corpus, with_conflicting_columns
from tests.support import to_multiset


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


def reference_token_counts(documents, vocabulary):
    encoding = vocabulary.encoding()
    return to_multiset(
        (doc_id, len(encoding.encode_ordinary(text or "")))
        for doc_id, text in documents
    )


def test_scanned_token_counts_match_tokenizer(spark, data_dir, vocabulary):
    documents = load(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert to_multiset(document_tokens(spark, data_dir)) == reference_token_counts(
        documents, vocabulary
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, None), (2, ""), (None, "<|endoftext|>"), (3, "é " * 50_000), (3, "a")] * 2,
    ],
)
def test_handles_edge_case_rows(spark, vocabulary, rows):
    docs_df = with_conflicting_columns(make_corpus(spark, rows)).selectExpr(
        "*", "1 AS name", "2 AS number", "3 AS tokens"
    )
    assert to_multiset(
        count_document_tokens(docs_df, vocabulary)
    ) == reference_token_counts(rows, vocabulary)


def test_token_files_round_trip_and_orphaned_files_are_ignored(
    spark, folder, vocabulary
):
    (folder / "lost.bin").write_text("left by another attempt")
    written_df = write_token_files(
        make_corpus(spark, [(1, "Grüße aus 東京")]), folder, vocabulary
    )
    *tokens, last_token = np.fromfile(
        (folder / written_df.first().name).path, vocabulary.dtype
    ).tolist()
    assert (vocabulary.encoding().decode(tokens), last_token) == (
        "Grüße aus 東京",
        vocabulary.end_of_document,
    )
    assert to_multiset(
        count_tokens(spark, folder.path, last_token, only=written_df).select("tokens")
    ) == to_multiset([(len(tokens),)])
