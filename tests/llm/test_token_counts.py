import numpy as np
import pytest

from bidlake.llm import token_counts
from bidlake.llm.token_counts import count_tokens
from tests.support import to_multiset

EOS_TOKEN_ID = 9
# Document lengths per file, including empty documents and documents that span many blocks.
DOC_LENGTHS_BY_FILE = {
    "a.bin": [3, 0, 0, 500, 1, 15, 16, 0],
    "copy of a%20.bin": [3, 0, 0, 500, 1, 15, 16, 0],
    "b.bin": [0],
}


def make_token_bytes(lengths, dtype):
    # Adjacent token IDs 0x0900 and 0x0100 contain the separator's byte pattern at an unaligned offset.
    return (
        np.concatenate(
            [[*np.resize([0x0900, 0x0100], length), EOS_TOKEN_ID] for length in lengths]
        )
        .astype(dtype)
        .tobytes()
    )


def collect_by_file_name(counts_df):
    return to_multiset(
        (row.file.rpartition("/")[2], *row[1:]) for row in counts_df.collect()
    )


@pytest.mark.parametrize(
    ("dtype", "block", "ranged"),
    [("<u2", 1, True), ("<u2", 16, False), (">u4", 4096, True)],
)
def test_document_lengths_do_not_depend_on_file_splits(
    spark, tmp_path, monkeypatch, dtype, block, ranged
):
    if not ranged:
        monkeypatch.setattr(token_counts, "_RANGED_SCHEMES", ())
    for name, lengths in DOC_LENGTHS_BY_FILE.items():
        (tmp_path / name).write_bytes(make_token_bytes(lengths, dtype))
    assert collect_by_file_name(
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID, dtype, block)
    ) == to_multiset(
        (name, doc_index, sum(lengths[:doc_index]) + doc_index, length, True)
        for name, lengths in DOC_LENGTHS_BY_FILE.items()
        for doc_index, length in enumerate(lengths)
    )


def test_handles_truncated_files(spark, tmp_path):
    for name, content in {
        "cut": make_token_bytes([2, 40], "<u2")[:-3],
        "empty": b"",
        "byte": b"x",
        "open": b"abcd",
    }.items():
        (tmp_path / name).write_bytes(content)
    expected = [
        ("cut", 0, 0, 2, True),
        ("cut", 1, 3, 39, False),
        ("open", 0, 0, 2, False),
    ]
    assert collect_by_file_name(
        count_tokens(spark, str(tmp_path), EOS_TOKEN_ID, block_tokens=8)
    ) == to_multiset(expected)


def test_no_files(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), EOS_TOKEN_ID).collect() == []


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError, match="does not fit"):
        count_tokens(spark, str(tmp_path), 100_257)
