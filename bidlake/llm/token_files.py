"""Tokenize documents into flat token files for training, and count tokens per document from those files."""

import base64
import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index

from bidlake.llm.documents import decode_texts, split_batches, text_bytes
from bidlake.llm.token_counts import count_tokens, resolve_filesystem
from bidlake.storage.location import Location
from bidlake.storage.scratch import materialize, workspace

DEFAULT_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# Regex that the default vocabulary's tokenizer uses to split text into words.
PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class Vocabulary:
    """A BPE vocabulary from a tiktoken rank file, by default :data:`DEFAULT_VOCABULARY_FILE` in ``$TOKENIZER_DIR``.

    The file is only needed on the driver. The id after the highest rank is the end-of-document token.
    """

    def __init__(self, path: str | None = None, pattern: str = PRETOKENIZER_PATTERN):
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE))
            .read_bytes()
            .splitlines()
        )
        self._ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        self._pattern = pattern
        self.end_of_document = max(self._ranks.values()) + 1
        self.dtype = "<u2" if self.end_of_document < 1 << 16 else "<u4"

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=self._pattern,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


def write_token_files(
    docs_df: DataFrame, output_dir: Location, vocabulary: Vocabulary
) -> DataFrame:
    """Write one token file per task and return a manifest of ``doc_id``, file ``name`` and document ``number``.

    Files stay hidden until fully written, and each task attempt uses a unique file name, so only the files listed in
    the manifest are valid output. Null text is written as an empty document.
    """
    output_dir.file_system.mkdirs(output_dir.hadoop_path)
    output_uri = output_dir.file_system.makeQualified(output_dir.hadoop_path).toString()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = vocabulary.encoding().encode_ordinary
        file_name = f"{uuid.uuid4().hex}.bin"
        count = 0
        fs, path = resolve_filesystem(output_uri)
        with fs.open_output_stream(f"{path}/_{file_name}") as file:
            for batch in split_batches(batches):
                for text in decode_texts(batch["text"]):
                    file.write(
                        np.array(
                            [*encode(text), vocabulary.end_of_document],
                            vocabulary.dtype,
                        )
                    )
                columns = [
                    batch["doc_id"],
                    pa.repeat(file_name, len(batch)),
                    np.arange(count, count + len(batch)),
                ]
                yield pa.record_batch(columns, ["doc_id", "name", "number"])
                count += len(batch)
        fs.move(f"{path}/_{file_name}", f"{path}/{file_name}")

    texts_df = docs_df.select(col("doc_id").cast("long"), text_bytes())
    return materialize(
        texts_df.mapInArrow(write_partition, "doc_id long, name string, number long")
    )


def count_document_tokens(
    docs_df: DataFrame, vocabulary: Vocabulary, path: str | None = None
) -> DataFrame:
    """Write and scan token files to return each row's ``doc_id`` and ``tokens`` count.

    The files are retained if ``path`` is given. Null and empty texts have zero tokens, and long texts are never
    truncated. Duplicate rows and null ids are preserved. Other columns are ignored regardless of name, and empty
    input produces no rows.
    """
    with workspace(docs_df.sparkSession) as scratch_dir:
        token_dir = Location(docs_df.sparkSession, path) if path else scratch_dir
        manifest_df = write_token_files(docs_df, token_dir, vocabulary)
        counts_df = count_tokens(
            token_dir.spark,
            token_dir.path,
            vocabulary.end_of_document,
            vocabulary.dtype,
            only=manifest_df,
        )
        keyed_counts_df = counts_df.withColumn("name", substring_index("file", "/", -1))
        return materialize(
            manifest_df.join(keyed_counts_df, ["name", "number"]).select(
                "doc_id", "tokens"
            )
        )
