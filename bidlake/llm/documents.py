"""Corpus table loading and column expressions shared across operators."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, struct, xxhash64

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Approximate bytes of text per batch. Limits task memory, as texts grow several times larger when decoded and folded.
_BYTES_AT_A_TIME = 1 << 21
_Batch = TypeVar("_Batch", pa.Array, pa.RecordBatch)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def document_key() -> Column:
    """Return the join key for per-document results: the document id and a hash of its text.

    Unlike the id alone, the key is never null and distinguishes different texts with the same id. Keys sort by id.
    """
    return struct("doc_id", xxhash64("text").alias("digest"))


def fold_id(num_folds: int) -> Column:
    """Return a document's fold for holdout splits: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def text_bytes() -> Column:
    """Cast ``text`` to binary for transfer to Python workers, so that invalid UTF-8 cannot fail a task."""
    return col("text").cast("binary")


def split_batches(batches: Iterable[_Batch]) -> Iterator[_Batch]:
    """Split :func:`text_bytes` arrays, or record batches with such a ``text`` column, by size at row boundaries."""
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        cumulative_bytes = np.cumsum(
            pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(
            np.diff(cumulative_bytes // _BYTES_AT_A_TIME, prepend=-1)
        )
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))
    release_memory()


def release_memory() -> None:
    """Release unused memory after a task, so an idle Python worker does not withhold it from the executor JVM."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode a :func:`text_bytes` array as UTF-8. Nulls become empty strings, and invalid bytes become U+FFFD."""
    return [text.decode(errors="replace") if text else "" for text in texts.to_pylist()]
