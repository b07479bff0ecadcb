"""Count tokens per document in flat, unindexed token files.

Each file is a single array of token ids, with an end-of-document id after every document. Files are split into
blocks that are scanned for that id independently. A document can span any number of blocks, so a prefix scan
gives each block the number of preceding documents and the end offset of the last one.
"""

import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    substring,
    substring_index,
)

from bidlake.operators.ordered import (
    with_sliced_window_measures,
    previous_row,
    running_sum,
)
from bidlake.operators.skew import get_shuffle_partitions
from bidlake.storage.location import Location
from bidlake.storage.scratch import materialize

BLOCK_TOKENS = 1 << 22

# Filesystems where a task can fetch its block with a range read. Elsewhere, Spark reads whole files (2 GB limit).
_RANGED_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs")
_DOCUMENT_ENDS_SCHEMA = (
    "file string, block long, index long, start long, end long, terminated boolean"
)


def count_tokens(
    spark: SparkSession,
    path: str,
    end_of_document: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return one row per document in the token file or directory at ``path``.

    If ``only`` is given, only files listed in its ``name`` column are read.

    ``dtype`` is the NumPy dtype of a token id. The output columns are ``file``, ``number`` (zero-based index within
    the file), ``start`` (token offset), ``tokens`` (count excluding the separator) and ``terminated``.

    Consecutive separators produce an empty document. Tokens after a file's last separator form an unterminated
    document, and trailing bytes of an incomplete token are ignored. Documents never span files. Empty files and
    directories produce no rows. Documents and files are not deduplicated.
    """
    if not 0 <= end_of_document <= np.iinfo(dtype).max:
        raise ValueError(f"The id {end_of_document} does not fit the type {dtype}.")
    scan = partial(
        _find_document_ends,
        separator=end_of_document,
        dtype=dtype,
        block_tokens=block_tokens,
    )
    ends_df = materialize(
        _split_into_blocks(
            spark, path, np.dtype(dtype).itemsize, block_tokens, only
        ).mapInArrow(scan, _DOCUMENT_ENDS_SCHEMA)
    )
    block_stats_df = ends_df.groupBy("file", "block").agg(
        F.count("*").alias("documents"), F.max("end").alias("last")
    )
    measures = {"so_far": running_sum(col("documents")), "before": previous_row("last")}
    block_offsets_df = with_sliced_window_measures(
        block_stats_df, ["file"], ["block"], measures
    )
    start = coalesce("start", col("before.last") + 1, lit(0))
    return ends_df.join(block_offsets_df, ["file", "block"]).select(
        "file",
        (col("so_far") - col("documents") + col("index")).alias("number"),
        start.alias("start"),
        (col("end") - start).alias("tokens"),
        "terminated",
    )


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow filesystem and a path within it, for use on executors."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe="/:@"))


def _split_into_blocks(
    spark: SparkSession,
    path: str,
    width: int,
    block_tokens: int,
    only: DataFrame | None,
) -> DataFrame:
    """Return one row per ``file`` and ``block``, with the file's ``size`` in tokens.

    The block's ``content`` is included only if the filesystem does not support range reads.
    """
    files_df = spark.read.format("binaryFile").load(path)
    if only is not None:
        names_df = only.select("name").distinct()
        files_df = files_df.join(
            names_df, substring_index("path", "/", -1) == col("name"), "semi"
        )
    blocks_df = (
        files_df.select(
            col("path").alias("file"), expr(f"length div {width} AS size"), "content"
        )
        .filter("size > 0")
        .withColumn(
            "block", explode(sequence(lit(0), expr(f"(size - 1) div {block_tokens}")))
        )
    )
    if Location(spark, path).file_system.getScheme() in _RANGED_SCHEMES:
        return blocks_df.drop("content").repartition(
            get_shuffle_partitions(blocks_df), "file", "block"
        )
    block_bytes = block_tokens * width
    return blocks_df.withColumn(
        "content",
        substring("content", (col("block") * block_bytes + 1).cast("int"), block_bytes),
    )


def _find_document_ends(
    batches: Iterator[pa.RecordBatch], separator: int, dtype: str, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    width = np.dtype(dtype).itemsize
    for block in (block for batch in batches for block in batch.to_pylist()):
        offset = block["block"] * block_tokens
        count = min(block_tokens, block["size"] - offset)
        tokens = np.frombuffer(
            block.get("content") or _read(block["file"], offset * width, count * width),
            dtype,
            count,
        )
        ends = np.flatnonzero(tokens == separator) + offset
        if offset + count == block["size"] and tokens[-1] != separator:
            ends = np.append(ends, block["size"])
        index = np.arange(len(ends))
        # The start offset of the block's first document is unknown until the prefix scan.
        starts = pa.array(np.roll(ends, 1) + 1, mask=index == 0)
        key_arrays = [pa.repeat(block[name], len(ends)) for name in ("file", "block")]
        yield pa.record_batch(
            [*key_arrays, index, starts, ends, ends < block["size"]],
            ["file", "block", "index", "start", "end", "terminated"],
        )


def _read(path: str, offset: int, size: int) -> bytes:
    fs, file_path = resolve_filesystem(path)
    with fs.open_input_file(file_path) as file:
        return file.read_at(size, offset)
