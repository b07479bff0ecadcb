"""Append-only and upsert tables with exactly-once batch commits."""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit, rank, struct
from pyspark.sql.types import StructType

from bidlake.errors import ConcurrentRunError, TableNotFoundError
from bidlake.operators import ordered
from bidlake.storage.location import Location
from bidlake.storage.scratch import owning_tables

# Maximum average size of a snapshot bucket, until the bucket count reaches _MAX_BUCKETS.
BUCKET_BYTES = 32 << 20

_MAX_BUCKETS = 1 << 16
# An older snapshot is compacted into a new one unless it is this many times larger.
_SIZE_RATIO = 4
_ENTRY_PATTERN = re.compile(r"[0-9]+-(?P<label>.*?)(?P<attempt>\.[0-9a-f]{32})?")
_ATTEMPTS_DIR = "_attempts"
_SNAPSHOT_PATTERN = re.compile("snapshot-from-(?P<first>[0-9]+).*")
_LAST_KEYS = "_LAST_KEYS"
_ENTRY_NO_COLUMN = "_entry_no"


class Journal:
    """An append-only log of numbered, immutable entries, each committed atomically.

    Each write attempt uses its own folder, and its files are never moved. An empty marker file of the same name
    commits it, which unlike a rename is also atomic on object stores. The name encodes the entry's position and
    batch label, so a single listing shows which batches are committed. An entry without an attempt suffix is a
    folder that contains its files directly.
    """

    def __init__(self, folder: Location):
        self.folder = folder
        self._schema: StructType | None = None

    def entries(self) -> dict[str, Location]:
        """Return the entry folders keyed by label, oldest first."""
        matches = map(_ENTRY_PATTERN.fullmatch, self.folder.names())
        attempts_folder = self.folder / _ATTEMPTS_DIR
        return {
            match["label"]: (attempts_folder if match["attempt"] else self.folder)
            / match[0]
            for match in matches
        }

    @contextmanager
    def appending(self, label: str) -> Iterator[Location]:
        """Yield a folder to write to, and commit it as the next entry if the block succeeds.

        Raises ``ConcurrentRunError`` if another entry was committed in the meantime.
        """
        position = len(self.entries())
        name = f"{position:010d}-{label}.{uuid.uuid4().hex}"
        attempt = self.folder / _ATTEMPTS_DIR / name
        try:
            yield attempt
            if len(self.entries()) != position:
                raise ConcurrentRunError(
                    f"Another run has just added a batch at {self.folder.path}."
                )
        except BaseException:
            attempt.file_system.delete(attempt.hadoop_path, True)
            raise
        # The marker write may succeed even if it reports a failure, so the files must be kept from here on.
        (self.folder / name).write_text("")

    def abandoned(self) -> list[Location]:
        """Return orphaned attempt folders from killed runs whose positions other attempts have since committed."""
        committed = set(self.folder.names())
        attempts_folder = self.folder / _ATTEMPTS_DIR
        uncommitted = (
            name for name in attempts_folder.names() if name not in committed
        )
        return [
            attempts_folder / name
            for name in uncommitted
            if int(name.partition("-")[0]) < len(committed)
        ]

    def append(self, label: str, df: DataFrame) -> None:
        """Append the DataFrame as a new entry."""
        with self.appending(label) as entry:
            df.write.parquet((entry / "rows").path)

    def read(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Read the entries with the given labels, or all entries by default."""
        entries = self.entries()
        if not entries:
            raise TableNotFoundError(f"No batch has been stored at {self.folder.path}.")
        return self.read_folders(
            [entries[label] / "rows" for label in labels or entries]
        )

    def read_folders(self, folders: Sequence[Location]) -> DataFrame:
        """Read the given paths within entries. They share one schema, which is inferred once and cached."""
        reader = self.folder.spark.read.option("recursiveFileLookup", True)
        df = (reader.schema(self._schema) if self._schema else reader).parquet(
            *(f.path for f in folders)
        )
        self._schema = df.schema
        return df


@dataclass(frozen=True)
class _Segment:
    """A single batch (a delta), or a snapshot of the batches starting at position ``first``."""

    folder: Location
    first: int
    is_snapshot: bool = False

    @cached_property
    def size(self) -> int:
        return self.folder.size()

    def holding(self, keys_df: DataFrame | None) -> list[Location]:
        """Return the bucket files that may contain the given keys, or the whole folder if it is not bucketed."""
        if (
            keys_df is None
            or not self.is_snapshot
            or not (self.folder / _LAST_KEYS).exists()
        ):
            return [self.folder]
        buckets = json.loads((self.folder / _LAST_KEYS).read_text())
        bucket_ids = (
            keys_df.select(_assign_bucket(keys_df.columns[0], buckets))
            .distinct()
            .collect()
        )
        return [
            self.folder / buckets[bucket_id][-1]
            for (bucket_id,) in bucket_ids
            if bucket_id < len(buckets)
        ]


class UpsertTable:
    """A merge-on-read table in which each batch replaces the existing rows for its keys.

    A batch writes only its own rows, and readers take each key's rows from the latest batch containing
    it. Once ``snapshot_every`` batches or more than ``BUCKET_BYTES`` accumulate, they are compacted into
    a snapshot. Compaction includes older snapshots only while they are of a similar size, so a large table
    is not rewritten for a few changes. Large snapshots are range-partitioned into buckets on the first key
    column, so a lookup of nearby keys, such as those of recent filings, reads only a few buckets.
    """

    def __init__(self, folder: Location, keys: Sequence[str], snapshot_every: int = 32):
        self.journal = Journal(folder)
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    def batches(self) -> list[str]:
        """Return the labels of the applied batches in commit order."""
        return list(self.journal.entries())

    def upsert(self, label: str, df: DataFrame) -> None:
        """Upsert a batch, which must not have been applied already."""
        position = len(self.batches())
        existing_segments = self._parts()
        with self.journal.appending(label) as entry:
            df.withColumn(_ENTRY_NO_COLUMN, lit(position)).write.parquet(
                (entry / "rows").path
            )
            segments = [_Segment(entry / "rows", position), *existing_segments]
            deltas = list(takewhile(lambda segment: not segment.is_snapshot, segments))
            if (
                len(deltas) >= self.snapshot_every
                or sum(segment.size for segment in deltas) > BUCKET_BYTES
            ):
                self._write_snapshot(entry, deltas, segments[len(deltas) :])

    def read(self, touching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to those whose first key column matches a value in ``touching``."""
        df = self._read(touching)
        if touching is not None:
            lookup_keys = touching.select(
                struct(self.keys[0]).alias("wanted")
            ).distinct()
            df = df.join(
                lookup_keys, struct(self.keys[0]) == lookup_keys["wanted"], "left_semi"
            )
        return (df if len(self._parts()) == 1 else self._latest(df)).drop(
            _ENTRY_NO_COLUMN
        )

    def read_unmerged(self, touching: DataFrame | None = None) -> DataFrame:
        """Like :meth:`read` but without a shuffle, so the result may include superseded rows and other keys."""
        return self._read(touching).drop(_ENTRY_NO_COLUMN)

    def read_batches(self, labels: Sequence[str] | None = None) -> DataFrame:
        """Read the rows written by the given batches, or by all batches by default."""
        return self.journal.read(labels).drop(_ENTRY_NO_COLUMN)

    def expirable(self) -> list[Location]:
        """Return the folders that :meth:`read` no longer needs. :meth:`read_batches` still uses those named ``rows``."""
        referenced_paths = {segment.folder.path for segment in self._parts()}
        folders = (
            entry / name
            for entry in self.journal.entries().values()
            for name in entry.names()
        )
        return [
            folder for folder in folders if folder.path not in referenced_paths
        ] + self.journal.abandoned()

    def _parts(self) -> list[_Segment]:
        """Return the snapshot and delta segments that make up the table, newest first."""
        entries = list(self.journal.entries().values())
        segments = []
        position = len(entries) - 1
        while position >= 0:
            entry = entries[position]
            snapshot = next(
                filter(None, map(_SNAPSHOT_PATTERN.fullmatch, entry.names())), None
            )
            segments.append(
                _Segment(entry / snapshot[0], int(snapshot["first"]), is_snapshot=True)
                if snapshot
                else _Segment(entry / "rows", position)
            )
            position = segments[-1].first - 1
        return segments

    def _read(self, touching: DataFrame | None) -> DataFrame:
        segments = self._parts()
        if not segments:
            raise TableNotFoundError(
                f"No batch has been stored at {self.journal.folder.path}."
            )
        keys_df = None if touching is None else touching.select(self.keys[0])
        folders = [
            folder for segment in segments for folder in segment.holding(keys_df)
        ]
        return self.journal.read_folders(folders or [segments[0].folder]).filter(
            lit(bool(folders))
        )

    def _write_snapshot(
        self,
        entry: Location,
        to_compact: list[_Segment],
        older_segments: list[_Segment],
    ) -> None:
        total_bytes = sum(segment.size for segment in to_compact)
        for segment in older_segments:
            if segment.size > _SIZE_RATIO * total_bytes:
                break
            to_compact, total_bytes = [*to_compact, segment], total_bytes + segment.size
        unmerged = self.journal.read_folders([segment.folder for segment in to_compact])
        latest = self._latest(unmerged)
        folder = entry / f"snapshot-from-{to_compact[-1].first}"
        key = self.keys[0]
        if total_bytes <= BUCKET_BYTES:
            latest.write.parquet(folder.path)
            return
        boundaries = _compute_bucket_boundaries(
            unmerged.select(key), min(total_bytes // BUCKET_BYTES + 1, _MAX_BUCKETS)
        )
        bucketed = latest.repartitionById(
            len(boundaries) + 1, _assign_bucket(key, boundaries)
        ).sortWithinPartitions(key)
        bucketed.write.option("maxRecordsPerFile", 0).parquet(folder.path)
        max_keys = (
            self.journal.read_folders([folder])
            .groupBy("_metadata.file_name")
            .agg(F.max(key))
            .collect()
        )
        (folder / _LAST_KEYS).write_text(
            json.dumps(
                sorted([*_nulls_first_key(max_key), file] for file, max_key in max_keys)
            )
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.keys).orderBy(desc(_ENTRY_NO_COLUMN))
        return (
            df.withColumn("_age", rank().over(newest_first))
            .filter("_age = 1")
            .drop("_age")
        )


def _compute_bucket_boundaries(keys_df: DataFrame, buckets: int) -> list[list]:
    """Return inclusive upper bounds for equal-sized buckets. Unlike sampled range bounds, they are deterministic."""
    rows_per_bucket = keys_df.count() // buckets + 1
    with owning_tables(keys_df.sparkSession):
        ranked = ordered.with_sliced_window_measures(
            keys_df.toDF("key"), [], ["key"], {"rank": ordered.long_row_number()}
        )
        return sorted(
            _nulls_first_key(row.key)
            for row in ranked.filter(col("rank") % rows_per_bucket == 0).collect()
        )


def _assign_bucket(key: str, upper_bounds: list[list]) -> Column:
    @arrow_udf("int")
    def find_buckets(keys: pa.Array) -> pa.Array:
        return pa.array(
            [
                bisect_left(upper_bounds, _nulls_first_key(value))
                for value in keys.to_pylist()
            ],
            pa.int32(),
        )

    return find_buckets(key)


def _nulls_first_key(key: str | int | None) -> list:
    return [key is not None, key]
