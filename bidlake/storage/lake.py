"""The data lake layout and the commit protocol used to replace anything in it.

::

    bronze/<year>/files/raw.json/version=<v>       the raw feed as received (or raw.csv)
    silver/<year>/files/<table>.csv/version=<v>    the published tables
    silver/<year>/files/_pointers                  the live version of each table
    archive/landed_lines/month=<day>/version=<v>   landed lines, compacted into large files
    <group>/<table>/version=<v>                    other tables, as Parquet

Each run writes to new versioned folders, and its files are never moved. They become visible once a pointer references
them, so commits are atomic wherever a run stops, and in-flight queries keep reading the files they started with. The
library never deletes files written by another run; it only lists those that are safe to remove. Only one run at a
time may write to a given name.
"""

import re
import time
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from bidlake.errors import TableNotFoundError
from bidlake.storage.location import Location
from bidlake.storage.pointers import (
    POINTERS_DIR,
    Edition,
    Pointer,
    read_pointer_history,
    read_pointer,
    write_pointer,
)
from bidlake.storage.scratch import new_folder

# Year placeholder for tables built from the whole feed.
ALL_YEARS = "all"
# Readers that list a table's folder instead of following the pointer see this as a partition column.
VERSION = "version"
# Part name used when a path holds a single table.
ROOT_PART = ""

_VERSION_FOLDER_PATTERN = re.compile(f"{VERSION}=([0-9]{{20}}-[0-9a-f]{{8}})")


def year_folder_name(layer: str, year: str) -> str:
    """Return the relative path of a year's folder in the bronze or silver layer."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", year):
        raise ValueError(f"{year!r} cannot name a funding year's folder.")
    return f"{layer}/{year}/files"


class Draft:
    """An edition being written. As a context manager, it deletes its files on exit unless it was committed."""

    def __init__(self, table_root: Location):
        self.home = table_root
        self.version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self._parts: set[str] = set()
        self._offered = False

    def __enter__(self) -> "Draft":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        if not self._offered:
            for part in self._parts:
                _delete_folder(_version_folder(self.home, part, self.version))

    def folder(self, part: str = ROOT_PART) -> Location:
        """Register a part and return the new folder to write it to."""
        self._parts.add(part)
        return _version_folder(self.home, part, self.version)

    def commit(
        self, name: str | None = None, inputs: Mapping[str, str] | None = None
    ) -> Edition:
        """Publish this draft as the live edition. Parts it did not write carry over from the previous live edition."""
        pointer = read_pointer(self.home)
        parts = dict(pointer.live.parts if pointer.live else {}) | dict.fromkeys(
            sorted(self._parts), self.version
        )
        edition = Edition(self.version, name or self.version, parts, dict(inputs or {}))
        # The pointer write may succeed even if it reports a failure, so the files must be kept from here on.
        self._offered = True
        write_pointer(self.home, pointer, [*pointer.editions, edition], self.version)
        return edition


class Lake:
    """A versioned data lake. Names are paths relative to its root; each holds one table, or several as parts."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self._own_versions: set[str] = set()

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared scratch folder."""
        return cls(spark, new_folder(spark, "lake").path)

    def draft(self, name: str) -> Draft:
        """Start a new edition of ``name``."""
        draft = Draft(self.root / name)
        self._own_versions.add(draft.version)
        return draft

    @contextmanager
    def replacing(self, name: str) -> Iterator[str]:
        """Yield a path to write to, and commit it as the new version of ``name`` if the block succeeds."""
        with self.draft(name) as draft:
            yield draft.folder().path
            draft.commit()

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the Parquet table ``name`` with ``df`` and return it read back from storage."""
        with self.replacing(name) as path:
            df.write.partitionBy(*partition_by).parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        return stored.select(*df.columns) if partition_by else stored

    def pointer(self, name: str) -> Pointer:
        """Return the current pointer for ``name``, which lists its retained editions and the live one."""
        return read_pointer(self.root / name)

    def folders(self, name: str, edition: Edition) -> dict[str, Location]:
        """Return the folder of each part of an edition."""
        return {
            part: _version_folder(self.root / name, part, version)
            for part, version in edition.parts.items()
        }

    def locate(self, name: str) -> Location:
        """Return the live version folder of the table ``name``, or its root folder if it is unversioned."""
        if live := self.pointer(name).live:
            return self.folders(name, live)[ROOT_PART]
        if _is_unversioned(self.root / name):
            return self.root / name
        raise TableNotFoundError(f"Nothing is published at {(self.root / name).path}.")

    def locate_parts(self, name: str) -> dict[str, Location]:
        """Like :meth:`locate` for every part of ``name``. All come from one edition, even with concurrent writers."""
        table_root = self.root / name
        live = self.pointer(name).live
        published = self.folders(name, live) if live else {}
        unversioned = (
            part
            for part in table_root.names()
            if part not in published and _is_unversioned(table_root / part)
        )
        return {part: table_root / part for part in unversioned} | published

    def years(self, layer: str) -> list[str]:
        """Return the four-digit years that have published data in the bronze or silver layer."""

        def has_published_data(year_folder: str) -> bool:
            tables = (
                f"{year_folder}/{table}" for table in (self.root / year_folder).names()
            )
            return bool(self.locate_parts(year_folder)) or any(
                self.pointer(table).live for table in tables
            )

        years = (
            name
            for name in (self.root / layer).names()
            if re.fullmatch("[0-9]{4}", name)
        )
        return [
            year for year in years if has_published_data(year_folder_name(layer, year))
        ]

    def readable(self, name: str, version: str) -> Edition:
        """Return a retained edition. Raises ``TableNotFoundError`` if it is unknown, expired or missing its files."""
        edition = self.pointer(name).edition(version)
        if not edition or not all(
            folder.exists() for folder in self.folders(name, edition).values()
        ):
            raise TableNotFoundError(f"The version {version} of {name} is not kept.")
        return edition

    def make_live(self, name: str, version: str) -> None:
        """Atomically switch all parts to another :meth:`readable` edition."""
        pointer = self.pointer(name)
        if self.readable(name, version) != pointer.live:
            write_pointer(self.root / name, pointer, pointer.editions, version)

    def expire(self, name: str, keep: int) -> list[Location]:
        """Expire all but the ``keep`` newest editions and the live one. This operation is idempotent.

        Unreferenced folders written by this instance are deleted. Other unreferenced folders, including those
        orphaned by killed runs, are returned for the caller to remove.
        """
        if keep < 0:
            raise ValueError("The number of editions to keep cannot be negative.")
        table_root = self.root / name
        pointer = self.pointer(name)
        latest_editions = pointer.editions[::-1][:keep]
        retained = [
            edition
            for edition in pointer.editions
            if edition in latest_editions or edition == pointer.live
        ]
        if len(retained) < len(pointer.editions):
            write_pointer(table_root, pointer, retained, pointer.live_version)
        # Versions newer than the latest published one may belong to a run that is still writing.
        cutoff_ns = max(
            (_version_timestamp_ns(edition.version) for edition in pointer.editions),
            default=0,
        )
        removable = []
        for version, folder in _find_unreferenced_versions(
            table_root, retained, cutoff_ns
        ):
            if version in self._own_versions:
                _delete_folder(folder)
            else:
                removable.append(folder)
        return removable

    def expirable(self, older_than: timedelta) -> list[Location]:
        """Return the lake's version folders that are at least ``older_than`` old and were not live in that period."""
        folders = []
        cutoff_ns = time.time_ns() - older_than // timedelta(microseconds=1) * 1000
        for table_root in _find_table_roots(self.root):
            recently_live = []
            for pointer in read_pointer_history(table_root):
                recently_live += [pointer.live] if pointer.live else []
                if pointer.written_ns <= cutoff_ns:
                    break
            folders += [
                folder
                for _, folder in _find_unreferenced_versions(
                    table_root, recently_live, cutoff_ns
                )
            ]
        return folders


def _version_folder(table_root: Location, part: str, version: str) -> Location:
    return (table_root / part if part else table_root) / f"{VERSION}={version}"


def _delete_folder(folder: Location) -> None:
    folder.file_system.delete(folder.hadoop_path, True)


def _version_timestamp_ns(version: str) -> int:
    return int(version.partition("-")[0])


def _is_unversioned(folder: Location) -> bool:
    return not all(map(_VERSION_FOLDER_PATTERN.fullmatch, folder.names()))


def _find_unreferenced_versions(
    table_root: Location, editions: Iterable[Edition], cutoff_ns: int
) -> list[tuple[str, Location]]:
    """Return the (version, folder) pairs started at or before ``cutoff_ns`` that ``editions`` do not reference."""
    referenced = {pair for edition in editions for pair in edition.parts.items()}
    parts = [
        ROOT_PART,
        *(
            name
            for name in table_root.names()
            if not _VERSION_FOLDER_PATTERN.fullmatch(name)
        ),
    ]
    return [
        (match[1], _version_folder(table_root, part, match[1]))
        for part in parts
        for match in map(_VERSION_FOLDER_PATTERN.fullmatch, (table_root / part).names())
        if match
        and (part, match[1]) not in referenced
        and _version_timestamp_ns(match[1]) <= cutoff_ns
    ]


def _find_table_roots(folder: Location) -> Iterator[Location]:
    """Yield the folders at or below ``folder`` that contain pointers."""
    if (folder / POINTERS_DIR).exists():
        yield folder
        return
    for name in folder.names():
        if not name.startswith("part-"):
            yield from _find_table_roots(folder / name)
