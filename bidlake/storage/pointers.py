"""Pointer files: metadata that determines which version of a table readers see.

A pointer lists the retained editions and identifies the live one. Pointers are immutable: each publish, rollback or
expiration writes the next numbered file, and readers use the latest complete one. This avoids renames, so it works
the same on HDFS and on object stores, where renaming a folder copies its files one by one.
"""

import json
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

from bidlake.errors import ConcurrentRunError
from bidlake.storage.location import Location

POINTERS_DIR = "_pointers"


@dataclass(frozen=True)
class Edition:
    """A published version of a table or a group of related tables."""

    version: str
    name: str
    parts: Mapping[str, str]
    """The version of each part. Parts that were not rewritten keep their version from an earlier edition."""
    inputs: Mapping[str, str]
    """The version of each upstream lake table this edition was built from."""


@dataclass(frozen=True)
class Pointer:
    """The retained editions, oldest first, and the live version."""

    editions: Sequence[Edition] = ()
    live_version: str | None = None
    written_ns: int = 0
    number: int = 0
    """The highest sequence number in use when this pointer was read, including incomplete pointer files."""

    @property
    def live(self) -> Edition | None:
        return self.edition(self.live_version)

    def edition(self, version: str | None) -> Edition | None:
        return next(
            (edition for edition in self.editions if edition.version == version), None
        )


def read_pointer(folder: Location) -> Pointer:
    """Return the current pointer. It has no editions if nothing was ever published in this folder."""
    return next(read_pointer_history(folder))


def read_pointer_history(folder: Location) -> Iterator[Pointer]:
    """Yield all pointers, newest first, then an empty one. Files truncated by an interrupted run are skipped."""
    names = (folder / POINTERS_DIR).names()
    last_number = int(names[-1].removesuffix(".json")) if names else 0
    for name in reversed(names):
        try:
            content = json.loads((folder / POINTERS_DIR / name).read_text())
        except json.JSONDecodeError:
            continue
        yield Pointer(
            [Edition(**fields) for fields in content["editions"]],
            content["live"],
            content["written_ns"],
            last_number,
        )
    yield Pointer(number=last_number)


def write_pointer(
    folder: Location, previous: Pointer, editions: Sequence[Edition], live_version: str
) -> None:
    """Commit a new pointer. Raises ``ConcurrentRunError`` if another has been written since ``previous``."""
    content = {
        "live": live_version,
        "written_ns": time.time_ns(),
        "editions": [asdict(edition) for edition in editions],
    }
    try:
        (folder / POINTERS_DIR / f"{previous.number + 1:010d}.json").write_text(
            json.dumps(content)
        )
    except FileExistsError as error:
        raise ConcurrentRunError(
            f"Another run has just published at {folder.path}."
        ) from error
