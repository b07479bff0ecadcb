"""A single-pass prefilter that finds the corpus regions that could match any item of a large benchmark.

It stores one bit per q-gram and no positions, so its size is bounded and much smaller than that of the full index.
It has no false negatives, but becomes less selective as the benchmark covers more of the corpus's q-grams.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from bidlake.llm.characters import SPACE, CharacterStream, ngram_hashes

# At this limit, the two bitmaps take 64 MB in total.
_MAX_SLOT_BITS = 28
_MANY, _ANY = range(2)


@dataclass
class GramFilter:
    """Two q-gram bitmaps: one requires ``needed`` hits within ``reach`` characters, the other only a single hit."""

    q: int
    needed: int
    reach: int
    tables: np.ndarray
    single_lengths: set[int] = field(default_factory=set)

    @classmethod
    def sized_for(
        cls, num_chars: int, q: int, min_hits: int, window_size: int
    ) -> "GramFilter":
        """Create an empty filter sized for a benchmark of ``num_chars`` characters."""
        slot_bits = min(num_chars.bit_length() + 8, _MAX_SLOT_BITS)
        return cls(
            q, min_hits, window_size, np.zeros((2, 1 << slot_bits - 3), np.uint8)
        )

    def add_long(self, codes: np.ndarray) -> None:
        """Add an item that can match on any of its passages."""
        self._set(_MANY, list(ngram_hashes(codes, self.q))[-1])

    def add_whole(self, codes: np.ndarray) -> None:
        """Add an item that must match in full. It has more disjoint q-grams than allowed edits, so one stays intact."""
        length = min(self.q, len(codes))
        self.single_lengths.add(length)
        self._set(_ANY, list(ngram_hashes(codes, length))[-1][::length])

    def regions(
        self, texts: Sequence[str], table: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return the (row, start, end) of each candidate region in ``texts``, aligned to word boundaries."""
        stream = CharacterStream(texts, table, gap=1)
        regions_by_row = defaultdict(list)
        for block in stream.blocks(overlap=self.reach):
            hits = self._telling(block.codes)
            rows = block.rows[hits]
            spaces = np.flatnonzero(block.codes == SPACE)
            word_boundaries = np.concatenate(
                [[0], block.places[spaces], [np.iinfo(np.int64).max]]
            )
            starts = stream.offsets(
                rows, word_boundaries[np.searchsorted(spaces, hits - self.reach)]
            )
            ends = stream.offsets(
                rows, word_boundaries[np.searchsorted(spaces, hits + self.reach) + 1]
            )
            group_starts = np.flatnonzero(
                (np.diff(rows, prepend=-1) > 0) | (starts > np.roll(ends, 1))
            )
            for row, start, end in zip(
                rows[group_starts],
                starts[group_starts],
                np.maximum.reduceat(ends, group_starts),
            ):
                row_regions = regions_by_row[int(row)]
                while row_regions and row_regions[-1][1] >= start:
                    start = min(start, row_regions[-1][0])
                    end = max(end, row_regions.pop()[1])
                row_regions.append((int(start), int(end)))
        return (
            (row, *region)
            for row, row_regions in regions_by_row.items()
            for region in row_regions
        )

    def _telling(self, codes: np.ndarray) -> np.ndarray:
        """Return sorted candidate q-gram positions. Every match contains at least one of them."""
        positions = []
        for length, hashes in enumerate(ngram_hashes(codes, self.q), 1):
            if length in self.single_lengths:
                positions.append(self._known(_ANY, hashes))
        hits = self._known(_MANY, hashes)
        window_ends = hits[self.needed - 1 :]
        window_starts = hits[: len(window_ends)]
        return np.unique(
            np.concatenate(
                [
                    *positions,
                    window_starts[window_ends - window_starts <= self.reach - self.q],
                ]
            )
        )

    def _set(self, table: int, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self.tables[table], *self._slots(hashes))

    def _known(self, table: int, hashes: np.ndarray) -> np.ndarray:
        byte_indices, bit_masks = self._slots(hashes)
        return np.flatnonzero(self.tables[table].take(byte_indices) & bit_masks)

    def _slots(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots = hashes >> 32 - (8 * self.tables.shape[1] - 1).bit_length()
        return slots >> 3, np.uint8(1) << (slots & 7).astype(np.uint8)
