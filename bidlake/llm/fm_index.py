"""A bidirectional FM-index over word ids (Lam et al., 2009) for enumerating and counting the n-grams in a shard.

An n-gram is represented by two intervals of equal length: the sorted rotations of the text that begin with it, and
those of the reversed text that begin with its reverse. The Burrows-Wheeler transform (BWT) gives the preceding words in
the first interval and the following words in the second. Extending on one side computes that side's new interval by
counting and narrows the other side's to a subinterval, so an n-gram can be extended in either direction. All n-grams of
the same length are extended at once, and rotations are sorted only to the depth required by the longest n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Separates word sequences and never appears in an n-gram. The text must end with it.
SEPARATOR_ID = 0
LEFT, RIGHT = range(2)


@dataclass(frozen=True)
class Grams:
    """Distinct n-grams of the same length. Each array has one column per n-gram."""

    words: np.ndarray
    counts: np.ndarray
    """Occurrence count of each n-gram, equal to the length of both of its intervals."""
    starts: np.ndarray
    """For each side, the start of the BWT interval containing the adjacent words on that side."""

    def take(self, indices: np.ndarray) -> "Grams":
        return Grams(
            self.words.take(indices, axis=1),
            self.counts.take(indices),
            self.starts.take(indices, axis=1),
        )


class FMIndex:
    """An index over a text of fewer than 2 ** 31 word ids, supporting n-grams of up to ``longest`` words."""

    def __init__(self, text: np.ndarray, longest: int):
        self._longest = longest
        self._sorted_words = np.sort(text)
        # The rows of each BWT, sorted by word and then by row. A row's position in this order is the number of smaller
        # words plus its rank among equal words, which is the LF mapping used by backward search.
        self._rows_by_word = [
            stable_argsort(_burrows_wheeler_transform(seq, longest - 1))
            for seq in (text, text[::-1])
        ]

    def grams(self) -> Iterator[Grams]:
        """Yield the n-grams of each length starting from 1, extending left and right alternately."""
        size = len(self._sorted_words)
        grams = Grams(
            np.zeros((0, 1), np.int32),
            np.array([size], np.int32),
            np.zeros((2, 1), np.int32),
        )
        for length in range(self._longest):
            grams = self.extend(grams, RIGHT if length % 2 else LEFT)
            yield grams

    def extend(self, grams: Grams, side: int) -> Grams:
        """Return all one-word extensions of ``grams`` on the given side, ordered by that side's intervals."""
        prefix_sums = np.cumsum(grams.counts, dtype=np.int32) - grams.counts
        rows = np.repeat(grams.starts[side] - prefix_sums, grams.counts)
        rows += np.arange(len(rows), dtype=np.int32)
        gram_by_row = np.full(len(self._sorted_words), -1, np.int32)
        gram_by_row[rows] = np.repeat(
            np.arange(len(prefix_sums), dtype=np.int32), grams.counts
        )

        # The LF mapping sends an interval's rows with the same word to consecutive rows, which form the new interval.
        lf_mapped = gram_by_row.take(self._rows_by_word[side])
        starts = np.flatnonzero(
            np.diff(lf_mapped, prepend=-2) | np.diff(self._sorted_words, prepend=-1)
        ).astype(np.int32)
        counts = np.diff(starts, append=np.int32(len(lf_mapped)))
        has_parent = lf_mapped.take(starts) >= 0
        starts = starts[has_parent]
        counts = counts[has_parent]
        parents = lf_mapped.take(starts)
        words = self._sorted_words.take(starts)

        # On the opposite side, an n-gram's extensions partition its interval in word order.
        parent_order = stable_argsort(parents)
        offsets = np.empty_like(counts)
        offsets[parent_order] = np.cumsum(counts.take(parent_order), dtype=np.int32)
        opposite_starts = (
            (grams.starts[1 - side] - prefix_sums).take(parents) + offsets - counts
        )
        direction = 1 if side == LEFT else -1
        extended_words = np.vstack(
            [words, grams.words.take(parents, axis=1)][::direction]
        )
        return Grams(
            extended_words, counts, np.stack([starts, opposite_starts][::direction])
        ).take(np.flatnonzero(words != SEPARATOR_ID))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` of non-negative 32-bit keys, using a packed sort that is several times faster."""
    packed = keys.astype(np.int64) << 32
    packed |= np.arange(len(keys))
    packed.sort()
    return packed.astype(np.int32)


def _burrows_wheeler_transform(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the word preceding each rotation, with rotations sorted by their first ``depth`` words."""
    rotations = np.arange(len(text), dtype=np.int32)
    for offset in reversed(range(depth)):
        rotations = rotations.take(
            stable_argsort(np.roll(text, -offset).take(rotations))
        )
    return np.roll(text, 1).take(rotations)
