"""Streaming of a batch of texts as normalised characters, in blocks of bounded size."""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Separator code between texts. No input character is normalised to this value.
GAP = 0
SPACE = ord(" ")

# A lone surrogate cannot occur in decoded text, so it is safe to use as the separator.
_GAP_CHARACTER = "\ud800"
# Small enough for a block's arrays to fit in the CPU cache.
_BLOCK_CHARACTERS = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Block:
    """A contiguous chunk of the stream. All arrays have one entry per character."""

    codes: np.ndarray
    rows: np.ndarray
    """Index of the text that each character belongs to."""
    places: np.ndarray
    """Position of each character in the stream before normalisation."""


class CharacterStream:
    """Concatenated texts, normalised with a table from :func:`build_folding_table` and with repeated spaces collapsed.

    Each text is padded with a space on both sides and preceded by ``gap`` :data:`GAP` separators.
    """

    def __init__(self, texts: Sequence[str], table: np.ndarray, gap: int):
        self._table = table
        self._lead = gap + 1
        self._joined = "".join(f"{_GAP_CHARACTER * gap} {text} " for text in texts)
        self._bounds = np.cumsum([0, *(len(text) + self._lead + 1 for text in texts)])

    def blocks(self, overlap: int) -> Iterator[Block]:
        """Yield blocks, each prefixed with the previous ``overlap`` characters (:data:`GAP` padding at the start)."""
        codes = np.full(overlap, GAP, np.uint32)
        positions = np.zeros(overlap, np.int64)
        previous_code = GAP
        for start in range(0, len(self._joined), _BLOCK_CHARACTERS):
            folded = self._table.take(
                code_points(self._joined[start : start + _BLOCK_CHARACTERS])
            )
            is_space = np.concatenate([[previous_code == SPACE], folded == SPACE])
            keep_indices = np.flatnonzero(~(is_space[1:] & is_space[:-1]))
            previous_code = folded[-1]
            if len(keep_indices):
                codes = np.concatenate(
                    [codes[len(codes) - overlap :], folded.take(keep_indices)]
                )
                positions = np.concatenate(
                    [positions[len(positions) - overlap :], keep_indices + start]
                )
                yield Block(codes, self._rows(positions), positions)

    def offsets(self, row_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert stream positions to offsets within the given rows' texts, clipped to the text bounds."""
        starts = self._bounds[row_indices] + self._lead
        return np.clip(positions, starts, self._bounds[row_indices + 1] - 1) - starts

    def _rows(self, positions: np.ndarray) -> np.ndarray:
        first_row, last_row = (
            np.searchsorted(self._bounds, positions[[0, -1]], "right") - 1
        )
        row_boundaries = np.searchsorted(
            positions, self._bounds[first_row : last_row + 2]
        )
        return np.repeat(
            np.arange(first_row, last_row + 1, dtype=np.int32), np.diff(row_boundaries)
        )


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.array([text]).view(np.uint32)[: len(text)]


def all_characters() -> np.ndarray:
    """Return every Unicode code point as a single-character string, for building lookup tables."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def build_folding_table(keep_digits: bool) -> np.ndarray:
    """Build a code point lookup table that lowercases letters, optionally keeps digits, and maps the rest to spaces."""
    characters = all_characters()
    is_word_char = (
        np.strings.isalnum(characters)
        if keep_digits
        else np.strings.isalpha(characters)
    )
    table = np.where(is_word_char, characters.view(np.uint32), np.uint32(SPACE))
    uppercase_codes = np.flatnonzero(is_word_char & np.strings.istitle(characters))
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    table[ord(_GAP_CHARACTER)] = GAP
    return table


def ngram_hashes(codes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Yield the 32-bit hashes of all character n-grams, one array for each length from 1 to ``longest``.

    Only the high bits are well mixed.
    """
    hashes = (codes + np.uint32(1)) * _HASH_MULTIPLIER
    yield hashes
    for length in range(1, longest):
        hashes = hashes[:-1] + codes[length:]
        hashes *= _HASH_MULTIPLIER
        yield hashes
