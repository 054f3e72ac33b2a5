"""Split a batch of texts into lowercase words, represented as offsets into a single array of code points."""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from brokerbook.llm.arrays import HASH_BASE, lengths_to_offsets, mix_hashes


def alphanumeric_mask() -> np.ndarray:
    """Return a mask of alphanumeric characters, indexed by code point, for words that exclude punctuation."""
    return np.strings.isalnum(_all_characters())


def non_whitespace_mask() -> np.ndarray:
    """Return a mask of non-whitespace characters, indexed by code point, for splitting words like `str.split`."""
    return ~np.strings.isspace(_all_characters())


@dataclass(frozen=True)
class Words:
    """Texts concatenated in `points`, with a space before the first and after each. Text `i` starts at `bounds[i]`."""

    points: np.ndarray
    inside: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: np.ndarray) -> "Words":
        lowercased = [text.lower() for text in texts.to_pylist()]
        code_points = np.frombuffer(
            " ".join(["", *lowercased, ""]).encode("utf-32-le"), np.uint32
        )
        return cls(
            code_points,
            alphabet.take(code_points),
            lengths_to_offsets(np.array([len(text) + 1 for text in lowercased], int))
            + 1,
        )

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word, and each text's word count."""
        boundaries = np.flatnonzero(self.inside[1:] != self.inside[:-1]) + 1
        return (
            boundaries[::2],
            boundaries[1::2],
            np.diff(np.searchsorted(boundaries, self.bounds)) // 2,
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each `[start, end)` span. `ends` may be 2-D to hash several spans per start."""
        size = len(self.points)
        powers = np.cumprod(np.full(size, HASH_BASE, np.uint64))
        prefix_sums = np.cumsum(self.points * powers)
        inverse_powers = powers[size - 1 - starts] * np.uint64(
            pow(HASH_BASE, -size, 2**64)
        )
        return mix_hashes(
            (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverse_powers
            + (ends - starts).astype(np.uint64)
        )

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of all words, each followed by one space, and each text's length in that array."""
        keep_mask = self.inside | np.roll(self.inside, 1)
        return np.where(self.inside, self.points, ord(" "))[keep_mask], np.add.reduceat(
            keep_mask, self.bounds[:-1], dtype=int
        )


def _all_characters() -> np.ndarray:
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
