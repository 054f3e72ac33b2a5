"""Suffix sorting of repetitive text with prefix-free parsing (Boucher et al., 2019), run per bucket within a task.

A trigger is a short window whose rolling hash is below a threshold. A phrase spans from one trigger to the end of the
next. The distinct phrases form the dictionary and their sequence forms the parse; for repetitive text, both are much
smaller than the input. No phrase suffix longer than a trigger is a prefix of another. Text suffixes can therefore be
sorted by their phrase suffix using the dictionary's suffix array, with ties broken by the subsequent phrases using the
parse's suffix array.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from brokerbook.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_lengths,
    run_starts,
    rolling_hashes,
)

_TRIGGER_BYTES = 6
_TRIGGER_SPACING = 32
_COMPARISON_BATCH_SIZE = 2**12


class PrefixFreeParse:
    """Prefix-free parse of non-empty strings, with suffixes ranked by at least their first `depth` bytes."""

    def __init__(self, strings: pa.Array, depth: int, spacing: int = _TRIGGER_SPACING):
        self.data, lengths = flatten_bytes(strings)
        self.bounds = lengths_to_offsets(lengths)
        self.depth = depth
        self.starts, self.ends, string_indices = self._phrases(spacing)

        sizes = self.ends - self.starts[:-1]
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(sizes)),
            pa.py_buffer(self.data[concat_ranges(self.starts[:-1], sizes)]),
        ]
        phrases = pa.Array.from_buffers(
            pa.large_binary(), len(sizes), buffers
        ).dictionary_encode()
        dictionary, entry_sizes = flatten_bytes(phrases.dictionary)
        self.entries = lengths_to_offsets(entry_sizes)[phrases.indices.to_numpy()]
        self.dictionary_ranks = suffix_ranks(dictionary, entry_sizes, depth)
        parse = self.dictionary_ranks[self.entries]
        self.parse_ranks = np.append(
            suffix_ranks(parse, np.bincount(string_indices), depth), 0
        )

    def sort(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return `positions` in suffix order and a mask of those whose first `depth` bytes match the next suffix.

        Each position must have at least `depth` bytes remaining in its string.
        """
        phrase_indices = np.searchsorted(self.starts, positions, "right") - 1
        phrase_suffix_ranks = self.dictionary_ranks[
            self.entries[phrase_indices] + positions - self.starts[phrase_indices]
        ]
        order = np.argsort(
            phrase_suffix_ranks.astype(np.int64) << 32
            | self.parse_ranks[phrase_indices + 1]
        )
        positions = positions[order]
        phrase_indices = phrase_indices[order]
        phrase_suffix_ranks = phrase_suffix_ranks[order]

        matches_next = phrase_suffix_ranks[:-1] == phrase_suffix_ranks[1:]
        unresolved = np.flatnonzero(
            matches_next & (self.ends[phrase_indices] - positions < self.depth)[:-1]
        )
        pairs, pair_indices = np.unique(
            (phrase_indices[unresolved] + 1) << 32
            | (phrase_indices[unresolved + 1] + 1),
            return_inverse=True,
        )
        lcp = self._common_bytes(
            self.starts[pairs >> 32], self.starts[pairs & 0xFFFFFFFF]
        )
        matches_next[unresolved] = (
            self.starts[phrase_indices[unresolved] + 1]
            - positions[unresolved]
            + lcp[pair_indices]
            >= self.depth
        )
        return positions, matches_next

    def _phrases(self, spacing: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the phrase start offsets (with an end-of-data sentinel), end offsets and source string indices."""
        triggers = np.flatnonzero(
            rolling_hashes(self.data, _TRIGGER_BYTES) < 2**64 // spacing
        )
        in_bounds = (
            triggers + _TRIGGER_BYTES
            <= self.bounds[np.searchsorted(self.bounds, triggers, "right")]
        )
        starts = np.union1d(triggers[in_bounds], self.bounds)
        string_indices = np.searchsorted(self.bounds, starts[:-1], "right") - 1
        return (
            starts,
            np.minimum(starts[1:] + _TRIGGER_BYTES, self.bounds[string_indices + 1]),
            string_indices,
        )

    def _common_bytes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of positions, capped at `depth`."""
        windows = sliding_window_view(np.pad(self.data, (0, self.depth)), self.depth)
        lcp = np.empty_like(left)
        for start in range(0, len(left), _COMPARISON_BATCH_SIZE):
            batch = slice(start, start + _COMPARISON_BATCH_SIZE)
            mismatches = windows[left[batch]] != windows[right[batch]]
            lcp[batch] = np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), self.depth
            )
        return lcp


def suffix_ranks(symbols: np.ndarray, lengths: np.ndarray, depth: int) -> np.ndarray:
    """Return the 1-based inverse suffix array of concatenated strings.

    Suffixes with the same first `depth` symbols share a rank. Uses prefix doubling, sorting only the suffixes that are
    still tied on each pass.
    """
    tied = np.arange(len(symbols))
    suffix_lengths = (np.repeat(np.cumsum(lengths), lengths) - tied).astype(np.int32)
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    prefix_length = min(63 // symbol_bits, depth)
    keys = np.zeros(len(symbols), np.int64)
    padded = np.pad(symbols.astype(np.int32) + 1, (0, prefix_length))
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + len(symbols)] * (suffix_lengths > offset)

    ranks = np.ones(len(symbols), np.int32)
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        old_starts = run_starts(ranks[tied])
        new_starts = run_starts(keys[order])
        group_sizes = run_lengths(new_starts, len(tied))
        ranks[tied] += np.repeat(new_starts, group_sizes) - np.repeat(
            old_starts, run_lengths(old_starts, len(tied))
        )
        if prefix_length == depth:
            break
        tied = tied[
            np.repeat(
                (group_sizes > 1) & (suffix_lengths[tied[new_starts]] >= prefix_length),
                group_sizes,
            )
        ]
        step = min(prefix_length, depth - prefix_length)
        keys = ranks[tied].astype(np.int64) << 32 | ranks.take(
            tied + step, mode="clip"
        ) * (suffix_lengths[tied] > step)
        prefix_length += step
    return ranks
