"""Benchmark decontamination using approximate substring matching.

Texts are normalized to lower case, with a single space between words. A benchmark item leaks into a document if one
of its passages occurs there within an edit budget. By the q-gram lemma, a passage of n characters that matches with
at most k edits retains at least n + 1 - q(k + 1) of its q-grams, on at most k + 1 adjacent diagonals. Shared q-grams
are therefore counted in overlapping diagonal bands (Rasmussen et al., 2006), and only passages that reach that
bound are verified by banded alignment. The filter has no false negatives.

The benchmark is broadcast and indexed in blocks of bounded size, so documents are searched without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_starts,
    slice_by_size,
    rebatch_texts,
    rolling_hashes,
)
from brokerbook.llm.corpus import DOC, document_key, valid_utf8_text, left_join_findings
from brokerbook.llm.words import Words, alphanumeric_mask
from brokerbook.sources.workspace import materialize

BLOCK_CHARS = 2**21

_SIEVE_BITS = 22
_PASSAGES_PER_SECTION = 32
_HITS_AT_ONCE = 2**19
_NO_CHARACTER = 0


@dataclass(frozen=True)
class MatchSettings:
    """Settings for approximate passage matching.

    Passages are sliding windows of `passage_chars` characters, taken every `stride` characters, plus one at the end of
    the item. A shorter item is a single passage, and one under `q` characters is too short to indicate a leak and never
    matches. The edit budget is `error_rate` times the passage length, capped so that at least one q-gram stays intact.
    """

    passage_chars: int = 72
    stride: int = 8
    error_rate: float = 0.06
    q: int = 12

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        return np.minimum(
            np.floor(self.error_rate * length), length // self.q - 1
        ).astype(int)


class QGramIndex:
    """Sorted q-gram hash index for one block of benchmark items, with a bitmap prefilter that avoids most lookups.

    Each item is split into overlapping sections of a few passages, which are deduplicated before indexing. This keeps
    long or repetitive items from multiplying the work per hit.
    """

    def __init__(self, items: pa.Array, settings: MatchSettings):
        self.settings = settings
        self.alphabet = alphanumeric_mask()
        self.n_items = len(items)
        self.points, sizes = Words.of(items, self.alphabet).joined()
        self.items, self.starts, self.lengths = self._distinct_sections(sizes)
        self.passage = np.minimum(self.lengths, settings.passage_chars)
        self.budget = settings.budget(self.passage)
        self.needed = self.passage + 1 - settings.q * (self.budget + 1)
        # Bands start this many diagonals apart and are twice as wide, so every alignment fits within a single band.
        self.band_step = int(settings.budget(settings.passage_chars)) + 1

        n_grams = np.maximum(self.lengths - settings.q + 1, 0)
        hashes = rolling_hashes(self.points, settings.q)[
            concat_ranges(self.starts, n_grams)
        ]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.sections = lengths_to_parent_indices(n_grams)[order]
        self.offsets = concat_ranges(0, n_grams)[order]
        self.shift = 64 - max(_SIEVE_BITS, len(hashes).bit_length() + 4)
        self.sieve = np.zeros(2 ** (64 - self.shift), bool)
        self.sieve[hashes >> self.shift] = True

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return a (text index, item index, minimum passage edit distance) row for each matching text and item."""
        code_points, sizes = Words.of(texts, self.alphabet).joined()
        text_offsets = lengths_to_offsets(sizes)
        best_matches = np.empty((0, 2), int)
        for positions, sections, offsets in self._shared_grams(code_points):
            text_indices = np.searchsorted(text_offsets, positions, "right") - 1
            can_improve = ~np.isin(
                text_indices * self.n_items + self.items[sections],
                best_matches[best_matches[:, 1] == 0, 0],
            )
            if can_improve.any():
                hits = (
                    column[can_improve]
                    for column in (text_indices, sections, offsets, positions - offsets)
                )
                text_idx, section, start, diagonal = self._promising_passages(*hits)
                edits = self._align(
                    code_points,
                    text_offsets[text_idx],
                    text_offsets[text_idx + 1] - 1,
                    section,
                    start,
                    diagonal,
                )
                candidates = np.column_stack(
                    [text_idx * self.n_items + self.items[section], edits]
                )
                matches = np.unique(
                    np.vstack(
                        [best_matches, candidates[edits <= self.budget[section]]]
                    ),
                    axis=0,
                )
                best_matches = matches[run_starts(matches[:, 0])]
        return np.column_stack(
            [*np.divmod(best_matches[:, 0], self.n_items), best_matches[:, 1]]
        )

    def _distinct_sections(self, sizes: np.ndarray) -> np.ndarray:
        """Return a (3, n) array with the item index, start and length of each distinct section."""
        step = _PASSAGES_PER_SECTION * self.settings.stride
        passage_chars = self.settings.passage_chars
        sections = {}
        for item_idx, (item_start, next_start) in enumerate(
            pairwise(lengths_to_offsets(sizes))
        ):
            end = max(next_start - 1, item_start)
            for start in range(
                item_start, max(end - passage_chars, item_start) + 1, step
            ):
                section = self.points[start : min(start + step + passage_chars, end)]
                sections.setdefault(
                    (item_idx, section.tobytes()), (item_idx, start, len(section))
                )
        return np.array(list(sections.values()), int).reshape(-1, 3).T

    def _shared_grams(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each q-gram hit's text position, section and section offset, in overlapping chunks of bounded size."""
        hashes = rolling_hashes(code_points, self.settings.q)
        positions = np.flatnonzero(
            self.sieve.take((hashes >> self.shift).view(np.int64))
        )
        hit_starts = np.searchsorted(self.hashes, hashes[positions])
        counts = np.searchsorted(self.hashes, hashes[positions], "right") - hit_starts
        overlap = self.settings.passage_chars + self.band_step
        for chunk in slice_by_size(counts, _HITS_AT_ONCE):
            window = slice(
                chunk.start,
                np.searchsorted(positions, positions[chunk.stop - 1] + overlap),
            )
            gram_indices = concat_ranges(hit_starts[window], counts[window])
            yield np.repeat(positions[window], counts[window]), self.sections[
                gram_indices
            ], self.offsets[gram_indices]

    def _promising_passages(
        self,
        owners: np.ndarray,
        sections: np.ndarray,
        offsets: np.ndarray,
        diagonals: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the text index, section, start and first diagonal of each passage with enough hits in one band."""
        bands = diagonals // self.band_step
        min_band = bands.min() - 1
        max_length = self.lengths.max()
        stride = self.settings.stride
        shape = owners.max() + 1, len(self.lengths), bands.max() - min_band + 1
        keys = np.ravel_multi_index((owners, sections, bands - min_band), shape)
        regions, hit_regions, hit_counts = np.unique(
            np.append(keys, keys - 1), return_inverse=True, return_counts=True
        )
        text_idx, section, band = np.unravel_index(regions, shape)
        has_enough_hits = hit_counts >= self.needed[section]
        hit_keys = np.sort(
            (hit_regions * max_length + np.tile(offsets, 2))[
                has_enough_hits[hit_regions]
            ]
        )

        last_start = (self.lengths - self.passage)[section]
        n_passages = np.where(has_enough_hits, -(-last_start // stride) + 1, 0)
        region = lengths_to_parent_indices(n_passages)
        section = section[region]
        start = np.minimum(concat_ranges(0, n_passages) * stride, last_start[region])
        first_key = region * max_length + start
        last_key = first_key + self.passage[section] - self.settings.q
        is_candidate = (
            np.searchsorted(hit_keys, last_key, "right")
            - np.searchsorted(hit_keys, first_key)
            >= self.needed[section]
        )
        return (
            text_idx[region][is_candidate],
            section[is_candidate],
            start[is_candidate],
            (band[region][is_candidate] + min_band) * self.band_step,
        )

    def _align(
        self,
        code_points: np.ndarray,
        begin: np.ndarray,
        end: np.ndarray,
        section: np.ndarray,
        start: np.ndarray,
        diagonal: np.ndarray,
    ) -> np.ndarray:
        """Compute each passage's banded edit distance to the text from `begin` to `end`, vectorized over passages."""
        band_offsets = np.arange(2 * self.band_step, dtype=np.int32)[:, None]
        length = self.passage[section]
        text_starts = start + diagonal + band_offsets
        costs = np.zeros(text_starts.shape, np.int32)
        for row in range(length.max(initial=0)):
            positions = text_starts + row
            text = np.where(
                (positions >= begin) & (positions < end),
                code_points.take(positions, mode="clip"),
                _NO_CHARACTER,
            )
            next_costs = costs + (
                text
                != self.points.take(self.starts[section] + start + row, mode="clip")
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.where(
                row < length,
                np.minimum.accumulate(next_costs - band_offsets) + band_offsets,
                costs,
            )
        return costs.min(axis=0)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and `leaks` (each an `item_id` and its minimum `edits`) for every row.

    `benchmark` must have `item_id` and `text` columns. Its null and empty texts never match, and its rows are
    deduplicated. It is broadcast in blocks of about `block_chars` characters, and documents are scanned once per block.
    """
    annotated = _with_leaks(
        documents, F.col("doc_id"), benchmark, settings, block_chars
    )
    leaks = F.coalesce("leaks", F.array())
    return annotated.select(
        "doc_id", (F.size(leaks) > 0).alias("contaminated"), leaks.alias("leaks")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: MatchSettings = MatchSettings(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated, preserving all columns."""
    annotated = _with_leaks(
        documents, F.struct("*").alias("row"), benchmark, settings, block_chars
    )
    return annotated.filter(F.col("leaks").isNull()).select("row.*")


def _with_leaks(
    documents: DataFrame,
    passthrough_col: Column,
    benchmark: DataFrame,
    settings: MatchSettings,
    block_chars: int,
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("bigint"), valid_utf8_text().alias("text")
    ).distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(F.length("text") + 1)).first()[0] or 1) / block_chars
    )
    leaks = None
    for block_idx in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_idx
        ).toArrow()
        block_leaks = documents.select(
            document_key(),
            F.explode(_search_block(documents, block, settings)).alias("leak"),
        )
        block_leaks = materialize(
            block_leaks.groupBy(DOC).agg(
                F.sort_array(F.collect_set("leak")).alias("leaks")
            )
        )
        leaks = block_leaks if leaks is None else leaks.union(block_leaks)
    if n_blocks > 1:
        leaks = materialize(
            leaks.groupBy(DOC).agg(
                F.sort_array(F.flatten(F.collect_list("leaks"))).alias("leaks")
            )
        )
    return left_join_findings(documents.select(document_key(), passthrough_col), leaks)


def _search_block(
    documents: DataFrame, block: pa.Table, settings: MatchSettings
) -> Column:
    """Broadcast one benchmark block and return a column listing the items that match each document."""
    broadcast_block = documents.sparkSession.sparkContext.broadcast(block)

    @F.arrow_udf("array<struct<item_id: long, edits: long>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids = broadcast_block.value["item_id"].combine_chunks()
        index = QGramIndex(broadcast_block.value["text"], settings)
        for texts in rebatch_texts(batches):
            text_idx, item_idx, edits = index.search(texts).T
            leaks = pa.StructArray.from_arrays(
                [item_ids.take(item_idx), edits], ["item_id", "edits"]
            )
            yield to_list_array(leaks, np.bincount(text_idx, minlength=len(texts)))

    return search(valid_utf8_text())
