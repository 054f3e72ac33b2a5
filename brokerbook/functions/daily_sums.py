"""Per-tile aggregation for `operators.day_blocks`: holdings multiplied by daily levels, summed per customer."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors need NumPy and Arrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TermsFn = Callable[[pa.RecordBatch, np.ndarray], np.ndarray]
SummaryFn = Callable[[np.ndarray], list]

_MAX_BATCH_ROWS = 2048


def summarize_tiles(
    batches: Iterable[pa.RecordBatch],
    width: int,
    carry_forward: bool,
    terms: TermsFn,
    summary: SummaryFn,
    names: list[str],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per tile and customer. Each tile must list its series first, then its holdings grouped by customer."""
    for _, tile_chunks in groupby(
        _split_batches(batches), lambda chunk: chunk["tile"][0].as_py()
    ):
        ids, levels = [np.empty(0, np.int64)], []
        for is_series, chunks in groupby(
            tile_chunks, lambda chunk: len(chunk["levels"][0]) > 0
        ):
            if is_series:
                for series in chunks:
                    ids.append(series["instrument_id"].to_numpy().astype(np.int64))
                    levels.append(_to_dense_matrix(series, width, carry_forward))
            else:
                # Append a row of zeros for instruments without a series, which map to index -1.
                levels = np.concatenate([*levels, np.zeros((1, width))])
                for customers, sums in _sum_by_customer(
                    chunks, pd.Index(np.concatenate(ids)), levels, terms
                ):
                    yield pa.record_batch([customers, *summary(sums)], names)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into size-limited chunks, each containing only series or only holdings from a single tile."""
    for batch in batches:
        group_keys = 2 * batch["tile"].to_numpy() + (
            batch["levels"].value_lengths().to_numpy() == 0
        )
        starts = np.union1d(
            np.flatnonzero(np.diff(group_keys)) + 1,
            np.arange(0, len(batch), _MAX_BATCH_ROWS),
        )
        yield from (
            batch[start:stop]
            for start, stop in pairwise([*starts.tolist(), len(batch)])
        )


def _to_dense_matrix(
    series: pa.RecordBatch, width: int, carry_forward: bool
) -> np.ndarray:
    levels = np.full((len(series), width), np.nan)
    row_idx = series["slots"].value_parent_indices().to_numpy()
    np.fmax.at(
        levels,
        (row_idx, series["slots"].flatten().to_numpy()),
        series["levels"].flatten().to_numpy(),
    )
    if carry_forward:
        last_valid_idx = np.maximum.accumulate(
            np.where(np.isnan(levels), 0, np.arange(width)), axis=1
        )
        levels = np.take_along_axis(levels, last_valid_idx, axis=1)
    return np.nan_to_num(levels, copy=False)


def _sum_by_customer(
    chunks: Iterable[pa.RecordBatch],
    instrument_index: pd.Index,
    levels: np.ndarray,
    terms: TermsFn,
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Sum terms per customer. Each chunk's last customer is buffered because its rows may continue in the next chunk."""
    pending = None
    for chunk in chunks:
        codes = (
            chunk["customer_id"]
            .dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
        )
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        holding_levels = levels[
            instrument_index.get_indexer(chunk["instrument_id"].to_numpy())
        ]
        customers = chunk["customer_id"].take(starts)
        sums = np.add.reduceat(terms(chunk, holding_levels), starts)
        if pending and pending[0].equals(customers[:1]):
            sums[:1] += pending[1]
        elif pending:
            yield pending
        if len(customers) > 1:
            yield customers[:-1], sums[:-1]
        pending = customers[-1:], sums[-1:]
    yield pending
