"""Small NumPy and Arrow helpers for the work inside tasks."""

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-spread bits: 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15
# Texts are handled in slices of about this size, so that their working arrays stay in the processor's cache.
SLICE_BYTES = 2**18


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Consecutive slices of items. Without its last item, each is smaller than the limit."""
    starts = run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def rebatch_texts(
    batches: Iterable[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """The same texts in arrays of about `limit` bytes."""
    for texts in batches:
        yield from (
            texts[rows]
            for rows in slice_by_size(pc.binary_length(texts).to_numpy() + 1, limit)
        )


def rebatch_rows(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about `limit` bytes in one column."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_by_size(
                pc.binary_length(batch[column]).to_numpy() + 1, limit
            )
        )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *key: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by a key without nulls, so that no group is divided between two of them."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last = group_starts(batch, *key)[-1]
        if last or (held and any(held[-1][name][0] != batch[name][0] for name in key)):
            yield pa.concat_batches([*held, batch[:last]])
            held = []
        held.append(batch[last:])
    if held:
        yield pa.concat_batches(held)


def group_starts(batch: pa.RecordBatch, *key: str) -> np.ndarray:
    return run_starts(*(batch[name].to_numpy(zero_copy_only=False) for name in key))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_start)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(starts, append=total)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of these consecutive items begins, and where the last one ends."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of these consecutive items, the number of its item."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The indices from each start on, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, one after the other, and each one's length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def compress_ints(values: np.ndarray) -> bytes:
    """Whole numbers, compressed with their bytes of like weight together, so that unused high bytes cost nothing."""
    return zlib.compress(
        values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def decompress_ints(data: bytes) -> np.ndarray:
    return (
        np.frombuffer(zlib.decompress(data), np.uint8)
        .reshape(8, -1)
        .T.ravel()
        .view("<i8")
    )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit rolling hash of every `width` consecutive values. Its high bits are the well-mixed ones."""

    def combine(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
        hashes = left * np.uint64(pow(HASH_BASE, covered, 2**64))
        return np.add(hashes, right, out=hashes)

    return _reduce_windows(
        np.multiply(values, np.uint64(HASH_BASE), dtype=np.uint64), width, combine
    )


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    return _reduce_windows(
        values, width, lambda left, right, _: np.minimum(left, right)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Make every bit depend on every other, one to one."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> 32)) * np.uint64(HASH_BASE)
    return hashes ^ (hashes >> 32)


def _reduce_windows(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Fold every window in about log2(width) passes, each of which joins two narrower windows."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], covered)
        covered += step
    return values
