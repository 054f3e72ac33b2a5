"""Sequence packing with non-negative least squares (NNLS) histogram packing (Krell et al., 2021).

The plan depends only on the histogram of piece lengths, so its cost is independent of data volume. A pattern is a small
combination of lengths that fills a sequence. NNLS solves for the pattern repeat counts that best match the histogram.
Those counts are rounded down, and the remaining pieces are packed with best-fit decreasing. Spark then ranks the pieces
within each length and joins them to the plan to assign a sequence and offset.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerbook.session import get_shuffle_partitions
from brokerbook.sources.workspace import materialize

# Patterns use quantized lengths: a sequence is divided into this many units, and pieces are rounded to whole units.
_LENGTH_CLASSES = 256
_MAX_REPEATS = 12
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


@dataclass(frozen=True)
class Layout:
    """A group of `count` sequences with identical `runs` of (length, piece count) and `room` unused capacity each."""

    runs: tuple[tuple[int, int], ...]
    count: int
    room: int

    def extended(self, length: int, n_pieces: int, count: int) -> "Layout":
        return Layout(
            (*self.runs, (length, n_pieces)), count, self.room - length * n_pieces
        )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add or replace the `sequence_id` and `offset` columns for rows with `doc_id`, `piece` and `length`.

    Sequence IDs start at 0, and pieces are contiguous from offset 0. Duplicate rows are packed separately. Rows with a
    null or non-positive length use no capacity and get nulls. Raises ValueError if a length exceeds `capacity`.
    """
    spark = pieces.sparkSession
    input_df = pieces.drop("sequence_id", "offset")
    row_key = F.coalesce(
        F.when(F.isnotnull("doc_id"), F.xxhash64("doc_id", "piece")),
        F.monotonically_increasing_id(),
    )
    keyed_df = input_df.select(
        F.struct("*").alias("row"), F.col("length").cast("bigint"), row_key.alias("tag")
    )
    salted_df = materialize(
        keyed_df.withColumn("lane", F.pmod("tag", get_shuffle_partitions(spark)))
    )
    is_packable = F.coalesce(F.col("length") > 0, F.lit(False))
    salt_counts = materialize(
        salted_df.filter(is_packable).groupBy("length", "lane").count()
    )
    histogram = dict(
        salt_counts.groupBy(F.least("length", F.lit(capacity + 1)))
        .sum("count")
        .collect()
    )
    if capacity + 1 in histogram:
        raise ValueError(
            f"{histogram[capacity + 1]} pieces are longer than a sequence of {capacity}"
        )

    slots = spark.createDataFrame(
        _build_slot_table(plan_layouts(histogram, capacity))
    ).withColumnRenamed("length", "slot_length")
    rank = F.col("rank")
    join_condition = (
        (F.col("length") == F.col("slot_length"))
        & (rank >= F.col("first_rank"))
        & (rank < F.col("end_rank"))
    )
    assigned_df = _rank_within_length(salted_df.filter(is_packable), salt_counts).join(
        F.broadcast(slots), join_condition
    )
    rank_in_slot = rank - F.col("first_rank")
    return (
        assigned_df.unionByName(
            salted_df.filter(~is_packable), allowMissingColumns=True
        )
        .withColumn(
            "sequence_id",
            F.col("first_sequence")
            + F.call_function("div", rank_in_slot, F.col("per_sequence")),
        )
        .withColumn(
            "offset",
            F.col("first_offset")
            + rank_in_slot % F.col("per_sequence") * F.col("length"),
        )
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with the concatenated binary `ids` of its pieces and their `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = (
        packed_df.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(pieces)
    )
    token_ids = F.aggregate(
        F.col("pieces").ids, F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    output_columns = {
        "ids": token_ids,
        "doc_ids": F.col("pieces.doc_id"),
        "offsets": F.col("pieces.offset"),
    }
    return sequences.withColumns(output_columns).drop("pieces")


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts that exactly cover the histogram. The layout count is bounded by `capacity`, not data volume."""
    bin_width = math.ceil(capacity / _LENGTH_CLASSES)
    capacity_units = capacity // bin_width
    remaining = Counter(histogram)
    class_ranges = [
        range(start, start + bin_width)
        for start in range(-(bin_width // 2), capacity_units * bin_width + 1, bin_width)
    ]
    demand = np.array(
        [sum(remaining[length] for length in lengths) for lengths in class_ranges],
        float,
    )
    classes, piece_counts = _enumerate_patterns(capacity_units, demand > 0)
    layouts = []
    for pattern, repeats in fit_repeats(classes, piece_counts, demand).items():
        length_ranges = [
            class_ranges[class_id]
            for class_id in np.repeat(classes[pattern], piece_counts[pattern])
        ]
        layouts += _fill_pattern(
            length_ranges, math.floor(repeats + 1e-6), remaining, capacity
        )
    return _best_fit_decreasing(layouts, remaining, capacity)


def fit_repeats(
    classes: np.ndarray, piece_counts: np.ndarray, demand: np.ndarray
) -> dict[int, float]:
    """Solve for the non-negative pattern repeat counts that best match `demand` (Lawson-Hanson active set method).

    Pattern `p` supplies `piece_counts[p, j]` pieces of class `classes[p, j]`. The solution uses no more patterns than
    there are classes, so the rounding error is small.
    """
    scale = max(demand.max(), 1)
    target = demand / scale
    norms = np.linalg.norm(piece_counts, axis=1)
    active = np.empty(0, int)
    columns = np.empty((0, len(demand)))
    repeats = np.empty(0)
    for _ in range(8 * len(demand) if len(classes) else 0):
        gains = (
            np.einsum("pj,pj->p", (target - repeats @ columns)[classes], piece_counts)
            / norms
        )
        gains[active] = 0
        best = gains.argmax()
        if gains[best] < 1e-9:
            break
        active = np.append(active, best)
        repeats = np.append(repeats, 0)
        columns = np.vstack(
            [columns, np.bincount(classes[best], piece_counts[best], len(demand))]
        )
        while True:
            candidate = np.linalg.solve(
                columns @ columns.T + 1e-12 * np.eye(len(active)), columns @ target
            )
            if (candidate > 0).all():
                break
            # Step toward the unconstrained solution until a count reaches zero, then drop that pattern from the active set.
            step_sizes = np.where(
                candidate <= 0, repeats / np.maximum(repeats - candidate, 1e-30), np.inf
            )
            keep_mask = np.arange(len(active)) != step_sizes.argmin()
            repeats = (repeats + step_sizes.min() * (candidate - repeats))[keep_mask]
            active = active[keep_mask]
            columns = columns[keep_mask]
        repeats = candidate
    return dict(zip(active.tolist(), (repeats * scale).tolist()))


def _enumerate_patterns(
    capacity_units: int, has_demand: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """List the patterns that exactly fill a sequence with one repeated class plus up to two pieces at least as long."""
    shortest, repeats, middle = np.mgrid[
        1 : capacity_units + 1, 1 : _MAX_REPEATS + 1, 0 : capacity_units // 2 + 1
    ].reshape(3, -1)
    longest = capacity_units - shortest * repeats - middle
    classes = np.column_stack([longest, middle, shortest])
    piece_counts = np.column_stack([longest > 0, middle > 0, repeats])
    is_ordered = (longest >= middle) & (
        (classes == 0) | (classes >= shortest[:, None])
    ).all(axis=1)
    classes = classes[is_ordered]
    piece_counts = piece_counts[is_ordered]
    is_usable = (has_demand[classes] | (piece_counts == 0)).all(axis=1)
    return classes[is_usable], piece_counts[is_usable]


def _fill_pattern(
    length_ranges: list[range], count: int, remaining: Counter, capacity: int
) -> Iterator[Layout]:
    """Yield layouts for up to `count` sequences of a pattern, consuming pieces from `remaining` while they fit."""
    while count and (
        selected := _select_piece_lengths(length_ranges, remaining, capacity)
    ):
        n_sequences = min(
            count,
            *(remaining[length] // n_pieces for length, n_pieces in selected.items()),
        )
        remaining.subtract(
            {length: n_pieces * n_sequences for length, n_pieces in selected.items()}
        )
        count -= n_sequences
        yield Layout(
            tuple(selected.items()), n_sequences, capacity - sum(selected.elements())
        )


def _select_piece_lengths(
    length_ranges: list[range], remaining: Counter, capacity: int
) -> Counter:
    """Select the shortest available length in each range, then greedily replace each with the longest that fits."""
    selected: list[int] = []

    def get_available_lengths(lengths: range) -> list[int]:
        return [
            length for length in lengths if remaining[length] > selected.count(length)
        ]

    for lengths in length_ranges:
        selected.append(min(get_available_lengths(lengths), default=capacity + 1))
    if sum(selected) > capacity:
        return Counter()
    for i, lengths in enumerate(length_ranges):
        selected[i] = 0
        selected[i] = max(
            length
            for length in get_available_lengths(lengths)
            if length <= capacity - sum(selected)
        )
    return Counter(selected)


def _best_fit_decreasing(
    layouts: list[Layout], remaining: Counter, capacity: int
) -> list[Layout]:
    """Pack the remaining pieces with best-fit decreasing, updating identical sequences in bulk."""

    def get_free_capacity(layout: Layout) -> int:
        return layout.room

    layouts = sorted(
        [*layouts, Layout((), remaining.total(), capacity)], key=get_free_capacity
    )
    for length, n_pieces in sorted(remaining.items(), reverse=True):
        while n_pieces:
            best_fit = layouts.pop(bisect_left(layouts, length, key=get_free_capacity))
            per_sequence = min(best_fit.room // length, n_pieces)
            n_sequences = min(best_fit.count, n_pieces // per_sequence)
            insort(
                layouts,
                best_fit.extended(length, per_sequence, n_sequences),
                key=get_free_capacity,
            )
            if n_sequences < best_fit.count:
                insort(
                    layouts,
                    Layout(best_fit.runs, best_fit.count - n_sequences, best_fit.room),
                    key=get_free_capacity,
                )
            n_pieces -= per_sequence * n_sequences
    return [layout for layout in layouts if layout.runs]


def _build_slot_table(layouts: list[Layout]) -> pa.Table:
    """Build a lookup table with one row per layout run, mapping a length and rank range to sequences and offsets."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, n_pieces in layout.runs:
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + n_pieces * layout.count,
                    n_pieces,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += n_pieces * layout.count
            offset += n_pieces * length
        sequence_id += layout.count
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        list(_SLOT_COLUMNS),
    )


def _rank_within_length(salted_df: DataFrame, salt_counts: DataFrame) -> DataFrame:
    """Add a zero-based `rank` within each length, salting the window with `lane` to avoid skew on common lengths."""
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("tag")) - 1
    )
    rank_offsets = salt_counts.select(
        "length", "lane", preceding_count.alias("earlier")
    )
    return salted_df.join(rank_offsets, ["length", "lane"]).withColumn(
        "rank", F.col("earlier") + local_rank
    )
