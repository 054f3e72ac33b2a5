"""Skew-tolerant running aggregates over ordered groups.

A window function processes each group in a single task, which works well for nearly all groups. The few oversized
groups are range-partitioned into consecutive slices instead. Each slice is aggregated independently and then merged
with the totals of the other slices, which is exact for any associative aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from brokerbook.operators.joins import join_null_safe
from brokerbook.session import SLICE_ROWS, get_setting, get_shuffle_partitions
from brokerbook.sources.workspace import materialize

Aggregate = Callable[[Column], Column]

_GROUP = "_group"
_TIEBREAKER = "_tie"
_SLICE = "_slice"
# Group sizes are estimated by sampling. This is the expected sample size for a group exactly at the row limit.
_SAMPLES_AT_LIMIT = 200
# Slices are smaller than the row limit, or than a shuffle partition, by this factor to avoid straggler tasks.
_SLICE_MARGIN = 4


@dataclass(frozen=True)
class WindowAggregate:
    """`F.sum`, `F.min` or `F.max` of a value, from a group's first row to `end`, an offset from the current row."""

    aggregate: Aggregate
    value: Column
    end: int


def running_agg(aggregate: Aggregate, value: Column) -> WindowAggregate:
    """Aggregate over the group's rows up to and including the current row."""
    return WindowAggregate(aggregate, value, Window.currentRow)


def preceding_agg(aggregate: Aggregate, value: Column) -> WindowAggregate:
    """Aggregate over the group's rows before the current row. The result is null for the first row."""
    return WindowAggregate(aggregate, value, -1)


def group_agg(aggregate: Aggregate, value: Column) -> WindowAggregate:
    """Aggregate over the entire group."""
    return WindowAggregate(aggregate, value, Window.unboundedFollowing)


@dataclass(frozen=True)
class OrderedGroups:
    """Builder for window aggregates over rows partitioned by `key` and sorted by `order`."""

    source: DataFrame
    key: Sequence[str]
    order: Sequence[Column | str]
    scans: tuple[dict[str, WindowAggregate], ...] = ()

    def scan(self, **aggs: WindowAggregate) -> OrderedGroups:
        """Add one column per aggregate. Later scans can use these columns and see tied rows in the same order."""
        return replace(self, scans=(*self.scans, aggs))

    def rows(self) -> DataFrame:
        """Return all rows with the aggregate columns. Detecting oversized groups takes a pass over the key columns."""
        source = self.source.withColumn(_GROUP, F.xxhash64(*self.key))
        oversized = _find_oversized_groups(source)
        if not oversized:
            return self._scan_whole(source)
        is_oversized = F.col(_GROUP).isin(list(oversized))
        n_slices = _SLICE_MARGIN * min(
            math.ceil(sum(oversized.values())),
            get_shuffle_partitions(source.sparkSession),
        )
        oversized_results = self._scan_in_slices(source.filter(is_oversized), n_slices)
        return self._scan_whole(source.filter(~is_oversized)).unionByName(
            oversized_results
        )

    def _scan_whole(self, df: DataFrame) -> DataFrame:
        df = _with_tiebreaker(df.repartition(*self.key))
        for aggs in self.scans:
            # Lead with the key's hash: sorting is fastest when the first column resolves most comparisons.
            df = self._windowed(df, [_GROUP, *self.key], aggs)
        return df.drop(_GROUP, _TIEBREAKER)

    def _scan_in_slices(self, df: DataFrame, n_slices: int) -> DataFrame:
        # Tiebreakers and range boundaries can change on a retry, so materialize each before it is used.
        ranges = materialize(_with_tiebreaker(df.drop(_GROUP))).repartitionByRange(
            n_slices, *self.key, *self.order, _TIEBREAKER
        )
        sliced = materialize(ranges.withColumn(_SLICE, F.spark_partition_id()))
        df = sliced.repartitionById(n_slices, _SLICE)
        for aggs in self.scans:
            sliced = df = self._corrected(
                self._windowed(df, [*self.key, _SLICE], aggs), sliced, aggs
            )
        return df.drop(_SLICE, _TIEBREAKER)

    def _windowed(
        self,
        df: DataFrame,
        partition_cols: Sequence[str],
        aggs: dict[str, WindowAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order, _TIEBREAKER)
        return df.withColumns(
            {
                name: agg.aggregate(agg.value).over(
                    window.rowsBetween(Window.unboundedPreceding, agg.end)
                )
                for name, agg in aggs.items()
            }
        )

    def _corrected(
        self, partials: DataFrame, sliced: DataFrame, aggs: dict[str, WindowAggregate]
    ) -> DataFrame:
        """Convert per-slice partial results to group-level results by merging in the other slices' totals."""
        slice_key = [*self.key, _SLICE]
        cross_slice_window = Window.partitionBy(*self.key).orderBy(_SLICE)
        total_cols, carry_cols, result_cols = [], [], {}
        for name, agg in aggs.items():
            dtype = partials.schema[name].dataType
            carry = f"_carry_{name}"
            is_group_agg = agg.end == Window.unboundedFollowing
            frame = cross_slice_window.rowsBetween(
                Window.unboundedPreceding, agg.end if is_group_agg else -1
            )
            total_cols.append(agg.aggregate(agg.value).alias(name))
            carry_cols.append(
                agg.aggregate(F.col(name)).over(frame).cast(dtype).alias(carry)
            )
            result_cols[name] = (
                F.col(carry)
                if is_group_agg
                else _combine(agg.aggregate, F.col(carry), F.col(name), dtype)
            )
        carries = materialize(
            sliced.groupBy(*slice_key).agg(*total_cols).select(*slice_key, *carry_cols)
        )
        return (
            join_null_safe(partials, carries, slice_key)
            .withColumns(result_cols)
            .select(*partials.columns)
        )


def _with_tiebreaker(df: DataFrame) -> DataFrame:
    return df.withColumn(_TIEBREAKER, F.monotonically_increasing_id())


def _find_oversized_groups(df: DataFrame) -> dict[int, float]:
    """Return the estimated size of each group that exceeds the row limit, as a multiple of the limit.

    The estimate only selects the execution strategy and does not affect the result. At most one group per shuffle
    partition is returned, since any further group has fewer rows than the average partition.
    """
    limit = get_setting(df.sparkSession, SLICE_ROWS)
    fraction = min(1.0, _SAMPLES_AT_LIMIT / limit)
    sampled_groups = df.sample(fraction, seed=0).groupBy(_GROUP)
    sizes = sampled_groups.agg(
        (F.count("*") / (fraction * limit)).alias("size")
    ).filter(F.col("size") > 1)
    return dict(
        sizes.orderBy(F.desc("size")).take(get_shuffle_partitions(df.sparkSession))
    )


def _combine(
    aggregate: Aggregate, left: Column, right: Column, dtype: DataType
) -> Column:
    """Merge two partial results, either of which may be null."""
    if aggregate is not F.sum:
        return {F.min: F.least, F.max: F.greatest}[aggregate](left, right)
    # Cap precision at 37: adding two decimals of precision 38 would lose one digit of scale.
    operand_type = (
        DecimalType(min(dtype.precision, 37), dtype.scale)
        if isinstance(dtype, DecimalType)
        else dtype
    )
    return F.coalesce(
        (left.cast(operand_type) + right.cast(operand_type)).cast(dtype), left, right
    )
