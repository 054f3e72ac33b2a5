"""Operators on daily and monthly time series.

A series has at most one row per key and day, so window sizes are bounded by the date range, regardless of trade count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_window(key: Sequence[str], order: Column | str):
    """Return a window from a key's first row up to and including the current row."""
    return (
        Window.partitionBy(*key)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def join_as_of(
    events: DataFrame,
    series: DataFrame,
    key: str,
    event_date_col: str,
    series_date_col: str,
) -> DataFrame:
    """Left-join each event to its key's latest series row on or before the event date.

    Only the events' distinct (key, date) pairs are looked up. The events themselves go through one equi-join and are
    never sorted by key. They are read twice, so materialize them first if they are expensive to compute.
    """
    value_cols = [name for name in series.columns if name != key]
    observations = series.select(
        key,
        F.col(series_date_col).alias(event_date_col),
        F.struct(*value_cols).alias("_known"),
    )
    lookup_keys = events.select(key, event_date_col).distinct()
    window = running_window([key], event_date_col).orderBy(
        event_date_col, F.isnull("_known")
    )
    as_of_values = (
        observations.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("_latest", F.last("_known", ignorenulls=True).over(window))
        .filter(F.isnull("_known"))
        .select(key, event_date_col, "_latest.*")
    )
    return events.join(as_of_values, [key, event_date_col], "left")


def with_last_step(
    series: DataFrame, key: Sequence[str], step_col: str, end: Column
) -> DataFrame:
    """Add `last_step`, the last integer step a row is valid for: one before its key's next row, capped at `end`."""
    next_step = F.lead(step_col).over(Window.partitionBy(*key).orderBy(step_col))
    return series.withColumn("last_step", F.least(next_step - 1, end))


def explode_steps(intervals: DataFrame, step_col: str, start: Column) -> DataFrame:
    """Explode each interval into one row per step from `step_col` through `last_step`, omitting any before `start`."""
    first = F.greatest(F.col(step_col), start)
    last = F.col("last_step")
    return (
        intervals.filter(first <= last)
        .withColumn(step_col, F.explode(F.sequence(first, last)))
        .drop("last_step")
    )


def fill_forward(
    series: DataFrame, key: Sequence[str], step_col: str, start: Column, end: Column
) -> DataFrame:
    """Forward-fill the series to one row per key and integer step from `start` through `end`."""
    return explode_steps(with_last_step(series, key, step_col, end), step_col, start)
