"""Sessionisation: group each key's events into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerbook.operators.ordered import OrderedGroups, preceding_agg, running_agg


def with_session_start(
    events: DataFrame,
    key: Sequence[str],
    time_col: str,
    gap: timedelta,
    output_col: str,
) -> DataFrame:
    """Add each event's session start time as `output_col`, and flag the events that start a session in `opens_burst`.

    An event starts a session if it is the first for its key or comes more than `gap` after the previous one. Unlike
    Spark's session windows, this distributes a hot key across many tasks.
    """
    idle_micros = F.unix_micros(time_col) - F.unix_micros("_previous")
    is_session_start = F.isnull("_previous") | (
        idle_micros > gap // timedelta(microseconds=1)
    )
    return (
        OrderedGroups(events, key, [time_col])
        .scan(_previous=preceding_agg(F.max, F.col(time_col)))
        .scan(
            **{
                output_col: running_agg(
                    F.max, F.when(is_session_start, F.col(time_col))
                )
            }
        )
        .rows()
        .withColumn("opens_burst", is_session_start)
        .drop("_previous")
    )
