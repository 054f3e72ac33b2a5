"""Staged directory overwrites that expose exactly the current rows to any Parquet reader without deleting old files.

New files are written to a hidden staging directory and committed by a single rename to `_incoming`; a job that fails
before then leaves the table unchanged. Further renames archive the old entries in `_history`, which readers skip, and
move the new ones into place. An interrupted swap is completed the next time this library opens the directory.
"""

import json
import time
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from brokerbook.session import run_concurrently
from brokerbook.sources.location import VISIBLE_GLOB, Location

_INCOMING = "_incoming"
_HISTORY = "_history"
_REPLACED = "_replaced"
_OUTGOING_MANIFEST = "_outgoing.json"
_SWAP_TIMEOUT_SECONDS = 2


def commit_staged(
    staging: Location, target: Location, outgoing: Iterable[str] | None = None
) -> None:
    """Replace the `outgoing` entries in `target` with the staged ones. By default, replace entries of the same name."""
    wait_for_swap(target)
    outgoing = staging.names(VISIBLE_GLOB) if outgoing is None else outgoing
    outgoing = [name for name in outgoing if (target / name).exists()]
    for parent in {name.rpartition("/")[0] for name in outgoing}:
        (staging / _REPLACED / parent).make_folder()
    staging.write_note(_OUTGOING_MANIFEST, json.dumps(outgoing))
    staging.move_to(target / _INCOMING)
    _finish_swap(target)


def wait_for_swap(target: Location) -> Location:
    """Wait for any in-progress swap, completing it if it has stalled, and return `target`."""
    incoming = target / _INCOMING
    previous_progress = None
    while incoming.exists():
        progress = [
            incoming.names(pattern)
            for pattern in ("*", f"{_REPLACED}/*", f"{_REPLACED}/*/*=*")
        ]
        if progress == previous_progress:
            _finish_swap(target)
        else:
            time.sleep(_SWAP_TIMEOUT_SECONDS)
        previous_progress = progress
    return target


def list_history_locations(directory: Location, name: str) -> list[Location]:
    """Return the locations of an entry's archived versions."""
    return [
        directory / path for path in directory.names(f"{_HISTORY}/*/{_REPLACED}/{name}")
    ]


def overwrite_table(target: Location, df: DataFrame) -> DataFrame:
    """Overwrite the Parquet files in `target` with `df` and return the rows as written."""
    staging = wait_for_swap(target).draft()
    df.write.parquet(staging.path)
    commit_staged(staging, target, target.names("part-*.parquet"))
    return target.spark.read.schema(df.schema).parquet(target.path)


def overwrite_partitions(
    target: Location, df: DataFrame, partition_col: str, values: Iterable[object]
) -> DataFrame:
    """Overwrite the partitions in `df` or `values` and return the full table. Those with no new rows are cleared."""
    staging = target.draft()
    df.write.parquet(staging.path, partitionBy=partition_col)
    commit_staged(
        staging,
        target,
        {
            *staging.names(VISIBLE_GLOB),
            *(f"{partition_col}={value}" for value in values),
        },
    )
    return target.spark.read.schema(df.schema).parquet(target.path).select(*df.columns)


@dataclass(frozen=True)
class TableSet:
    """A group of related, named tables that are overwritten in a single commit."""

    location: Location

    def replace(self, **tables: DataFrame) -> list[DataFrame]:
        """Overwrite all the given tables and return them as written."""
        spark = self.location.spark
        staging = self.location.draft()
        run_concurrently(
            spark,
            *(
                partial(df.write.parquet, (staging / name).path)
                for name, df in tables.items()
            ),
        )
        commit_staged(staging, self.location)
        return [
            spark.read.schema(df.schema).parquet((self.location / name).path)
            for name, df in tables.items()
        ]

    def read(self, *names: str) -> list[DataFrame]:
        directory = wait_for_swap(self.location)
        return [directory.spark.read.parquet((directory / name).path) for name in names]


def _finish_swap(target: Location) -> None:
    incoming = target / _INCOMING
    history = (target / _HISTORY).make_folder()
    for name in json.loads(incoming.read_note(_OUTGOING_MANIFEST)):
        if not (incoming / _REPLACED / name).exists():
            (target / name).move_to(incoming / _REPLACED / name)
    for name in incoming.names(VISIBLE_GLOB):
        (incoming / name).move_to(target / name)
    incoming.move_to(
        history / f"{max(map(int, history.names('[0-9]*')), default=0) + 1:06d}"
    )
