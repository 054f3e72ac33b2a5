"""Keyed tables updated incrementally in numbered steps, at a cost proportional to the size of the change."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brokerbook.operators.joins import filter_by_keys
from brokerbook.operators.keyed import latest_per_key
from brokerbook.sources.location import Location
from brokerbook.sources.parquet_table import (
    ParquetTable,
    Partitioning,
    read_saved_schema,
)

STATE_BUCKETS = 16

_STEP = "_step"
_DELETED = "_deleted"


@dataclass(frozen=True)
class KeyedTable(ABC):
    """A merge-on-read table: each step idempotently appends only its changes, and reads combine them by key.

    The change log is compacted after `compact_after` steps to limit read amplification.
    If `buckets` is set, rows are partitioned by a hash of the first key column. The bucket count must never change.
    """

    location: Location
    key: Sequence[str]
    compact_after: int = 32
    buckets: int | None = None

    def read(self) -> DataFrame:
        return self._combine(self._changes().read()).drop(_STEP, _DELETED)

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the rows matching `keys`, which has some or all of the key columns, pruning buckets where possible."""
        table = self._changes()
        changes = (
            table.read_near(keys)
            if self.buckets and self.key[0] in keys.columns
            else table.read()
        )
        return self._combine(filter_by_keys(changes, keys)).drop(_STEP, _DELETED)

    def has_step(self, step: int) -> bool:
        return self._changes().has_batch(_batch_name(step))

    def _changes(self, schema: StructType | None = None) -> ParquetTable:
        partitioning = (
            Partitioning("bucket", F.pmod(F.xxhash64(self.key[0]), self.buckets))
            if self.buckets
            else None
        )
        return ParquetTable(
            self.location, schema or read_saved_schema(self.location), partitioning
        )

    def _append(self, step: int, changes: DataFrame) -> DataFrame:
        table = self._changes(changes.schema).create()
        previous_parts = [] if self.has_step(step) else table.parts()
        written = table.append(changes, _batch_name(step))
        # Compact after appending, because `changes` may depend on the files that compaction moves.
        if len(previous_parts) >= self.compact_after:
            table.replace(self._combine(table.read(previous_parts)), previous_parts)
        return written

    @abstractmethod
    def _combine(self, changes: DataFrame) -> DataFrame:
        """Reduce the changes to one row per key."""


class MergedTable(KeyedTable):
    """A last-write-wins table that keeps the row from the latest step for each key."""

    def merge(
        self, step: int, df: DataFrame, delete: Column | bool = False
    ) -> DataFrame:
        """Delete the keys of rows matching `delete`, upsert the rest, and return the upserted rows as written."""
        changes = df.withColumns(
            {_STEP: F.lit(step).cast("bigint"), _DELETED: F.lit(delete)}
        )
        return (
            self._append(step, changes).filter(~F.col(_DELETED)).drop(_STEP, _DELETED)
        )

    def _combine(self, changes: DataFrame) -> DataFrame:
        return latest_per_key(changes, self.key, _STEP).filter(~F.col(_DELETED))


class SummedTable(KeyedTable):
    """A table that sums each key's deltas across all steps, so writes do not need to read existing state."""

    def add(self, step: int, deltas: DataFrame) -> DataFrame:
        """Append per-key deltas and return them as written."""
        return self._append(step, deltas)

    def _combine(self, changes: DataFrame) -> DataFrame:
        value_fields = [field for field in changes.schema if field.name not in self.key]
        return changes.groupBy(*self.key).agg(
            *(F.sum(f.name).cast(f.dataType).alias(f.name) for f in value_fields)
        )


def _batch_name(step: int) -> str:
    return f"step-{step:06d}"
