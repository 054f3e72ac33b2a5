"""Parquet tables with atomic batch writes.

Spark writes to a hidden staging directory, and a single rename commits the rows. A failed job therefore leaves the
table unchanged. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brokerbook.functions.dates import month_label
from brokerbook.sources.location import VISIBLE_GLOB, Location
from brokerbook.sources.outputs import (
    list_history_locations,
    wait_for_swap,
    commit_staged,
)

_BATCH_PREFIX = "batch="
_VERSION_PREFIX = "version-"
_SCHEMA_FILE = "_schema.json"
_APPLIED_FILE = "_applied.json"


@dataclass(frozen=True, eq=False)
class Partitioning:
    """A partition spec: rows are written to `<name>=<value>` directories, with the value derived from their columns."""

    name: str
    value: Column

    @classmethod
    def by_month(cls, date_col: Column) -> Partitioning:
        return cls("month", month_label(date_col))

    def values_in(self, df: DataFrame) -> set[object]:
        return {value for [value] in df.select(self.value).distinct().collect()}


@dataclass(frozen=True)
class ParquetTable:
    """A table stored as `batch=<name>` directories, each optionally split into partition directories.

    Any Parquet reader therefore sees exactly the current rows. Plain Parquet files and directories can also be read.
    """

    location: Location
    schema: StructType | None = None
    partitioning: Partitioning | None = None

    def create(self) -> ParquetTable:
        """Create the table directory if needed and save the schema. Raise if a previously saved schema differs."""
        saved_schema = read_saved_schema(self.location)
        if saved_schema is None:
            self.location.write_note(_SCHEMA_FILE, self.schema.json())
        elif saved_schema.simpleString() != self.schema.simpleString():
            raise ValueError(
                f"{self.location.path} was created with another schema: {saved_schema.simpleString()}"
            )
        return self

    def exists(self) -> bool:
        return self.location.exists()

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the relative paths in `parts`."""
        table_dir = wait_for_swap(self.location)
        if parts:
            return _scan([table_dir / part for part in parts], self.schema)
        df = _scan([table_dir], self.schema)
        # A constant false filter marks the result as empty, so the optimizer can prune joins against it.
        return (
            df
            if parts is None and not table_dir.is_empty_folder()
            else df.filter(F.lit(False))
        )

    def parts(self, partition_values: Collection[object] | None = None) -> list[str]:
        """List the relative data paths, optionally pruned to those that may contain the given partition values."""
        entries = wait_for_swap(self.location).names(VISIBLE_GLOB)
        if partition_values is None:
            return entries
        partitions = self.partitions()
        target_values = set(map(str, partition_values))
        unpartitioned = set(entries) - {part.partition("/")[0] for part in partitions}
        return [
            *sorted(unpartitioned),
            *(part for part in partitions if part.rpartition("=")[2] in target_values),
        ]

    def partitions(self) -> list[str]:
        return wait_for_swap(self.location).names(
            f"{_BATCH_PREFIX}*/{self.partitioning.name}=*"
        )

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of `df` map to, without opening files in any other partition."""
        return self.read(
            self.parts(self.partitioning.values_in(df)) if self.partitions() else None
        )

    def batches(self) -> set[str]:
        """Return the names of all batches ever committed. The latest overwrite records the batches that preceded it."""
        names = {
            name.removeprefix(_BATCH_PREFIX)
            for name in wait_for_swap(self.location).names(f"{_BATCH_PREFIX}*")
        }
        if latest_version := max(
            (name for name in names if name.startswith(_VERSION_PREFIX)), default=None
        ):
            names.update(
                json.loads(
                    (self.location / f"{_BATCH_PREFIX}{latest_version}").read_note(
                        _APPLIED_FILE
                    )
                )
            )
        return names

    def has_batch(self, batch: str) -> bool:
        return batch in self.batches()

    def version(self) -> int:
        """Return the number of full or partial overwrites so far."""
        return sum(name.startswith(_VERSION_PREFIX) for name in self.batches())

    def append(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Append `df` and return the written rows. Appends are idempotent for a given batch name."""
        batch = batch or f"rows-{uuid4().hex}"
        if not self.has_batch(batch):
            self._write(df, self.location.draft()).move_to(
                self.location / f"{_BATCH_PREFIX}{batch}"
            )
        return self.read_batch(batch, df.schema)

    def read_batch(self, batch: str, schema: StructType) -> DataFrame:
        """Read a batch as originally written. If it was overwritten and purged from history, evaluation fails."""
        paths = [
            self.location / f"{_BATCH_PREFIX}{batch}",
            *list_history_locations(self.location, f"{_BATCH_PREFIX}{batch}"),
        ]
        if paths := [path for path in paths if path.exists()]:
            return _scan(paths, schema)
        error = F.raise_error(
            f"the files of batch {batch} of {self.location.path} are no longer kept"
        )
        return self.location.spark.range(1).select(
            *(error.cast(field.dataType).alias(field.name) for field in schema)
        )

    def replace(
        self, df: DataFrame, parts: Sequence[str] | None = None, same_rows: bool = False
    ) -> DataFrame:
        """Overwrite the whole table, or only `parts`, with `df` and return the written rows.

        With `same_rows`, commit only if the new files have the same row count and checksum as the old ones.
        """
        staging_dir = self.location.draft()
        name = f"{_BATCH_PREFIX}{_VERSION_PREFIX}{self.version() + 1:06d}"
        self._write(df, staging_dir / name).write_note(
            _APPLIED_FILE, json.dumps(sorted(self.batches()))
        )
        if same_rows and _checksum(
            _scan([staging_dir / name], self.schema)
        ) != _checksum(self.read(parts)):
            raise OSError(
                f"the rewritten rows of {self.location.path} differ from the stored ones"
            )
        commit_staged(
            staging_dir, self.location, self.parts() if parts is None else parts
        )
        return _scan([self.location / name], df.schema)

    def _write(self, df: DataFrame, target: Location) -> Location:
        if spec := self.partitioning:
            df.withColumn(spec.name, spec.value).write.parquet(
                target.path, partitionBy=spec.name
            )
        else:
            df.write.parquet(target.path)
        return target


def read_saved_schema(location: Location) -> StructType | None:
    """Return the schema saved when the table was created, or None if there is none."""
    if not (location / _SCHEMA_FILE).exists():
        return None
    return StructType.fromJson(json.loads(location.read_note(_SCHEMA_FILE)))


def _checksum(df: DataFrame) -> Row:
    return df.agg(
        F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))
    ).first()


def _scan(locations: list[Location], schema: StructType | None = None) -> DataFrame:
    reader = locations[0].spark.read.option("recursiveFileLookup", True)
    return (reader.schema(schema) if schema else reader).parquet(
        *(location.path for location in locations)
    )
