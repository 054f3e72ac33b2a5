"""A directory-backed store with one Parquet table per declared table, plus the rows quarantined by its loaders."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brokerbook.session import FILE_BYTES, run_concurrently, get_setting
from brokerbook.sources.location import Location
from brokerbook.sources.outputs import overwrite_table
from brokerbook.sources.parquet_table import ParquetTable, Partitioning
from brokerbook.sources.workspace import output_folder
from brokerbook.tables import Table

STORE_ENV_VAR = "BROKERBOOK_STORE"

_SEED = "seed"


@dataclass(frozen=True)
class Store:
    """A collection of tables under `root`, each stored at `<name>.parquet`.

    A store with a `base` is an overlay: reads include the base's rows, while writes go only to the overlay. This lets
    a load run against static data without modifying it.
    """

    root: Location
    base: Store | None = None

    @classmethod
    def at(cls, spark: SparkSession, path: str | None = None) -> Store:
        """Open the store at `path`, defaulting to the `BROKERBOOK_STORE` environment variable."""
        path = path or os.environ.get(STORE_ENV_VAR)
        if not path:
            raise ValueError(f"name a store, or set {STORE_ENV_VAR}")
        return cls(Location(spark, path))

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    def table(self, table: Table) -> ParquetTable:
        """Return this store's Parquet table, excluding the base. Batches of a dated table are partitioned by month."""
        by_month = Partitioning.by_month(table.day()) if table.day else None
        return ParquetTable(self.root / f"{table.name}.parquet", table.schema, by_month)

    def quarantine(self, source: str, schema: StructType | None = None) -> ParquetTable:
        """Return the table of rejected rows and rejection reasons for one source, such as a feed."""
        return ParquetTable(self.root / "quarantine" / source, schema)

    def read(self, table: Table) -> DataFrame:
        own_table = self.table(table)
        if not self.base:
            return own_table.read()
        return (
            self.base.read(table).unionByName(own_table.read())
            if own_table.exists()
            else self.base.read(table)
        )

    def read_keys(
        self,
        table: Table,
        incoming_df: DataFrame,
        key_cols: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read the existing keys that `incoming_df` could duplicate, pruning dated tables to the incoming months.

        If the base is not partitioned by month, its keys are copied into this store once so later batches skip the scan.
        """
        key_cols, own_table = key_cols or table.key, self.table(table)
        if not own_table.partitioning:
            return self.read(table).select(*key_cols)
        if not self.base:
            return own_table.read_near(incoming_df).select(*key_cols)
        base_table = self.base.table(table)
        if self.base.base or not base_table.partitions():
            base_table = replace(
                own_table,
                location=self.root / "base_keys" / table.name / "-".join(key_cols),
            )
            base_table.append(self.base.read(table).select(*key_cols), _SEED)
        months = own_table.partitioning.values_in(incoming_df)
        sources = (base_table, own_table) if own_table.exists() else (base_table,)
        return reduce(
            DataFrame.union,
            (source.read(source.parts(months)).select(*key_cols) for source in sources),
        )

    def compact(self, *tables: Table) -> None:
        """Compact months with too many small files, verifying that the rows are unchanged before committing."""
        for table in tables:
            _compact(self.table(table), get_setting(self.spark, FILE_BYTES))

    def create(self, *tables: Table) -> Store:
        """Create any missing tables. Existing tables keep their rows and must match the declared schema."""
        for table in tables:
            self.table(table).create()
        return self

    def create_views(self, *tables: Table) -> None:
        """Register the current snapshot of each table as a temporary view with the same name."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def seed(self, reader: Callable[[Table], DataFrame], *tables: Table) -> Store:
        """Populate new tables with all rows from `reader`, without validation. Seeding again is a no-op."""
        self.create(*tables)
        for own_table in map(self.table, tables):
            if not (own_table.location.is_empty_folder() or own_table.has_batch(_SEED)):
                raise ValueError(f"{own_table.location.path} already holds other rows")
        run_concurrently(
            self.spark,
            *(
                partial(self.table(table).append, reader(table), _SEED)
                for table in tables
            ),
        )
        return self

    def copy_to(self, root: Location, *tables: Table) -> Store:
        """Return a new store at `root`, seeded with the given tables from this store."""
        return Store(root).seed(self.read, *tables)

    def overlay(self, root: Location) -> Store:
        """Return an overlay that uses this store as its base and writes new rows under `root`."""
        if root.absolute_path() == self.root.absolute_path():
            raise ValueError(
                f"an overlay needs another folder than its base, {root.path}"
            )
        return Store(root, base=self)


def read_tables(spark: SparkSession, path: str, *tables: Table) -> list[DataFrame]:
    """Read tables from the store at `path`, in the order given."""
    store = Store.at(spark, path)
    return [store.read(table) for table in tables]


def publish(df: DataFrame, output: str | None, label: str) -> DataFrame:
    """Overwrite the result at `output` with `df` and return the written rows."""
    return overwrite_table(output_folder(df.sparkSession, output, label), df)


def _compact(table: ParquetTable, target_file_bytes: int) -> None:
    """Compact small files using one task per output file, so no task reads more than one file's worth of rows.

    A month is skipped if its files, allowing for one extra, average at least half the target size. Per-file overhead
    inflates the size estimate for tiny files, so a month rewritten into several files is measured again.
    """
    month = _month_partition_value(table)
    prev_file_count = math.inf
    while True:
        month_stats = _month_sizes(table)
        fragmented_months = [
            row.month
            for row in month_stats
            if row.n_files > 1 + 2 * row.n_bytes // target_file_bytes
        ]
        file_count = sum(row.n_files for row in month_stats)
        if not fragmented_months or file_count >= prev_file_count:
            return
        parts = table.parts(fragmented_months if table.partitioning else None)
        to_rewrite = [
            row
            for row in month_stats
            if row.month in fragmented_months or row.has_unfiled
        ]
        target_counts = {
            row.month: math.ceil(row.n_bytes / target_file_bytes) for row in to_rewrite
        }
        *offsets, num_partitions = accumulate(target_counts.values(), initial=0)
        offset, count = (
            F.map_from_arrays(F.lit([*target_counts]), F.lit(n))[month]
            for n in (offsets, [*target_counts.values()])
        )
        partition_id = offset + F.pmod(F.xxhash64(*table.schema.names), count)
        table.replace(
            table.read(parts).repartitionById(num_partitions, partition_id.cast("int")),
            parts,
            same_rows=True,
        )
        if num_partitions == len(target_counts):
            return
        prev_file_count = (
            math.inf if any(row.has_unfiled for row in month_stats) else file_count
        )


def _month_partition_value(table: ParquetTable) -> Column:
    return table.partitioning.value if table.partitioning else F.lit("")


def _month_sizes(table: ParquetTable) -> list[Row]:
    """Return `n_files` and `n_bytes` per month. Sizes of unpartitioned files are prorated by row count."""
    month = _month_partition_value(table).alias("month")
    size = F.col("_metadata.file_size").alias("size")
    partitioned, unpartitioned = (
        (table.partitions(), table.parts([]))
        if table.partitioning
        else (table.parts(), [])
    )
    partitioned_df = (
        table.read(partitioned)
        .filter(F.col("_metadata.row_index") == 0)
        .select(month, size, F.lit(False).alias("mixed"))
    )
    unpartitioned_df = (
        table.read(unpartitioned)
        .groupBy(month, size, F.col("_metadata.file_path").alias("file"))
        .count()
    )
    row_fraction = F.col("count") / F.sum("count").over(Window.partitionBy("file"))
    by_month = partitioned_df.union(
        unpartitioned_df.select(
            "month", F.ceil(row_fraction * F.col("size")), F.lit(True)
        )
    ).groupBy("month")
    return by_month.agg(
        F.count("*").alias("n_files"),
        F.sum("size").alias("n_bytes"),
        F.bool_or("mixed").alias("has_unfiled"),
    ).collect()
