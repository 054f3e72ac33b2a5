"""Shared load logic: quarantine rejected rows and append rows with new keys."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.operators.constraints import accepted, rejected, validate
from brokerbook.operators.joins import join_null_safe
from brokerbook.operators.keyed import absent_rows
from brokerbook.session import run_concurrently
from brokerbook.sources.store import Store
from brokerbook.sources.workspace import output_folder
from brokerbook.tables import FEED_BY_TABLE, INSTRUMENTS, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The result of a load: input rows with their failure `reasons`, and inserted rows with their lineage columns."""

    table: Table
    checked: DataFrame
    inserted: DataFrame

    def counts(self, *group_cols: str) -> DataFrame:
        """Count the rows read, rejected, skipped as duplicates, and inserted."""
        input_df = self.checked.select(
            *group_cols,
            F.when(F.col("reasons") == "", "valid").otherwise("rejected").alias("kind")
        )
        n_valid, n_rejected, n_inserted = (
            F.count_if(F.col("kind") == kind)
            for kind in ("valid", "rejected", "inserted")
        )
        return (
            input_df.union(self.inserted.select(*group_cols, F.lit("inserted")))
            .groupBy(*group_cols)
            .agg(
                F.lit(self.table.name).alias("table_name"),
                (n_valid + n_rejected).alias("n_read"),
                n_rejected.alias("n_rejected"),
                (n_valid - n_inserted).alias("n_skipped"),
                n_inserted.alias("n_inserted"),
            )
        )

    def report(self) -> None:
        """Log the row counts."""
        log.info(
            "%s: read %d, rejected %d, skipped %d, inserted %d", *self.counts().first()
        )


def quarantine_rows(
    store: Store, source: str, df: DataFrame, batch: str | None = None
) -> None:
    """Append rows to a source's quarantine table, skipping exact duplicates of rows already quarantined."""
    quarantine = store.quarantine(source, df.schema)
    if quarantine.exists():
        df = join_null_safe(df, quarantine.read(), df.columns, "left_anti")
    quarantine.append(df, batch)


def insert_new(
    store: Store,
    table: Table,
    df: DataFrame,
    order_by: Sequence[str],
    batch: str | None = None,
    whole_row: bool = False,
) -> DataFrame:
    """Append the first row by `order_by` for each key not already in the table, and return the written rows.

    The `order_by` columns are also written for lineage, but are excluded when the table is read. With `whole_row`,
    rows are deduplicated on all columns using null-safe equality.
    """
    key = table.columns if whole_row else table.key
    existing_keys_df = store.read_keys(table, df, key)
    new_df = absent_rows(
        df.select(*order_by, *table.columns),
        existing_keys_df,
        key,
        order_by,
        nulls_conflict=whole_row,
    )
    return store.table(table).append(new_df, batch)


def validate_feed(store: Store, table: Table, feed_df: DataFrame) -> DataFrame:
    """Validate a feed using the store's current instruments, adding each row's failure `reasons`."""
    return validate(
        feed_df,
        table,
        store.read(INSTRUMENTS) if table.needs_known_instrument else None,
    )


def load_validated_feed(
    store: Store,
    table: Table,
    validated_df: DataFrame,
    batch: str | None = None,
    order_by: Sequence[str] = ("row_id",),
    whole_row: bool = False,
) -> LoadResult:
    """Load feed rows that already have a `reasons` column. Loading a named batch is idempotent."""
    _, inserted_df = run_concurrently(
        store.spark,
        lambda: quarantine_rows(
            store, FEED_BY_TABLE[table].name, rejected(validated_df), batch
        ),
        lambda: insert_new(
            store, table, accepted(validated_df), order_by, batch, whole_row
        ),
    )
    return LoadResult(table, validated_df, inserted_df)


def load_feed(
    store: Store,
    table: Table,
    feed_df: DataFrame,
    batch: str | None = None,
    whole_row: bool = False,
) -> LoadResult:
    """Validate and load a feed. Existing rows are never updated, and rejected rows are excluded from deduplication.

    A trade with a null timestamp never matches an existing key, so only a batch name prevents duplicates on a rerun.
    """
    return load_validated_feed(
        store, table, validate_feed(store, table, feed_df), batch, whole_row=whole_row
    )


def create_working_copy(
    spark: SparkSession, data_dir: str, output: str | None, *tables: Table
) -> tuple[Store, Store]:
    """Return the store at `data_dir` and a copy of the given tables, for loads that must not modify the source."""
    source = Store.at(spark, data_dir)
    return source, source.copy_to(output_folder(spark, output, "store"), *tables)
