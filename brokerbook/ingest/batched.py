"""Resumable loading of large feeds in independently committed batches."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.ingest.loading import LoadResult, load_feed, create_working_copy
from brokerbook.operators.batches import id_ranges
from brokerbook.operators.joins import join_null_safe
from brokerbook.sources.location import Location
from brokerbook.sources.parquet_table import ParquetTable, Partitioning
from brokerbook.sources.store import Store
from brokerbook.sources.workspace import materialize
from brokerbook.tables import FEED_BY_TABLE, INSTRUMENTS, TRADE_FEED, TRADES, Table

log = logging.getLogger(__name__)

_DONE_PREFIX = "done_"


@dataclass(frozen=True)
class BatchedLoad:
    """Loads a feed in `row_id` order, checkpointing progress in the store so that another process can resume.

    Feed rows are first staged unchanged in numbered batches. A row is skipped only if one with the same `row_id`,
    delivery date and values was already staged, so feeds may reuse row ids and add rows at any position.

    Output files are named by batch number, which makes writes idempotent. Retrying a batch that was written but not
    marked complete finds the existing files and inserts nothing, not even trades with a null timestamp.
    """

    store: Store
    table: Table
    feed: DataFrame

    def finish(self, num_batches: int = 1) -> list[LoadResult]:
        """Split unstaged rows into `num_batches` batches, then load all pending batches."""
        results = []
        for batch in self.pending(num_batches):
            results.append(self.write(batch))
            self.note_done(batch)
        return results

    def pending(self, num_batches: int = 1) -> list[str]:
        """Stage new feed rows in batches and return the sorted names of all incomplete batches."""
        staging_table = self._received.create()
        columns = FEED_BY_TABLE[self.table].columns
        feed_df = self.feed.select(*columns)
        new_df = materialize(
            join_null_safe(
                feed_df, staging_table.read_near(feed_df), columns, "left_anti"
            )
        )
        log.info(
            "%s: %d of %d feed rows were not received before",
            self.table.name,
            new_df.count(),
            feed_df.count(),
        )
        for batch_number, id_range in enumerate(
            id_ranges(new_df, num_batches), start=len(staging_table.batches()) + 1
        ):
            staging_table.append(id_range.of(new_df), f"feed-{batch_number:06d}")
        completed = {
            name.removeprefix(_DONE_PREFIX)
            for name in self._progress.names(f"{_DONE_PREFIX}*")
        }
        return sorted(staging_table.batches() - completed)

    def write(self, batch: str) -> LoadResult:
        return load_feed(
            self.store,
            self.table,
            self._received.read_batch(batch, FEED_BY_TABLE[self.table].schema),
            batch,
        )

    def note_done(self, batch: str) -> None:
        self._progress.write_note(f"{_DONE_PREFIX}{batch}", "")

    @property
    def _progress(self) -> Location:
        return self.store.root / "progress" / self.table.name

    @property
    def _received(self) -> ParquetTable:
        by_delivery_month = Partitioning.by_month(F.col("delivered_on"))
        return ParquetTable(
            self._progress / "received",
            FEED_BY_TABLE[self.table].schema,
            by_delivery_month,
        )


def run_resume_trade_load(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Simulate failure recovery on a copy of the trades: interrupt a load halfway, resume it, and return the table."""
    source, store = create_working_copy(spark, data_dir, output, INSTRUMENTS, TRADES)
    interrupted_load = BatchedLoad(store, TRADES, source.read(TRADE_FEED))
    pending_batches = interrupted_load.pending(batches)
    for index, batch in enumerate(pending_batches):
        interrupted_load.write(batch)
        if index == len(pending_batches) // 2:
            break
        interrupted_load.note_done(batch)

    reopened_store = Store.at(spark, store.root.path)
    BatchedLoad(reopened_store, TRADES, source.read(TRADE_FEED)).finish()
    return reopened_store.read(TRADES)
