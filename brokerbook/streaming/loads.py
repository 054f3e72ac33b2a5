"""Streaming ingestion of trades and exchange rates.

Rows are deduplicated against the target table itself, so that state never expires and is shared with batch loads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brokerbook.ingest.loading import load_feed, create_working_copy
from brokerbook.ingest.rates import load_rates
from brokerbook.sources.location import Location
from brokerbook.sources.outputs import overwrite_table
from brokerbook.sources.parquet_table import ParquetTable
from brokerbook.sources.rate_responses import RateScope
from brokerbook.sources.store import Store
from brokerbook.sources.workspace import output_folder
from brokerbook.streaming.inbox import (
    DEFAULT_DELIVERY_COUNT,
    read_inbox,
    replay,
    start_foreach_batch,
)
from brokerbook.tables import (
    CURRENCIES,
    FEED_BY_TABLE,
    FX_RESPONSES,
    TRADE_FEED,
    TRADES,
    Table,
)


def start_feed_load(
    inbox: Location, store: Store, table: Table, every: str | None = None
) -> StreamingQuery:
    """Validate incoming feed rows, quarantine invalid ones, and append those with new keys to the table."""

    def load_batch(feed: DataFrame, step: int) -> None:
        load_feed(store, table, feed, f"stream-{step:06d}")

    return start_foreach_batch(
        read_inbox(inbox, FEED_BY_TABLE[table]),
        store.root / "checkpoints" / table.name,
        load_batch,
        every,
    )


def current_rates(store: Store) -> ParquetTable:
    """Return the table of each currency's latest rate and date count, maintained by the rate stream."""
    return ParquetTable(store.root / "current_rates")


def start_rate_load(
    inbox: Location,
    store: Store,
    scope: RateScope = RateScope(),
    every: str | None = None,
) -> StreamingQuery:
    """Load incoming rate responses and refresh `current_rates` after each micro-batch."""

    def load_batch(responses: DataFrame, step: int) -> None:
        load_rates(responses, store, scope, f"stream-{step:06d}")
        by_currency = store.read(CURRENCIES).groupBy("currency")
        latest_rates = by_currency.agg(
            F.max("date").alias("date"),
            F.max_by("price", "date").alias("latest_price"),
            F.count("*").alias("n_dates"),
        )
        overwrite_table(current_rates(store).location, latest_rates)

    return start_foreach_batch(
        read_inbox(inbox, FX_RESPONSES),
        store.root / "checkpoints" / CURRENCIES.name,
        load_batch,
        every,
    )


def run_stream_load_trades(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Stream the trade feed into an overlay of the store, and return the appended rows."""
    store = Store.at(spark, data_dir).overlay(output_folder(spark, output, "store"))
    inbox = store.root / "inbox"
    for _ in replay(store.read(TRADE_FEED), inbox, "row_id", deliveries):
        start_feed_load(inbox, store, TRADES).awaitTermination()
    return (
        ParquetTable(store.table(TRADES).location, TRADE_FEED.schema)
        .read()
        .drop("delivered_on")
    )


def run_stream_load_fx_rates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Stream the archived responses into a copy of the currencies table, and return each currency's latest rate."""
    source, store = create_working_copy(spark, data_dir, output, CURRENCIES)
    inbox = store.root / "inbox"
    for _ in replay(source.read(FX_RESPONSES), inbox, "response_id", deliveries):
        start_rate_load(inbox, store).awaitTermination()
    return current_rates(store).read()
