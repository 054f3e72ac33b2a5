"""Streaming jobs that track the latest price per instrument and join trades to their daily closing price."""

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brokerbook.functions.dates import compact_date, leading_date
from brokerbook.functions.money import QUANTITY
from brokerbook.ingest.loading import validate_feed
from brokerbook.ingest.saved_report import filter_newer_prices
from brokerbook.operators.constraints import accepted
from brokerbook.operators.joins import bloom_semi_join
from brokerbook.operators.keyed import absent_rows, first_per_key
from brokerbook.plans.portfolio.positions import latest_prices
from brokerbook.sources.keyed_table import MergedTable
from brokerbook.sources.location import Location
from brokerbook.sources.parquet_table import ParquetTable, Partitioning
from brokerbook.sources.store import Store
from brokerbook.sources.workspace import materialize, output_folder
from brokerbook.streaming.inbox import (
    DEFAULT_DELIVERY_COUNT,
    read_inbox,
    replay,
    start_foreach_batch,
)
from brokerbook.tables import ID, PRICE_FEED, PRICES, TRADE_FEED

_INSTRUMENT_DAY = ["instrument_id", "trade_date"]


def latest_price_table(output: Location) -> MergedTable:
    """Return the table of each instrument's latest price. `source_row_id` is null for prices seeded from the store."""
    return MergedTable(output / "latest_prices", ["instrument_id"])


def start_latest_prices(
    inbox: Location, store: Store, output: Location, every: str | None = None
) -> StreamingQuery:
    """Upsert incoming prices into `latest_price_table`. Only a valid row with a later date replaces an existing one."""
    table = latest_price_table(output)
    table.merge(
        0,
        latest_prices(store.read(PRICES)).withColumn(
            "source_row_id", F.lit(None).cast(ID)
        ),
    )

    def upsert_batch(feed: DataFrame, step: int) -> None:
        valid_df = accepted(validate_feed(store, PRICES, feed))
        latest_df = first_per_key(
            valid_df, ["instrument_id"], [F.desc("date"), "row_id"]
        )
        updates = latest_df.select(
            "instrument_id",
            "date",
            F.col("price").alias("latest_price"),
            F.col("row_id").alias("source_row_id"),
        )
        table.merge(step, filter_newer_prices(updates, table.read()))

    return start_foreach_batch(
        read_inbox(inbox, PRICE_FEED), output / "checkpoint", upsert_batch, every
    )


def match_table(output: Location) -> ParquetTable:
    """Return the table of matched trades, each with its daily `close_price` and the `difference` from it."""
    return ParquetTable(output / "matches")


def start_price_matching(
    trade_inbox: Location,
    price_inbox: Location,
    output: Location,
    every: str | None = None,
) -> StreamingQuery:
    """Append each trade to `match_table` once its daily close is available, using the first close received.

    A stream-stream join without a watermark would keep every trade in state indefinitely and skew a busy
    instrument-day into one task. Instead, closes and trades awaiting a close go to append-only tables partitioned by
    month. Each micro-batch joins new trades to closes, and new closes to pending trades, in the matching partitions.
    """
    trades = read_inbox(trade_inbox, TRADE_FEED).select(
        "row_id",
        "instrument_id",
        leading_date(F.col("execution_time")).alias("trade_date"),
        "execution_price",
    )
    prices = (
        read_inbox(price_inbox, PRICE_FEED)
        .select(
            "row_id",
            "instrument_id",
            compact_date(F.col("date")).alias("trade_date"),
            "price",
        )
        .filter(F.col("price") > 0)
    )
    by_month = Partitioning.by_month(F.col("trade_date"))
    pending_trades = ParquetTable(
        output / "waiting_trades", trades.schema, by_month
    ).create()
    closes = ParquetTable(output / "closes", prices.schema, by_month).create()

    def join_close_price(df: DataFrame, closes_df: DataFrame, how: str) -> DataFrame:
        return df.join(
            closes_df.select(*_INSTRUMENT_DAY, F.col("price").alias("close_price")),
            _INSTRUMENT_DAY,
            how,
        )

    def read_join_candidates(table: ParquetTable, df: DataFrame) -> DataFrame:
        return bloom_semi_join(table.read_near(df), df.select(*_INSTRUMENT_DAY))

    def match_batch(batch_df: DataFrame, step: int) -> None:
        batch, batch_df = f"stream-{step:06d}", materialize(batch_df)
        new_trades, new_prices = (
            batch_df.select(*stream.columns).dropna() for stream in (trades, prices)
        )
        deduped_prices = absent_rows(
            new_prices, closes.read_near(new_prices), _INSTRUMENT_DAY, ["row_id"]
        )
        new_closes = closes.append(deduped_prices, batch)
        joined_trades = materialize(
            join_close_price(
                new_trades, read_join_candidates(closes, new_trades), "left"
            )
        )
        # Each close is inserted only once, so a pending trade matches only once and never needs to be deleted.
        matched_pending = join_close_price(
            read_join_candidates(pending_trades, new_closes), new_closes, "inner"
        )
        matches = joined_trades.filter(F.isnotnull("close_price")).unionByName(
            matched_pending
        )
        difference = (
            (F.col("execution_price") - F.col("close_price"))
            .cast(QUANTITY)
            .alias("difference")
        )
        match_table(output).append(
            matches.select(*trades.columns, "close_price", difference), batch
        )
        pending_trades.append(
            joined_trades.filter(F.isnull("close_price")).select(*trades.columns), batch
        )

    return start_foreach_batch(
        trades.unionByName(prices, allowMissingColumns=True),
        output / "checkpoint",
        match_batch,
        every,
    )


def run_stream_latest_prices(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Stream the price feed into a table of latest prices, and return that table."""
    store = Store.at(spark, data_dir)
    output_dir = output_folder(spark, output, "latest-prices")
    for _ in replay(store.read(PRICE_FEED), output_dir / "inbox", "row_id", deliveries):
        start_latest_prices(output_dir / "inbox", store, output_dir).awaitTermination()
    return latest_price_table(output_dir).read()


def run_stream_trade_price_match(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Stream the trade and price feeds, and return the trades matched with their daily closing price."""
    store = Store.at(spark, data_dir)
    output_dir = output_folder(spark, output, "price-matches")
    inboxes = {
        feed: output_dir / "inbox" / feed.name for feed in (TRADE_FEED, PRICE_FEED)
    }
    for _ in zip_longest(
        *(
            replay(store.read(feed), inbox, "row_id", deliveries)
            for feed, inbox in inboxes.items()
        )
    ):
        start_price_matching(
            inboxes[TRADE_FEED], inboxes[PRICE_FEED], output_dir
        ).awaitTermination()
    return match_table(output_dir).read()
