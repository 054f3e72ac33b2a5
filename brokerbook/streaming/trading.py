"""Streaming jobs over incoming trades: the portfolio report, hourly volume, and oversell alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brokerbook.functions.dates import truncate_to_utc_hour
from brokerbook.functions.money import QUANTITY, zero_if_null, sum_where
from brokerbook.functions.trades import (
    is_buy,
    is_buy_or_sell,
    is_sell,
    notional,
    signed_size,
)
from brokerbook.ingest.loading import load_feed
from brokerbook.ingest.saved_report import SavedReport
from brokerbook.operators.joins import join_lookup
from brokerbook.operators.ordered import OrderedGroups, running_agg
from brokerbook.plans.basics import balances, parse_trade_times, with_instrument_labels
from brokerbook.sources.keyed_table import STATE_BUCKETS, SummedTable
from brokerbook.sources.location import Location
from brokerbook.sources.parquet_table import ParquetTable
from brokerbook.sources.store import Store
from brokerbook.sources.workspace import output_folder
from brokerbook.streaming.inbox import (
    DEFAULT_DELIVERY_COUNT,
    read_inbox,
    replay,
    start_foreach_batch,
)
from brokerbook.tables import INSTRUMENTS, POSITION_KEY, PRICES, TRADE_FEED, TRADES


def start_live_report(
    inbox: Location, store: Store, output: Location, every: str | None = None
) -> StreamingQuery:
    """Maintain a `SavedReport` of incoming trades at `output`, valued at the prices stored when it first started."""
    report = SavedReport(output)
    report.start(TRADES.empty(store.spark), store.read(PRICES), store.read(INSTRUMENTS))

    def update_report(trades: DataFrame, step: int) -> None:
        report.apply(step, trades, None, store.read(INSTRUMENTS))

    return start_foreach_batch(
        read_inbox(inbox, TRADES), output / "checkpoint", update_report, every
    )


def hourly_volume_table(output: Location) -> SummedTable:
    """Return the table of trade counts and buy and sell notional per UTC execution hour and instrument type."""
    return SummedTable(output / "hourly_volume", ["hour_start", "instrument_type"])


def hourly_volume(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute the increments to `hourly_volume_table`, pre-aggregating by hour and instrument before the join."""
    per_instrument = (
        parse_trade_times(trades.filter(is_buy_or_sell()))
        .groupBy(
            truncate_to_utc_hour(F.col("executed_at")).alias("hour_start"),
            "instrument_id",
        )
        .agg(
            F.count("*").alias("n_trades"),
            sum_where(is_buy(), notional()).alias("bought"),
            sum_where(is_sell(), notional()).alias("sold"),
        )
    )
    grouped = with_instrument_labels(
        per_instrument, instruments, "instrument_type"
    ).groupBy("hour_start", "instrument_type")
    return grouped.agg(
        *(F.sum(name).alias(name) for name in ("n_trades", "bought", "sold"))
    )


def start_hourly_volume(
    inbox: Location, store: Store, output: Location, every: str | None = None
) -> StreamingQuery:
    """Update `hourly_volume_table` without rereading earlier batches. Late trades count toward their execution hour."""

    def update_volume(trades: DataFrame, step: int) -> None:
        hourly_volume_table(output).add(
            step, hourly_volume(trades, store.read(INSTRUMENTS))
        )

    return start_foreach_batch(
        read_inbox(inbox, TRADES), output / "checkpoint", update_volume, every
    )


def alert_table(output: Location) -> ParquetTable:
    """Return the table of inserted sell trades that left a negative position, with the resulting `balance_after`."""
    return ParquetTable(output / "alerts")


def start_oversell_alerts(
    inbox: Location, store: Store, output: Location, every: str | None = None
) -> StreamingQuery:
    """Append to `alert_table` as feed rows arrive. Balances are seeded from the store, which must not change afterward.

    Only rows that a load would insert are counted. They are loaded into an overlay of the store under `output`, so
    the deduplication state survives a restart along with the balances.
    """
    overlay = store.overlay(output)
    balance_table = SummedTable(
        output / "balances", POSITION_KEY, buckets=STATE_BUCKETS
    )
    balance_table.add(0, balances(store.read(TRADES)))

    def detect_oversells(feed: DataFrame, step: int) -> None:
        batch = f"stream-{step:06d}"
        trades = load_feed(overlay, TRADES, feed, batch).inserted.filter(
            is_buy_or_sell()
        )
        running_totals = OrderedGroups(trades, POSITION_KEY, ["row_id"]).scan(
            moved=running_agg(F.sum, signed_size())
        )
        alerts = (
            join_lookup(
                running_totals.rows(),
                balance_table.matching(trades.select(*POSITION_KEY)),
                POSITION_KEY,
            )
            .withColumn(
                "balance_after",
                (zero_if_null(F.col("quantity")) + F.col("moved")).cast(QUANTITY),
            )
            .filter(is_sell() & (F.col("balance_after") < 0))
        )
        alert_table(output).append(
            alerts.select("row_id", *POSITION_KEY, "execution_size", "balance_after"),
            batch,
        )
        # Update balances last, so a retried micro-batch still reads the pre-batch balances.
        balance_table.add(step, balances(trades))

    return start_foreach_batch(
        read_inbox(inbox, TRADE_FEED), output / "checkpoint", detect_oversells, every
    )


def run_stream_portfolio_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Stream all stored trades into a live portfolio report, and return it."""
    store = Store.at(spark, data_dir)
    output_dir = output_folder(spark, output, "live-report")
    for _ in replay(store.read(TRADES), output_dir / "inbox", None, deliveries):
        start_live_report(output_dir / "inbox", store, output_dir).awaitTermination()
    return SavedReport(output_dir).read()


def run_stream_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Stream all stored trades, and return the hourly volume per instrument type."""
    store = Store.at(spark, data_dir)
    output_dir = output_folder(spark, output, "hourly-volume")
    for _ in replay(store.read(TRADES), output_dir / "inbox", None, deliveries):
        start_hourly_volume(output_dir / "inbox", store, output_dir).awaitTermination()
    return hourly_volume_table(output_dir).read()


def run_stream_oversell_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Stream the trade feed, and return an alert for each sell trade that leaves a position short."""
    store = Store.at(spark, data_dir)
    output_dir = output_folder(spark, output, "oversell-alerts")
    for _ in replay(store.read(TRADE_FEED), output_dir / "inbox", "row_id", deliveries):
        start_oversell_alerts(
            output_dir / "inbox", store, output_dir
        ).awaitTermination()
    return alert_table(output_dir).read()
