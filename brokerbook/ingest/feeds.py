"""Jobs that load a single feed into its table or split it into accepted and quarantined rows."""

from pyspark.sql import DataFrame, SparkSession

from brokerbook.ingest.loading import load_feed, create_working_copy
from brokerbook.operators.constraints import accepted, rejected, validate
from brokerbook.session import run_concurrently
from brokerbook.sources.location import Location
from brokerbook.sources.outputs import overwrite_table
from brokerbook.sources.store import read_tables
from brokerbook.sources.workspace import output_folder
from brokerbook.tables import (
    INSTRUMENT_FEED,
    INSTRUMENTS,
    PRICE_FEED,
    PRICES,
    TRADE_FEED,
    TRADES,
)


def quarantine_trades(
    feed_df: DataFrame, instruments_df: DataFrame, output: Location
) -> DataFrame:
    """Validate the trade feed, overwrite the `accepted` and `quarantined` tables, and return the quarantined rows."""
    validated_df = validate(
        feed_df.select("row_id", *TRADES.columns), TRADES, instruments_df
    )
    _, quarantined_df = run_concurrently(
        output.spark,
        lambda: overwrite_table(output / "accepted", accepted(validated_df)),
        lambda: overwrite_table(output / "quarantined", rejected(validated_df)),
    )
    return quarantined_df


def run_quarantine_trades(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine feed trades that violate a constraint, recording all failure reasons."""
    folder = output_folder(spark, output, "checked-trades")
    return quarantine_trades(
        *read_tables(spark, data_dir, TRADE_FEED, INSTRUMENTS), folder
    )


def run_load_instruments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert the feed's new instruments into a copy of the table, and return that table."""
    source, store = create_working_copy(spark, data_dir, output, INSTRUMENTS)
    load_feed(store, INSTRUMENTS, source.read(INSTRUMENT_FEED)).report()
    return store.read(INSTRUMENTS)


def run_load_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert the feed's new prices into a copy of the table, ignoring corrections, and return that table."""
    source, store = create_working_copy(spark, data_dir, output, INSTRUMENTS, PRICES)
    load_feed(store, PRICES, source.read(PRICE_FEED)).report()
    return store.read(PRICES)


def run_load_trades(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert feed trades into a copy of the table, deduplicating on customer and timestamp, and return that table."""
    source, store = create_working_copy(spark, data_dir, output, INSTRUMENTS, TRADES)
    load_feed(store, TRADES, source.read(TRADE_FEED)).report()
    return store.read(TRADES)


def run_load_trades_full_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert feed trades into a copy of the table, deduplicating on all columns, and return the inserted rows."""
    source, store = create_working_copy(spark, data_dir, output, INSTRUMENTS, TRADES)
    return load_feed(store, TRADES, source.read(TRADE_FEED), whole_row=True).inserted
