"""Positions: lifetime trade totals and market value per customer and instrument."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.functions.money import QUANTITY, sum_where, market_value
from brokerbook.functions.trades import is_buy, is_sell, notional
from brokerbook.operators.joins import join_lookup
from brokerbook.operators.keyed import latest_per_key
from brokerbook.plans.basics import with_instrument_labels
from brokerbook.sources.store import read_tables
from brokerbook.tables import INSTRUMENTS, POSITION_KEY, PRICES, TRADES

TOTALS = ("qty_buys", "qty_sells", "total_buys", "total_sells")


def trade_total_aggs() -> list[Column]:
    """Return aggregate expressions for trade quantity and notional per side, defaulting to 0 for a side with no trades."""
    size = F.col("execution_size")
    return [
        sum_where(is_buy(), size).alias("qty_buys"),
        sum_where(is_sell(), size).alias("qty_sells"),
        sum_where(is_buy(), notional()).alias("total_buys"),
        sum_where(is_sell(), notional()).alias("total_sells"),
    ]


def position_total_aggs() -> list[Column]:
    """Return aggregate expressions that sum the `TOTALS` columns across positions, preserving their data types."""
    return [
        F.sum("qty_buys").cast(QUANTITY).alias("qty_buys"),
        F.sum("qty_sells").cast(QUANTITY).alias("qty_sells"),
        F.sum("total_buys").alias("total_buys"),
        F.sum("total_sells").alias("total_sells"),
    ]


def is_oversold() -> Column:
    """Check whether more was sold than bought, which can happen when buys predate the recorded history."""
    return F.col("qty_sells") > F.col("qty_buys")


def position_totals(trades: DataFrame) -> DataFrame:
    """Aggregate buy and sell totals per position. Trades with other directions add 0 but still produce a position row."""
    return trades.groupBy(*POSITION_KEY).agg(*trade_total_aggs())


def drop_oversold(totals: DataFrame) -> DataFrame:
    """Filter out oversold positions based on their lifetime totals. Closed positions are kept."""
    return totals.filter(~is_oversold())


def oversold_positions(trades: DataFrame) -> DataFrame:
    """Return the oversold positions excluded from the reports, with their `shortfall` (quantity sold minus bought)."""
    shortfall = (F.col("qty_sells") - F.col("qty_buys")).cast(QUANTITY)
    return (
        position_totals(trades).filter(is_oversold()).withColumn("shortfall", shortfall)
    )


def latest_prices(prices: DataFrame) -> DataFrame:
    """Return each instrument's latest price, even if stale. Dates are compared as strings, so must be year-first."""
    latest = latest_per_key(prices, ["instrument_id"], "date")
    return latest.select("instrument_id", "date", F.col("price").alias("latest_price"))


def with_market_value(totals: DataFrame, price_lookup: DataFrame) -> DataFrame:
    """Add `current_qty`, `latest_price` and `current_value`; the last two are null for an unpriced instrument."""
    return (
        join_lookup(
            totals,
            price_lookup.select("instrument_id", "latest_price"),
            "instrument_id",
        )
        .withColumn(
            "current_qty", (F.col("qty_buys") - F.col("qty_sells")).cast(QUANTITY)
        )
        .withColumn(
            "current_value", market_value(F.col("current_qty"), F.col("latest_price"))
        )
    )


def valued_positions(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Return positions with their market value, excluding oversold ones. Trades are aggregated before any join."""
    return with_market_value(
        drop_oversold(position_totals(trades)), latest_prices(prices)
    )


def mark_to_market(
    trades: DataFrame, prices: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Return one row per position included in the portfolio report, with its market value."""
    labelled = with_instrument_labels(
        valued_positions(trades, prices), instruments, "instrument_type"
    )
    return labelled.select(
        *POSITION_KEY,
        "instrument_type",
        *TOTALS,
        "current_qty",
        "latest_price",
        "current_value"
    )


def run_position_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the quantity and notional bought and sold per customer and instrument."""
    return position_totals(*read_tables(spark, data_dir, TRADES))


def run_oversold_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the positions where the quantity sold exceeds the quantity bought."""
    return oversold_positions(*read_tables(spark, data_dir, TRADES))


def run_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each instrument's latest price, as used for valuation in the reports."""
    return latest_prices(*read_tables(spark, data_dir, PRICES))


def run_mark_to_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value every position at its instrument's latest price."""
    return mark_to_market(*read_tables(spark, data_dir, TRADES, PRICES, INSTRUMENTS))
