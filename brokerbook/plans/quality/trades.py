"""Anomaly checks for stored trades that pass all constraints: invalid timestamps, retries and off-market prices."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.functions.dates import any_instant
from brokerbook.functions.money import safe_divide
from brokerbook.operators.bursts import with_session_start
from brokerbook.operators.series import join_as_of
from brokerbook.plans.basics import dated_trades, get_valid_quotes, parse_trade_times
from brokerbook.sources.store import read_tables
from brokerbook.tables import POSITION_KEY, PRICES, TRADES

RETRY_GAP_SECONDS = 1.0
OFF_MARKET_PERCENT = 20


def normalize_execution_times(trades: DataFrame) -> DataFrame:
    """Parse the free-text `execution_time` into `executed_at` and add `time_status` (ok, missing or unreadable)."""
    status = (
        F.when(F.isnotnull("executed_at"), "ok")
        .when(F.col("execution_time") != "", "unreadable")
        .otherwise("missing")
    )
    return trades.withColumn(
        "executed_at", any_instant(F.col("execution_time"))
    ).withColumn("time_status", status)


def near_duplicate_trades(
    trades: DataFrame, max_gap: timedelta = timedelta(seconds=RETRY_GAP_SECONDS)
) -> DataFrame:
    """Find likely order retries: groups of otherwise identical trades, each within `max_gap` of the previous one."""
    duplicate_key = [*POSITION_KEY, "direction", "execution_size", "execution_price"]
    return (
        with_session_start(
            parse_trade_times(trades),
            duplicate_key,
            "executed_at",
            max_gap,
            "first_time",
        )
        .filter(~F.col("opens_burst"))
        .groupBy(*duplicate_key, "first_time")
        .agg(
            F.max("executed_at").alias("last_time"),
            (F.count("*") + 1).alias("n_trades"),
        )
    )


def with_market_price(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the `market_price` and `quote_date` of the latest quote on or before each `trade_date`, if there is one."""
    quotes = get_valid_quotes(prices).withColumnRenamed("price", "market_price")
    return join_as_of(trades, quotes, "instrument_id", "trade_date", "quote_date")


def off_market_trades(
    trades: DataFrame, prices: DataFrame, percent: int = OFF_MARKET_PERCENT
) -> DataFrame:
    """Return buys and sells whose execution price deviates from the market price by more than `percent` percent."""
    exec_price = F.col("execution_price")
    market_price = F.col("market_price")
    return (
        with_market_price(dated_trades(trades), prices)
        .filter(F.abs(exec_price - market_price) * 100 > market_price * percent)
        .select(
            *TRADES.columns,
            "quote_date",
            "market_price",
            safe_divide(exec_price, market_price).alias("price_ratio")
        )
    )


def run_normalize_execution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trades' free-text execution times into timestamps."""
    return normalize_execution_times(*read_tables(spark, data_dir, TRADES))


def run_near_duplicate_trades(
    spark: SparkSession, data_dir: str, gap_seconds: float = RETRY_GAP_SECONDS
) -> DataFrame:
    """Find retried orders whose execution times differ slightly."""
    return near_duplicate_trades(
        *read_tables(spark, data_dir, TRADES), timedelta(seconds=gap_seconds)
    )


def run_off_market_trades(
    spark: SparkSession, data_dir: str, percent: int = OFF_MARKET_PERCENT
) -> DataFrame:
    """Flag trades whose price deviates significantly from the market price as of the trade date."""
    return off_market_trades(*read_tables(spark, data_dir, TRADES, PRICES), percent)
