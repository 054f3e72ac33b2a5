"""Common trade and price transformations shared across reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerbook.functions.dates import compact_date, leading_date, parse_utc_timestamp
from brokerbook.functions.money import AMOUNT, safe_divide
from brokerbook.functions.trades import is_buy_or_sell, signed_size
from brokerbook.operators.joins import join_lookup
from brokerbook.tables import POSITION_KEY


def with_instrument_labels(
    df: DataFrame, instruments: DataFrame, *label_cols: str
) -> DataFrame:
    """Left join the given instrument columns onto `df`; they are null for unknown instruments."""
    return join_lookup(
        df, instruments.select("instrument_id", *label_cols), "instrument_id"
    )


def parse_and_filter(df: DataFrame, col_name: str, parse_expr: Column) -> DataFrame:
    """Add a parsed column and drop the rows where it is null.

    Spark would push a plain filter below the projection and parse every row twice. The explode blocks that pushdown.
    """
    return df.withColumn(col_name, F.explode(F.array(parse_expr))).filter(
        F.isnotnull(col_name)
    )


def dated_trades(trades: DataFrame) -> DataFrame:
    """Return buys and sells whose execution time starts with a valid date, parsed into `trade_date`."""
    return parse_and_filter(
        trades.filter(is_buy_or_sell()),
        "trade_date",
        leading_date(F.col("execution_time")),
    )


def parse_trade_times(trades: DataFrame) -> DataFrame:
    """Return trades of any direction with an execution time in the standard format, parsed into `executed_at`."""
    return parse_and_filter(
        trades, "executed_at", parse_utc_timestamp(F.col("execution_time"))
    ).drop("execution_time")


def balances(trades: DataFrame) -> DataFrame:
    """Return the net `quantity` (bought minus sold) per customer and instrument."""
    return (
        trades.filter(is_buy_or_sell())
        .groupBy(*POSITION_KEY)
        .agg(F.sum(signed_size()).alias("quantity"))
    )


def holdings(trades: DataFrame) -> DataFrame:
    """Return the balances with a positive quantity."""
    return balances(trades).filter(F.col("quantity") > 0)


def get_valid_quotes(prices: DataFrame) -> DataFrame:
    """Return positive prices with a valid date, parsed into `quote_date`."""
    quotes = parse_and_filter(
        prices.filter(F.col("price") > 0), "quote_date", compact_date(F.col("date"))
    )
    return quotes.select("instrument_id", "quote_date", "price")


def compute_daily_returns(prices: DataFrame) -> DataFrame:
    """Return quotes with `price_factor` and `daily_return` relative to the previous quote (null for the first).

    Prices are scaled to integer ticks before dividing. Doubles represent these exactly, so equal price ratios give
    identical returns.
    """
    ticks = (F.col("price") * 10**AMOUNT.scale).cast("bigint")
    previous_ticks = F.lag(ticks).over(
        Window.partitionBy("instrument_id").orderBy("quote_date")
    )
    factors = get_valid_quotes(prices).withColumn(
        "price_factor", safe_divide(ticks, previous_ticks)
    )
    return factors.withColumn("daily_return", F.col("price_factor") - 1)
