"""Daily and monthly trading aggregates: the overview, the most traded instruments, and OHLCV bars."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerbook.functions.money import subtract_money, safe_divide, sum_where
from brokerbook.functions.trades import is_buy, is_sell, notional
from brokerbook.operators.keyed import top_n_per_key
from brokerbook.operators.series import running_window
from brokerbook.plans.basics import dated_trades, with_instrument_labels
from brokerbook.sources.store import publish, read_tables
from brokerbook.sources.workspace import materialize
from brokerbook.tables import INSTRUMENTS, TRADES


def daily_trading_overview(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute trade count, active and new customers, turnover and cumulative net inflow per day and instrument type."""
    customer_days = (
        with_instrument_labels(dated_trades(trades), instruments, "instrument_type")
        .groupBy("trade_date", "instrument_type", "customer_id")
        .agg(
            F.count("*").alias("n_trades"),
            sum_where(is_buy(), notional()).alias("bought"),
            sum_where(is_sell(), notional()).alias("sold"),
        )
        # This window is safe from skew: after aggregation, each customer has at most one row per day and type.
        .withColumn(
            "first_date", F.min("trade_date").over(Window.partitionBy("customer_id"))
        )
    )
    daily = customer_days.groupBy("trade_date", "instrument_type").agg(
        F.sum("n_trades").alias("n_trades"),
        F.count("*").alias("n_customers"),
        F.count_if(F.col("trade_date") == F.col("first_date")).alias("n_new_customers"),
        F.sum("bought").alias("bought"),
        F.sum("sold").alias("sold"),
    )
    inflow = F.sum(subtract_money(F.col("bought"), F.col("sold"))).over(
        running_window(["instrument_type"], "trade_date")
    )
    return daily.withColumn("net_inflow_to_date", inflow)


def top_instruments_monthly(
    trades: DataFrame, instruments: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each month's top instruments by turnover, with their rank among all instruments in the previous month.

    To avoid ranking an entire month, an instrument's previous rank is computed by counting the instruments that
    sorted at or above it in that month.
    """
    monthly = materialize(
        dated_trades(trades)
        .groupBy(F.trunc("trade_date", "month").alias("month_start"), "instrument_id")
        .agg(
            F.sum(notional()).alias("turnover"),
            F.count("*").alias("n_trades"),
            F.count_distinct("customer_id").alias("n_customers"),
        )
    )
    top_instruments = top_n_per_key(
        monthly, ["month_start"], [F.desc("turnover"), "instrument_id"], top_n
    )

    lowest_id_tiebreaker = F.bitwise_not("instrument_id")
    previous_month = monthly.select(
        F.add_months("month_start", 1).alias("month_start"),
        "instrument_id",
        F.struct("turnover", lowest_id_tiebreaker).alias("standing"),
    )
    # Safe to broadcast: there are at most `top_n` rows per calendar month.
    previous_sort_keys = F.broadcast(
        previous_month.join(
            top_instruments, ["month_start", "instrument_id"], "left_semi"
        )
    )
    previous_ranks = (
        previous_month.select("month_start", F.col("standing").alias("rival"))
        .join(previous_sort_keys, "month_start")
        .filter(F.col("rival") >= F.col("standing"))
        .groupBy("month_start", "instrument_id")
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    return (
        with_instrument_labels(top_instruments, instruments, "instrument_type")
        .join(previous_ranks, ["month_start", "instrument_id"], "left")
        .select(
            "month_start",
            "place",
            "instrument_id",
            "instrument_type",
            "turnover",
            "n_trades",
            "n_customers",
            "previous_place",
        )
    )


def daily_trade_bars(trades: DataFrame) -> DataFrame:
    """Aggregate each instrument's executions into daily OHLCV bars with the volume-weighted average price (VWAP)."""
    sort_key = F.struct("execution_time", "execution_price")
    return (
        dated_trades(
            trades.filter(
                (F.col("execution_size") > 0) & (F.col("execution_price") > 0)
            )
        )
        .groupBy("instrument_id", "trade_date")
        .agg(
            F.min(sort_key)["execution_price"].alias("open_price"),
            F.max("execution_price").alias("high_price"),
            F.min("execution_price").alias("low_price"),
            F.max(sort_key)["execution_price"].alias("close_price"),
            F.count("*").alias("n_trades"),
            F.sum("execution_size").alias("volume"),
            safe_divide(F.sum(notional()), F.sum("execution_size")).alias("vwap"),
        )
        # Clamp VWAP to [low, high]: floating-point rounding could push it just out of range when all prices are equal.
        .withColumn("vwap", F.least(F.greatest("vwap", "low_price"), "high_price"))
    )


def run_daily_trading_overview(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the daily trading overview, overwriting the previous output."""
    overview = daily_trading_overview(
        *read_tables(spark, data_dir, TRADES, INSTRUMENTS)
    )
    return publish(overview, output, "trading-overview")


def run_top_instruments_monthly(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank each month's most traded instruments."""
    return top_instruments_monthly(
        *read_tables(spark, data_dir, TRADES, INSTRUMENTS), places
    )


def run_daily_trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each instrument's executions into daily OHLCV bars."""
    return daily_trade_bars(*read_tables(spark, data_dir, TRADES))
