"""Daily price series and statistics. Each instrument has one price per day, so window partitions stay small."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerbook.functions.dates import day_number
from brokerbook.functions.money import safe_divide
from brokerbook.operators.series import fill_forward, running_window
from brokerbook.plans.basics import compute_daily_returns, get_valid_quotes
from brokerbook.sources.store import read_tables
from brokerbook.tables import FIRST_DAY, INSTRUMENTS, LAST_DAY, PRICES

INDEX_START = 100

_FRIDAY = 4


def filled_daily_prices(
    prices: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Forward-fill prices for every weekday between an instrument's first and last quote, adding the quote's age."""
    quotes = get_valid_quotes(prices).withColumn("day", day_number(F.col("quote_date")))
    with_final_day = quotes.withColumn(
        "final_day", F.max("day").over(Window.partitionBy("instrument_id"))
    )
    fill_end = F.least("final_day", day_number(last_day))
    return (
        fill_forward(
            with_final_day, ["instrument_id"], "day", day_number(first_day), fill_end
        )
        .select(
            "instrument_id",
            F.date_from_unix_date("day").alias("price_date"),
            "price",
            "quote_date",
        )
        .filter(F.weekday("price_date") <= _FRIDAY)
        .withColumn("age_days", F.datediff("price_date", "quote_date"))
    )


def instrument_risk(prices: DataFrame) -> DataFrame:
    """Compute each instrument's price growth, volatility (standard deviation of returns) and maximum drawdown."""
    peak = F.max("price").over(running_window(["instrument_id"], "quote_date"))
    return (
        compute_daily_returns(prices)
        .withColumn("drawdown", 1 - safe_divide(F.col("price"), peak))
        .groupBy("instrument_id")
        .agg(
            F.count("*").alias("n_quotes"),
            F.min("quote_date").alias("first_date"),
            F.max("quote_date").alias("last_date"),
            safe_divide(
                F.max_by("price", "quote_date"), F.min_by("price", "quote_date")
            ).alias("growth"),
            F.stddev_samp("daily_return").alias("volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def member_returns(prices: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute the daily returns of index members, with their `index_name`. An empty name means no index."""
    members = instruments.filter(F.col("index_name") != "").select(
        "instrument_id", "index_name"
    )
    return (
        compute_daily_returns(prices)
        .filter(F.isnotnull("daily_return"))
        .join(members, "instrument_id")
    )


def index_performance(prices: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute each index's daily level by compounding its members' equal-weighted mean return from a base of 100."""
    return (
        member_returns(prices, instruments)
        .groupBy("index_name", F.col("quote_date").alias("price_date"))
        .agg(F.count("*").alias("n_members"), F.avg("price_factor").alias("day_factor"))
        .withColumn(
            "index_level",
            INDEX_START
            * F.product("day_factor").over(
                running_window(["index_name"], "price_date")
            ),
        )
    )


def run_filled_daily_prices(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Build a forward-filled weekday price series for each instrument."""
    return filled_daily_prices(
        *read_tables(spark, data_dir, PRICES), first_day, last_day
    )


def run_instrument_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each instrument's growth, volatility and maximum drawdown."""
    return instrument_risk(*read_tables(spark, data_dir, PRICES))


def run_index_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-weighted daily level for each index."""
    return index_performance(*read_tables(spark, data_dir, PRICES, INSTRUMENTS))
