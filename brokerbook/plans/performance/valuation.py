"""Daily positions and the market value of the whole book."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerbook.functions.dates import day_number
from brokerbook.functions.money import (
    QUANTITY,
    subtract_money,
    zero_if_null,
    market_value,
)
from brokerbook.functions.trades import signed_size
from brokerbook.operators.series import fill_forward, running_window
from brokerbook.plans.basics import (
    dated_trades,
    get_valid_quotes,
    with_instrument_labels,
)
from brokerbook.sources.store import read_tables
from brokerbook.tables import (
    FIRST_DAY,
    INSTRUMENTS,
    LAST_DAY,
    POSITION_KEY,
    PRICES,
    TRADES,
)


def daily_position_changes(
    trades: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute net `change` per position and `day` number through `last_day`; earlier history rolls into `first_day`."""
    day = F.greatest(day_number(F.col("trade_date")), day_number(first_day))
    return (
        dated_trades(trades)
        .filter(F.col("trade_date") <= last_day)
        .groupBy(*POSITION_KEY, day.alias("day"))
        .agg(F.sum(signed_size()).alias("change"))
    )


def with_running_quantity(changes: DataFrame) -> DataFrame:
    """Add the position's end-of-day `quantity` for each day on which it changed."""
    return changes.withColumn(
        "quantity",
        F.sum("change").over(running_window(POSITION_KEY, "day")).cast(QUANTITY),
    )


def daily_book_value(
    trades: DataFrame,
    prices: DataFrame,
    instruments: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Compute the count and market value of long positions per calendar day and instrument type.

    To avoid exploding positions to one row per day, deltas are aggregated by instrument and then by type, and running
    sums reconstruct the totals. The cost therefore scales with the number of trades and quotes.
    """
    current_qty = F.greatest("quantity", F.lit(0))
    previous_qty = F.greatest(F.col("quantity") - F.col("change"), F.lit(0))
    holding_events = with_running_quantity(
        daily_position_changes(trades, first_day, last_day)
    ).select(
        "instrument_id",
        "day",
        (current_qty - previous_qty).alias("units"),
        ((current_qty > 0).cast("int") - (previous_qty > 0).cast("int")).alias(
            "holdings"
        ),
    )
    price_events = (
        get_valid_quotes(prices)
        .filter(F.col("quote_date") <= last_day)
        .select("instrument_id", day_number(F.col("quote_date")).alias("day"), "price")
    )
    instrument_window = running_window(["instrument_id"], "day")
    instrument_totals = (
        holding_events.unionByName(price_events, allowMissingColumns=True)
        .groupBy("instrument_id", "day")
        .agg(
            F.sum("units").alias("units"),
            F.sum("holdings").alias("holdings"),
            F.max("price").alias("price"),
        )
        .select(
            "instrument_id",
            "day",
            F.sum("units").over(instrument_window).alias("units"),
            zero_if_null(F.sum("holdings").over(instrument_window)).alias("n_holdings"),
            F.last("price", ignorenulls=True).over(instrument_window).alias("price"),
        )
        .withColumn(
            "n_unpriced", F.when(F.isnull("price"), F.col("n_holdings")).otherwise(0)
        )
        .withColumn(
            "book_value", zero_if_null(market_value(F.col("units"), F.col("price")))
        )
    )

    def lag_or_zero(col_name: str) -> Column:
        return zero_if_null(
            F.lag(col_name).over(Window.partitionBy("instrument_id").orderBy("day"))
        )

    instrument_deltas = instrument_totals.select(
        "instrument_id",
        "day",
        (F.col("n_holdings") - lag_or_zero("n_holdings")).alias("n_holdings"),
        (F.col("n_unpriced") - lag_or_zero("n_unpriced")).alias("n_unpriced"),
        subtract_money(F.col("book_value"), lag_or_zero("book_value")).alias(
            "book_value"
        ),
    )
    measures = ("n_holdings", "n_unpriced", "book_value")
    type_totals = (
        with_instrument_labels(instrument_deltas, instruments, "instrument_type")
        .groupBy("instrument_type", "day")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumns(
            {
                name: F.sum(name).over(running_window(["instrument_type"], "day"))
                for name in measures
            }
        )
    )
    daily_totals = fill_forward(
        type_totals,
        ["instrument_type"],
        "day",
        day_number(first_day),
        day_number(last_day),
    )
    return daily_totals.filter(F.col("n_holdings") > 0).select(
        F.date_from_unix_date("day").alias("value_date"),
        "instrument_type",
        "n_holdings",
        "n_unpriced",
        F.when(F.col("n_unpriced") < F.col("n_holdings"), F.col("book_value")).alias(
            "book_value"
        ),
    )


def run_daily_book_value(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Track the market value of all holdings by day and instrument type."""
    return daily_book_value(
        *read_tables(spark, data_dir, TRADES, PRICES, INSTRUMENTS), first_day, last_day
    )
