"""Time-weighted and money-weighted returns, which account for cash flow timing, unlike simple ROI."""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.functions.dates import day_number
from brokerbook.functions.money import subtract_money, zero_if_null, market_value
from brokerbook.functions.numeric import solve_growth
from brokerbook.functions.trades import cash_paid, signed_size
from brokerbook.operators.day_blocks import DayBlocks
from brokerbook.operators.joins import join_lookup
from brokerbook.operators.series import with_last_step
from brokerbook.plans.basics import dated_trades, get_valid_quotes
from brokerbook.plans.performance.valuation import (
    daily_position_changes,
    with_running_quantity,
)
from brokerbook.plans.portfolio.positions import latest_prices
from brokerbook.sources.store import read_tables
from brokerbook.sources.workspace import materialize
from brokerbook.tables import FIRST_DAY, LAST_DAY, POSITION_KEY, PRICES, TRADES

DAYS_PER_YEAR = 365
# Solver bounds on the annual growth factor for the money-weighted return.
GROWTH_RANGE = (0.01, 100.0)


def time_weighted_return(
    trades: DataFrame, prices: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute each customer's time-weighted `growth` from the close of `first_day` to the close of `last_day`.

    Each daily factor is the value of the priced long positions held overnight at the next close, divided by their
    value at the previous close. Growth is the product of the `n_days` factors, which excludes the effect of cash flows.
    """
    start = day_number(first_day)
    end = day_number(last_day)
    day_blocks = DayBlocks.fitting(prices)
    span_start = F.col("day")
    span_end = F.col("last_step")

    quotes = get_valid_quotes(prices).select(
        "instrument_id", day_number(F.col("quote_date")).alias("day"), "price"
    )
    quote_spans = with_last_step(quotes, ["instrument_id"], "day", end).filter(
        span_start <= span_end
    )
    # Each price block also includes the following day, whose close is needed for the block's last daily factor.
    quotes_by_block = day_blocks.cut(
        quote_spans, F.greatest(span_start - 1, start), span_end
    )
    closes = day_blocks.series(
        quotes_by_block, span_start, F.col("price").cast("double")
    )

    positions = with_running_quantity(
        daily_position_changes(trades, first_day, last_day)
    )
    spans = with_last_step(positions, POSITION_KEY, "day", end - 1).filter(
        F.col("quantity") > 0
    )
    slots = day_blocks.slot(span_start).alias("first"), day_blocks.slot(span_end).alias(
        "last"
    )
    exposures = day_blocks.cut(spans, span_start, span_end).select(
        *POSITION_KEY, "block", F.col("quantity").cast("double"), *slots
    )

    def compute_overnight_values(
        batch: pa.RecordBatch, levels: np.ndarray
    ) -> np.ndarray:
        first, last, quantity = (
            batch[name].to_numpy()[:, None] for name in ("first", "last", "quantity")
        )
        values = np.stack([levels[:, :-1], levels[:, 1:]], axis=1)
        slot = np.arange(levels.shape[1] - 1, dtype=np.int8)
        values *= (quantity * ((first <= slot) & (slot <= last) & (values[:, 0] > 0)))[
            :, None
        ]
        return values

    def compound_returns(values: np.ndarray) -> list:
        start_values = values[:, 0]
        end_values = values[:, 1]
        factors = np.divide(
            end_values,
            start_values,
            out=np.ones_like(start_values),
            where=start_values > 0,
        )
        return [np.count_nonzero(start_values, axis=1), factors.prod(axis=1)]

    schema = "n_days long, growth double"
    return (
        day_blocks.summarize(
            exposures,
            closes,
            compute_overnight_values,
            compound_returns,
            schema,
            carry_forward=True,
        )
        .groupBy("customer_id")
        .agg(F.sum("n_days").alias("n_days"), F.product("growth").alias("growth"))
        .filter(F.col("n_days") > 0)
    )


def money_weighted_return(
    trades: DataFrame, prices: DataFrame, last_day: date
) -> DataFrame:
    """Compute the `yearly_growth` (1 + IRR) at which each customer's cash flows compound to their `final_value`.

    Oversold and unpriced positions are excluded. Cash flows are netted per customer and day first, so the solver
    receives at most one amount per calendar day, regardless of the number of trades.
    """
    past_trades = dated_trades(trades).filter(F.col("trade_date") <= last_day)
    totals = past_trades.groupBy(*POSITION_KEY).agg(
        F.count("*").alias("n_trades"), F.sum(signed_size()).alias("quantity")
    )
    value = F.when(
        F.col("quantity") >= 0, market_value(F.col("quantity"), F.col("latest_price"))
    )
    positions = materialize(
        join_lookup(totals, latest_prices(prices), "instrument_id").select(
            *POSITION_KEY, "n_trades", value.alias("value")
        )
    )

    payments = past_trades.join(
        positions.filter(F.isnull("value")), list(POSITION_KEY), "left_anti"
    ).select(
        "customer_id",
        F.datediff(F.lit(last_day), "trade_date").alias("days"),
        cash_paid().alias("paid"),
    )
    final_values = positions.filter(F.isnotnull("value")).withColumn("days", F.lit(0))
    net_flow = subtract_money(
        zero_if_null(F.sum("value")), zero_if_null(F.sum("paid"))
    ).cast("double")
    customer_flows = (
        payments.unionByName(final_values, allowMissingColumns=True)
        .groupBy("customer_id", (F.col("days") / DAYS_PER_YEAR).alias("years"))
        .agg(
            net_flow.alias("amount"),
            F.sum("n_trades").alias("n_trades"),
            F.sum("value").alias("value"),
        )
        .groupBy("customer_id")
        .agg(
            F.sum("n_trades").alias("n_trades"),
            F.sum("value").alias("final_value"),
            F.sort_array(F.collect_list(F.struct("years", "amount"))).alias("flows"),
        )
    )

    @F.arrow_udf("double")
    def solve_yearly_growth(years: pa.Array, amounts: pa.Array) -> pa.Array:
        return solve_growth(years, amounts, *GROWTH_RANGE)

    return customer_flows.withColumn(
        "yearly_growth", solve_yearly_growth("flows.years", "flows.amount")
    ).drop("flows")


def run_time_weighted_return(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Compute each customer's time-weighted return, which is independent of cash flow size and timing."""
    return time_weighted_return(
        *read_tables(spark, data_dir, TRADES, PRICES), first_day, last_day
    )


def run_money_weighted_return(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Solve for the annual growth factor implied by each customer's cash flows and final value."""
    return money_weighted_return(
        *read_tables(spark, data_dir, TRADES, PRICES), last_day
    )
