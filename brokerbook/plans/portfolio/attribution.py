"""Attribution of the change in each account's return between two dates."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.functions.dates import compact_date, leading_date, prefix_at_most
from brokerbook.functions.money import (
    QUANTITY,
    subtract_money,
    zero_if_null,
    sum_where,
    market_value,
)
from brokerbook.functions.trades import cash_paid, signed_size
from brokerbook.operators.joins import join_lookup
from brokerbook.plans.basics import parse_and_filter
from brokerbook.plans.portfolio.report import MID_YEAR
from brokerbook.sources.store import read_tables
from brokerbook.tables import LAST_DAY, POSITION_KEY, PRICES, TRADES


def return_attribution(
    trades: DataFrame, prices: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute each account's return as of `start` and `end`, and decompose the difference into four effects.

    Positions match `portfolio_report_as_of`, but missing prices and the returns of oversold positions are treated as 0.
    For positions included on both dates, `price_effect` is the gain on the starting quantity and `trade_effect` is the
    remainder. `oversold_effect` subtracts the starting return of positions that became oversold, and
    `restored_effect` adds the ending return of positions that are no longer oversold.
    """
    if end < start:
        raise ValueError(f"the end, {end}, is before the start, {start}")
    cutoffs = {"start": start, "end": end}
    past_trades = trades.filter(
        prefix_at_most(F.col("execution_time"), end.isoformat())
    )
    past_prices = prices.filter(
        prefix_at_most(F.col("date"), end.isoformat().replace("-", ""))
    )
    grouped_trades = parse_and_filter(
        past_trades, "day", leading_date(F.col("execution_time"))
    ).groupBy(*POSITION_KEY)
    grouped_prices = parse_and_filter(
        past_prices, "day", compact_date(F.col("date"))
    ).groupBy("instrument_id")

    def is_on_or_before(cutoff_name: str) -> Column:
        return F.col("day") <= cutoffs[cutoff_name]

    totals = grouped_trades.agg(
        *(
            sum_where(is_on_or_before(name), signed_size())
            .cast(QUANTITY)
            .alias(f"{name}_qty")
            for name in cutoffs
        ),
        *(
            sum_where(is_on_or_before(name), cash_paid()).alias(f"{name}_paid")
            for name in cutoffs
        ),
    )
    as_of_prices = grouped_prices.agg(
        *(
            F.max_by("price", F.when(is_on_or_before(name), F.col("day"))).alias(
                f"{name}_price"
            )
            for name in cutoffs
        )
    )

    def compute_value(quantity_at: str, price_at: str) -> Column:
        return zero_if_null(
            market_value(F.col(f"{quantity_at}_qty"), F.col(f"{price_at}_price"))
        )

    position_returns = join_lookup(totals, as_of_prices, "instrument_id").select(
        "customer_id",
        *(
            subtract_money(compute_value(name, name), F.col(f"{name}_paid")).alias(name)
            for name in cutoffs
        ),
        *((F.col(f"{name}_qty") >= 0).alias(f"counts_at_{name}") for name in cutoffs),
        subtract_money(
            compute_value("start", "end"), compute_value("start", "start")
        ).alias("repriced"),
    )
    start_return = F.col("start")
    end_return = F.col("end")
    price_effect = F.col("repriced")
    valid_at_start = F.col("counts_at_start")
    valid_at_end = F.col("counts_at_end")
    return position_returns.groupBy("customer_id").agg(
        sum_where(valid_at_start, start_return).alias("start_return"),
        sum_where(valid_at_end, end_return).alias("end_return"),
        sum_where(valid_at_start & valid_at_end, price_effect).alias("price_effect"),
        sum_where(
            valid_at_start & valid_at_end,
            subtract_money(subtract_money(end_return, start_return), price_effect),
        ).alias("trade_effect"),
        sum_where(valid_at_start & ~valid_at_end, -start_return).alias(
            "oversold_effect"
        ),
        sum_where(~valid_at_start & valid_at_end, end_return).alias("restored_effect"),
        F.count_if(valid_at_start & ~valid_at_end).alias("n_became_oversold"),
    )


def run_return_attribution(
    spark: SparkSession, data_dir: str, start: date = MID_YEAR, end: date = LAST_DAY
) -> DataFrame:
    """Attribute the change in each account's return to price moves, new trades and oversold positions."""
    return return_attribution(*read_tables(spark, data_dir, TRADES, PRICES), start, end)
