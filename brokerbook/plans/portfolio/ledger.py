"""Calculations that depend on trade order within a position: the ledger, opening holdings, FIFO lots and average cost.

These are usually implemented as loops over a position's trades. Here they are expressed as running sums and minima, so
`OrderedGroups` can distribute a heavily skewed position across many tasks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.functions.money import (
    AMOUNT,
    QUANTITY,
    subtract_money,
    sum_where,
    market_value,
)
from brokerbook.functions.trades import (
    cash_paid,
    is_buy,
    is_buy_or_sell,
    is_sell,
    signed_size,
)
from brokerbook.operators.joins import join_lookup
from brokerbook.operators.ordered import (
    WindowAggregate,
    OrderedGroups,
    group_agg,
    running_agg,
)
from brokerbook.plans.portfolio.positions import latest_prices
from brokerbook.sources.store import read_tables
from brokerbook.tables import POSITION_KEY, PRICES, TRADES


def running_positions(trades: DataFrame) -> DataFrame:
    """Return each buy and sell with its sequence number, running quantity and running net cash paid per position."""
    ledger = _build_ledger(
        trades,
        trade_no=running_agg(F.sum, F.lit(1)),
        net_paid_after=running_agg(F.sum, cash_paid()),
    )
    trade_cols = ["execution_time", "direction", "execution_size", "execution_price"]
    return ledger.rows().select(
        *POSITION_KEY,
        "trade_no",
        *trade_cols,
        F.col("balance").alias("qty_after"),
        "net_paid_after",
    )


def implied_opening_holdings(trades: DataFrame) -> DataFrame:
    """Infer the minimum quantity held before the recorded history for each position whose balance ever goes negative."""
    short_rows = (
        _build_ledger(trades, final_balance=group_agg(F.sum, signed_size()))
        .rows()
        .filter(F.col("balance") < 0)
    )
    positions = short_rows.groupBy(*POSITION_KEY).agg(
        (-F.min("balance")).alias("opening_qty"),
        # Wrap the time in a struct so that min sorts nulls first, matching ledger order, instead of skipping them.
        F.min(F.struct("execution_time"))["execution_time"].alias("first_short_time"),
        F.min("final_balance").alias("final_balance"),
    )
    return positions.select(
        *POSITION_KEY,
        "opening_qty",
        "first_short_time",
        (F.col("opening_qty") + F.col("final_balance"))
        .cast(QUANTITY)
        .alias("closing_qty"),
        (F.col("final_balance") < 0).alias("dropped_by_report"),
    )


def fifo_gains(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each position's realised and unrealised gain on a first-in, first-out (FIFO) basis.

    Sells are not joined to individual lots. Each sell is matched up to the quantity held before it, and the excess
    stays permanently uncovered. The total uncovered quantity equals the running balance's largest shortfall below 0.
    The matched units are the earliest ones bought.
    """
    size = F.col("execution_size")
    price = F.col("execution_price")
    ledger = _build_ledger_with_min_balances(
        trades,
        bought_so_far=running_agg(F.sum, F.when(is_buy(), size)),
        sold_in_all=group_agg(F.sum, F.when(is_sell(), size).otherwise(0)),
    )
    cumulative_unsold_qty = F.col("bought_so_far") - (
        F.col("sold_in_all") + F.col("lowest")
    )
    lots = ledger.rows().withColumns(
        {
            "matched": F.when(is_sell(), F.least(size, _clamped_balance_before())).cast(
                AMOUNT
            ),
            "unsold": F.when(
                is_buy(), F.least(size, F.greatest(cumulative_unsold_qty, F.lit(0)))
            ).cast(AMOUNT),
        }
    )
    matched = F.col("matched")
    unsold = F.col("unsold")
    positions = lots.groupBy(*POSITION_KEY).agg(
        sum_where(is_sell(), matched).alias("matched_qty"),
        sum_where(is_sell(), size - matched).cast(QUANTITY).alias("uncovered_qty"),
        F.sum(F.when(is_sell(), matched).otherwise(unsold - size) * price).alias(
            "realized_gain"
        ),
        sum_where(is_buy(), unsold).alias("open_qty"),
        sum_where(is_buy(), unsold * price).alias("open_cost"),
    )
    unrealized = subtract_money(
        market_value(F.col("open_qty"), F.col("latest_price")), F.col("open_cost")
    )
    priced = join_lookup(positions, latest_prices(prices), "instrument_id")
    return priced.select(*positions.columns, unrealized.alias("unrealized_gain"))


def average_cost_basis(trades: DataFrame) -> DataFrame:
    """Compute each open position's moving average cost, which resets whenever the holding reaches 0.

    The average is a weighted mean of the buy prices since the last reset. A buy's initial weight is its share of the
    holding, and each later buy divides that weight by the holding's growth factor. The factors are accumulated in log
    space to avoid overflow on long histories.
    """
    size = F.col("execution_size").cast("double")
    price = F.col("execution_price").cast("double")
    qty_before = _clamped_balance_before().cast("double")
    reset_flag = (is_buy() & (qty_before == 0)).cast("int")
    log_growth = F.when(
        is_buy() & (qty_before > 0), F.log1p(size / qty_before)
    ).otherwise(0.0)
    ledger = _build_ledger_with_min_balances(
        trades, final_balance=group_agg(F.sum, signed_size())
    ).scan(
        start_no=running_agg(F.sum, reset_flag),
        last_start_no=group_agg(F.sum, reset_flag),
        diluted_so_far=running_agg(F.sum, log_growth),
        diluted_in_all=group_agg(F.sum, log_growth),
    )
    buys_since_reset = ledger.rows().filter(
        is_buy() & (F.col("start_no") == F.col("last_start_no"))
    )
    weighted_buys = buys_since_reset.withColumns(
        {
            "open_qty": (F.col("final_balance") - F.col("lowest")).cast(QUANTITY),
            "weight": size
            / (qty_before + size)
            * F.exp(F.col("diluted_so_far") - F.col("diluted_in_all")),
        }
    )
    weighted_mean = F.sum(F.col("weight") * price) / F.sum("weight")
    clamped_mean = F.least(F.greatest(weighted_mean, F.min(price)), F.max(price))
    return (
        weighted_buys.filter(F.col("open_qty") > 0)
        .groupBy(*POSITION_KEY)
        .agg(F.min("open_qty").alias("open_qty"), clamped_mean.alias("average_cost"))
    )


def _build_ledger(trades: DataFrame, **aggs: WindowAggregate) -> OrderedGroups:
    """Order each position's buys and sells, adding the running `balance` and any extra window aggregates.

    Trades are sorted by execution time as a string with nulls first, then BUY before SELL, then price and size.
    """
    order_by = ["execution_time", "direction", "execution_price", "execution_size"]
    positions = OrderedGroups(trades.filter(is_buy_or_sell()), POSITION_KEY, order_by)
    return positions.scan(balance=running_agg(F.sum, signed_size()), **aggs)


def _build_ledger_with_min_balances(
    trades: DataFrame, **aggs: WindowAggregate
) -> OrderedGroups:
    """Build the ledger from trades with a positive size and add minimum balances.

    `low_before` is the running minimum before each trade and `lowest` is the overall minimum. Both are at most 0.
    """
    ledger = _build_ledger(trades.filter(F.col("execution_size") > 0), **aggs)
    return ledger.scan(
        low_before=running_agg(F.min, _balance_before()),
        lowest=group_agg(F.min, F.least("balance", F.lit(0))),
    )


def _balance_before() -> Column:
    return F.col("balance") - signed_size()


def _clamped_balance_before() -> Column:
    """Return the quantity held before a trade with holdings floored at 0: the balance minus its running minimum."""
    return _balance_before() - F.col("low_before")


def run_running_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trade-level account ledger."""
    return running_positions(*read_tables(spark, data_dir, TRADES))


def run_implied_opening_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer customers' minimum holdings before the recorded history."""
    return implied_opening_holdings(*read_tables(spark, data_dir, TRADES))


def run_fifo_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each position's realised and unrealised gain using FIFO."""
    return fifo_gains(*read_tables(spark, data_dir, TRADES, PRICES))


def run_average_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each open position's moving average cost."""
    return average_cost_basis(*read_tables(spark, data_dir, TRADES))
