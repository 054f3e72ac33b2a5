"""Value at risk (VaR) by historical simulation, applying past daily returns to current holdings."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.functions.dates import day_number
from brokerbook.functions.money import zero_if_null, market_value
from brokerbook.operators.day_blocks import DayBlocks
from brokerbook.operators.joins import join_lookup
from brokerbook.plans.basics import holdings, compute_daily_returns
from brokerbook.sources.store import read_tables
from brokerbook.sources.workspace import materialize
from brokerbook.tables import POSITION_KEY, PRICES, TRADES


def portfolio_value_at_risk(
    trades: DataFrame, prices: DataFrame, confidence: int = 95
) -> DataFrame:
    """Compute each customer's `worst_loss` and `value_at_risk`, the loss not exceeded on `confidence` percent of days.

    Every date on which any instrument has a return is a scenario. Missing returns on those dates are treated as 0.
    """
    if not 0 <= confidence < 100:
        raise ValueError("confidence must be a percentage from 0 to 99")
    day_blocks = DayBlocks.fitting(prices)
    day = day_number(F.col("quote_date"))
    returns = day_blocks.cut(compute_daily_returns(prices), day, day)
    last_price = F.max_by("price", "quote_date").alias("price")
    return_blocks = materialize(
        day_blocks.series(returns, day, F.col("daily_return"), last_price)
    )
    n_scenarios = return_blocks.select("block", F.explode("slots")).distinct().count()
    tail_size = math.ceil(n_scenarios * (100 - confidence) / 100)

    latest_quotes = return_blocks.groupBy("instrument_id").agg(
        F.max_by("price", "block").alias("price"),
        F.collect_list("block").alias("blocks"),
    )
    priced = join_lookup(holdings(trades), latest_quotes, "instrument_id", "inner")
    valued = materialize(
        priced.select(
            *POSITION_KEY,
            market_value(F.col("quantity"), F.col("price")).alias("value"),
            "blocks"
        )
    )

    def compute_pnl(batch: pa.RecordBatch, daily_returns: np.ndarray) -> np.ndarray:
        return batch["value"].to_numpy()[:, None] * daily_returns

    def get_tail_losses(daily_pnl: np.ndarray) -> list:
        """Return the largest losses among days with nonzero P&L, and the number of days with nonzero P&L."""
        losses = -np.sort(np.where(daily_pnl == 0, np.inf, daily_pnl))[:, :tail_size]
        n_days = np.count_nonzero(daily_pnl, axis=1)
        offsets = np.cumulative_sum(
            np.minimum(n_days, tail_size), dtype=np.int32, include_initial=True
        )
        return [pa.ListArray.from_arrays(offsets, losses[np.isfinite(losses)]), n_days]

    exposures = valued.select(
        *POSITION_KEY, F.col("value").cast("double"), F.explode("blocks").alias("block")
    )
    schema = "losses array<double>, days long"
    customer_losses = (
        day_blocks.summarize(
            exposures,
            return_blocks,
            compute_pnl,
            get_tail_losses,
            schema,
            carry_forward=False,
        )
        .groupBy("customer_id")
        .agg(
            F.flatten(F.collect_list("losses")).alias("losses"),
            F.sum("days").cast("int").alias("days"),
        )
    )
    zero_losses = F.array_repeat(
        F.lit(0.0), F.least(n_scenarios - F.col("days"), F.lit(tail_size))
    )
    tail_losses = F.slice(
        F.sort_array(F.concat("losses", zero_losses), asc=False), 1, tail_size
    )
    return (
        valued.groupBy("customer_id")
        .agg(F.sum("value").alias("portfolio_value"))
        .join(customer_losses.withColumn("losses", tail_losses), "customer_id")
        .withColumns(
            {
                "worst_loss": F.get("losses", 0),
                "value_at_risk": F.get("losses", tail_size - 1),
            }
        )
        .drop("losses", "days")
    )


def run_portfolio_value_at_risk(
    spark: SparkSession, data_dir: str, confidence: int = 95
) -> DataFrame:
    """Estimate each customer's one-day value at risk from historical daily returns."""
    return portfolio_value_at_risk(
        *read_tables(spark, data_dir, TRADES, PRICES), confidence
    )
