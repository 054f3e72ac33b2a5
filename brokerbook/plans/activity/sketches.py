"""Approximate aggregates from fixed-size, mergeable sketches. Only sketches are shuffled, so skew does not matter."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.functions.money import MONEY
from brokerbook.functions.trades import is_buy_or_sell, notional
from brokerbook.operators.joins import join_null_safe
from brokerbook.plans.basics import dated_trades, with_instrument_labels
from brokerbook.sources.store import publish, read_tables
from brokerbook.sources.workspace import materialize
from brokerbook.tables import INSTRUMENTS, TRADES

PERCENTILES = (25, 50, 75, 95, 99)
HEAVY_SHARE = 0.01
TRAILING_DAYS = 30

# A sketch is exact up to 2 ** 14 customers, and has a standard error of 0.8% above that.
_SKETCH_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
_RANK_ACCURACY = 4000


def customer_sketch() -> Column:
    """Aggregate trades into a sketch of their distinct customers.

    Uses a theta sketch because its estimates, unlike HyperLogLog's, do not depend on row order.
    """
    return F.theta_sketch_agg("customer_id", _SKETCH_BITS)


def estimate_distinct_customers(sketch: Column) -> Column:
    """Merge a group's sketches and estimate the number of distinct customers in their union."""
    return F.theta_sketch_estimate(F.theta_union_agg(sketch, _SKETCH_BITS))


def daily_customer_sketches(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the trade count and a `customers` sketch per day and instrument type."""
    return (
        with_instrument_labels(dated_trades(trades), instruments, "instrument_type")
        .groupBy("trade_date", "instrument_type")
        .agg(F.count("*").alias("n_trades"), customer_sketch().alias("customers"))
    )


def active_customers(
    sketches: DataFrame, trailing_days: int = TRAILING_DAYS
) -> DataFrame:
    """Estimate active customers per day and over a trailing window, using only the daily sketches."""
    is_same_day = F.col("days_ago") == 0
    return (
        sketches.withColumn(
            "days_ago", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy(
            F.date_add("trade_date", "days_ago").alias("trade_date"), "instrument_type"
        )
        .agg(
            F.sum(F.when(is_same_day, F.col("n_trades"))).alias("n_trades"),
            estimate_distinct_customers(F.when(is_same_day, F.col("customers"))).alias(
                "active_1d"
            ),
            estimate_distinct_customers(F.col("customers")).alias(
                f"active_{trailing_days}d"
            ),
        )
        .filter(F.isnotnull("n_trades"))
    )


def trade_value_quantiles(
    trades: DataFrame, instruments: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of trade value per instrument type and direction.

    The sketch operates on doubles, so a second pass looks up the exact decimal value of each selected trade.
    """
    group_cols = ["instrument_type", "direction"]
    trade_values = with_instrument_labels(
        trades.filter(is_buy_or_sell()), instruments, "instrument_type"
    ).withColumn(
        "rough_value",
        F.col("execution_size").cast("double")
        * F.col("execution_price").cast("double"),
    )
    quantile_agg = F.percentile_approx(
        "rough_value", [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    quantiles = materialize(
        trade_values.groupBy(*group_cols)
        .agg(
            F.count("*").alias("n_trades"),
            F.map_from_arrays(F.lit(list(percentiles)), quantile_agg).alias("picks"),
        )
        .select(
            *group_cols,
            "n_trades",
            F.explode("picks").alias("percentile", "rough_value"),
        )
    )
    return (
        join_null_safe(trade_values, quantiles, [*group_cols, "rough_value"])
        .groupBy(*group_cols, "percentile", "n_trades")
        .agg(F.min(notional()).cast(MONEY).alias("trade_value"))
    )


def heavy_hitters(trades: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Find, in one pass, every customer and instrument with at least `share` of all trades, and none below half that.

    The sketch tracks enough ids to keep the count error well below a quarter of `share`, so a cutoff at three
    quarters of `share` satisfies both guarantees.
    """
    top_k = round(2 / share)
    max_items_tracked = round(100 / share)

    def estimate_top_ids(entity: str) -> Column:
        ids = F.call_function(
            "approx_top_k",
            F.col(f"{entity}_id"),
            F.lit(top_k),
            F.lit(max_items_tracked),
        )
        return F.struct(F.lit(entity).alias("kind"), ids.alias("ids"))

    return (
        trades.agg(
            F.count("*").alias("total"),
            F.array(*map(estimate_top_ids, ("customer", "instrument"))).alias("kinds"),
        )
        .select("total", F.inline("kinds"))
        .select("total", "kind", F.inline("ids"))
        .filter(F.col("count") >= 0.75 * share * F.col("total"))
        .select("kind", F.col("item").alias("key_id"), F.col("count").alias("n_trades"))
    )


def run_approx_active_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily customer sketches, and estimate daily and 30-day active customers from them."""
    sketches = daily_customer_sketches(
        *read_tables(spark, data_dir, TRADES, INSTRUMENTS)
    )
    return active_customers(publish(sketches, output, "customer-sketches"))


def run_approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trade value percentiles per instrument type and direction."""
    return trade_value_quantiles(*read_tables(spark, data_dir, TRADES, INSTRUMENTS))


def run_approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE
) -> DataFrame:
    """Find the customers and instruments that account for a large share of all trades."""
    return heavy_hitters(*read_tables(spark, data_dir, TRADES), share)
