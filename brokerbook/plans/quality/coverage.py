"""Coverage checks for data that the portfolio report excludes or values unreliably."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.functions.dates import compact_date
from brokerbook.functions.money import QUANTITY
from brokerbook.functions.trades import is_buy_or_sell, notional, signed_size
from brokerbook.operators.joins import join_lookup
from brokerbook.plans.basics import holdings, with_instrument_labels
from brokerbook.plans.portfolio.positions import latest_prices
from brokerbook.sources.store import read_tables
from brokerbook.tables import INSTRUMENTS, POSITION_KEY, PRICES, TRADES

STALE_AFTER_DAYS = 7


def valuation_gaps(
    trades: DataFrame, prices: DataFrame, stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """Find held instruments whose latest price is missing, has an invalid date, is not positive or is stale.

    Staleness is measured against the latest price date across all instruments.
    """
    holdings_by_instrument = holdings(trades).groupBy("instrument_id")
    max_price_date = (
        prices.select("date")
        .distinct()
        .agg(F.max(compact_date(F.col("date"))))
        .scalar()
    )
    price_date = compact_date(F.col("price_date"))
    problem = (
        F.when(F.isnull("price_date"), "no_price")
        .when(price_date.isNull(), "bad_date")
        .when(F.col("latest_price") <= 0, "bad_price")
        .when(F.datediff(max_price_date, price_date) > stale_after_days, "stale")
    )
    return (
        holdings_by_instrument.agg(
            F.count("*").alias("n_holders"),
            F.sum("quantity").cast(QUANTITY).alias("held_qty"),
        )
        .join(
            latest_prices(prices).withColumnRenamed("date", "price_date"),
            "instrument_id",
            "left",
        )
        .select(
            "instrument_id",
            problem.alias("problem"),
            "price_date",
            "latest_price",
            "n_holders",
            "held_qty",
        )
        .filter(F.isnotnull("problem"))
    )


def reconcile_report(
    trades: DataFrame, prices: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Aggregate trades by instrument type and reconciliation bucket.

    Each trade falls into exactly one bucket: `other_direction`, `oversold`, `unpriced` or `valued`.
    """
    positions = trades.groupBy(*POSITION_KEY, is_buy_or_sell().alias("counted")).agg(
        F.count("*").alias("n_trades"),
        F.sum(signed_size()).alias("quantity"),
        F.sum(notional()).alias("traded_value"),
    )
    priced_ids = prices.select("instrument_id", F.lit(True).alias("priced")).distinct()
    bucket = (
        F.when(~F.col("counted"), "other_direction")
        .when(F.col("quantity") < 0, "oversold")
        .when(F.col("priced"), "valued")
        .otherwise("unpriced")
    )
    return (
        with_instrument_labels(
            join_lookup(positions, priced_ids, "instrument_id"),
            instruments,
            "instrument_type",
        )
        .groupBy("instrument_type", bucket.alias("bucket"))
        .agg(
            F.sum("n_trades").alias("n_trades"),
            F.count("*").alias("n_positions"),
            F.sum("traded_value").alias("traded_value"),
        )
    )


def run_valuation_gaps(
    spark: SparkSession, data_dir: str, stale_after_days: int = STALE_AFTER_DAYS
) -> DataFrame:
    """List the held instruments whose latest price is missing, invalid or stale."""
    return valuation_gaps(
        *read_tables(spark, data_dir, TRADES, PRICES), stale_after_days
    )


def run_reconcile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all trades against the portfolio report, including those it excludes."""
    return reconcile_report(*read_tables(spark, data_dir, TRADES, PRICES, INSTRUMENTS))
