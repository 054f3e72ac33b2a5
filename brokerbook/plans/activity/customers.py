"""Customer trading behaviour: RFM segmentation, cohort retention, sessionization and account-level sampling."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerbook.functions.dates import day_number, month_number, month_start
from brokerbook.functions.money import MONEY, zero_if_null
from brokerbook.functions.trades import is_buy_or_sell, notional
from brokerbook.operators.bursts import with_session_start
from brokerbook.operators.ordered import OrderedGroups, preceding_agg, group_agg
from brokerbook.plans.basics import dated_trades, parse_trade_times
from brokerbook.sources.store import publish, read_tables
from brokerbook.sources.workspace import materialize
from brokerbook.tables import TRADES

TOP_SCORE = 5
SESSION_GAP_MINUTES = 30
SAMPLE_SHARE = 0.1
SAMPLE_SEED = 2020


def customer_segments(trades: DataFrame) -> DataFrame:
    """Score customers from 1 to 5 for recency, frequency and value, by the fraction ranking strictly below them.

    The exact lower bound of each score comes from a running count over the distinct values. These few thresholds are
    then used to score every customer without a join or a global sort.
    """
    customers = materialize(
        dated_trades(trades)
        .groupBy("customer_id")
        .agg(
            day_number(F.max("trade_date")).alias("last_day"),
            F.count_distinct("trade_date").alias("active_days"),
            F.sum(notional()).alias("turnover"),
        )
    )
    measures = {
        "recency_score": "last_day",
        "frequency_score": "active_days",
        "value_score": "turnover",
    }
    value_counts = (
        customers.select(*(F.col(measure).cast(MONEY) for measure in measures.values()))
        .unpivot([], list(measures.values()), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked = OrderedGroups(value_counts, ["measure"], ["value"]).scan(
        worse=preceding_agg(F.sum, F.col("count")),
        everyone=group_agg(F.sum, F.col("count")),
    )
    score = 1 + F.floor(TOP_SCORE * zero_if_null(F.col("worse")) / F.col("everyone"))
    thresholds = (
        ranked.rows()
        .groupBy("measure", score.alias("score"))
        .agg(F.min("value").alias("value"))
        .collect()
    )

    def compute_score(measure: str) -> Column:
        eligible_scores = [
            F.when(F.col(measure) >= row.value, row.score)
            for row in thresholds
            if row.measure == measure
        ]
        return F.array_max(F.array(F.lit(1), *eligible_scores))

    recency = customers.agg(F.max("last_day")).scalar() - F.col("last_day")
    return customers.select(
        "customer_id",
        recency.alias("recency_days"),
        "active_days",
        "turnover",
        *(compute_score(measure).alias(name) for name, measure in measures.items()),
    )


def cohort_retention(trades: DataFrame) -> DataFrame:
    """Compute monthly retention and turnover per cohort, defined by the month of a customer's first trade."""
    customer_months = (
        dated_trades(trades)
        .groupBy("customer_id", month_number(F.col("trade_date")).alias("month"))
        .agg(F.sum(notional()).alias("turnover"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    cohorts = (
        customer_months.groupBy("cohort", "month").agg(
            F.count("*").alias("n_active"), F.sum("turnover").alias("turnover")
        )
        # Every member is active in the cohort's first month, so the maximum is the cohort size.
        .withColumn("cohort_size", F.max("n_active").over(Window.partitionBy("cohort")))
    )
    return cohorts.select(
        month_start(F.col("cohort")).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "cohort_size",
        "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"),
        "turnover",
    )


def trading_sessions(
    trades: DataFrame, gap: timedelta = timedelta(minutes=SESSION_GAP_MINUTES)
) -> DataFrame:
    """Aggregate each customer's buys and sells into sessions. Inactivity longer than `gap` ends a session."""
    events = parse_trade_times(trades.filter(is_buy_or_sell()))
    return (
        with_session_start(events, ["customer_id"], "executed_at", gap, "session_start")
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("executed_at").alias("session_end"),
            F.count("*").alias("n_trades"),
            F.count_distinct("instrument_id").alias("n_instruments"),
            F.sum(notional()).alias("turnover"),
        )
    )


def sample_accounts(
    trades: DataFrame, share: float = SAMPLE_SHARE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return all trades for about `share` of the customers, sampled deterministically by hashing the id and seed."""
    normalized_hash = F.xxhash64(F.lit(seed), "customer_id") / float(2**64) + 0.5
    return trades.filter(normalized_hash < share)


def run_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by the recency, frequency and value of their trades."""
    return customer_segments(*read_tables(spark, data_dir, TRADES))


def run_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by monthly cohort."""
    return cohort_retention(*read_tables(spark, data_dir, TRADES))


def run_trading_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Group each customer's trades into sessions."""
    return trading_sessions(
        *read_tables(spark, data_dir, TRADES), timedelta(minutes=gap_minutes)
    )


def run_sample_accounts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    share: float = SAMPLE_SHARE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Write the complete trade history of a deterministic sample of customers."""
    return publish(
        sample_accounts(*read_tables(spark, data_dir, TRADES), share, seed),
        output,
        "sampled-trades",
    )
