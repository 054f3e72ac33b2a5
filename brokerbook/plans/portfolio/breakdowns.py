"""Portfolio report metrics at other grains: per account, per segment, book-wide totals, and rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.functions.money import convert_currency, safe_divide, market_value
from brokerbook.operators.joins import join_null_safe, join_lookup
from brokerbook.operators.keyed import top_n_per_key
from brokerbook.plans.basics import holdings, with_instrument_labels
from brokerbook.plans.portfolio.currency import (
    latest_rates,
    with_converted_value,
    with_preferred_currency,
)
from brokerbook.plans.portfolio.positions import TOTALS, latest_prices, valued_positions
from brokerbook.plans.portfolio.report import portfolio_report, summarize, with_return
from brokerbook.sources.store import read_tables
from brokerbook.sources.workspace import materialize
from brokerbook.tables import CURRENCIES, INSTRUMENTS, PREFIXES, PRICES, TRADES

SEGMENT_LABELS = ("sector_name", "country_name", "index_name")
SUBTOTAL_LABELS = ("instrument_type", "sector_name", "country_name")

_MONEY_COLUMNS = ("total_buys", "total_sells", "current_value")


def account_summary(
    trades: DataFrame, prices: DataFrame, prefixes: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Summarise each customer's portfolio: open positions, value, return, ROI and value in their preferred currency."""
    accounts = (
        valued_positions(trades, prices)
        .groupBy("customer_id")
        .agg(
            F.count_if(F.col("current_qty") > 0).alias("n_open"),
            *(F.sum(c).alias(c) for c in _MONEY_COLUMNS)
        )
    )
    return with_converted_value(with_return(accounts), prefixes, currencies).drop(
        "currency_usd_price"
    )


def book_by_currency(
    trades: DataFrame, prices: DataFrame, prefixes: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Return the account count and total value per preferred currency, with the exchange rate used and its date.

    Rows with a null currency or rate cover the accounts whose converted value is null in the report.
    """
    accounts = (
        valued_positions(trades, prices)
        .groupBy("customer_id")
        .agg(F.sum("current_value").alias("value"))
    )
    totals = (
        with_preferred_currency(accounts, prefixes.distinct())
        .groupBy("fav_currency")
        .agg(F.count("*").alias("n_customers"), F.sum("value").alias("current_value"))
    )
    rates = latest_rates(currencies).toDF("fav_currency", "rate_date", "rate")
    converted = convert_currency(F.col("current_value"), F.col("rate"))
    return totals.join(rates, "fav_currency", "left").withColumn(
        "current_value_fav_currency", converted
    )


def portfolio_by_segment(
    trades: DataFrame,
    prices: DataFrame,
    instruments: DataFrame,
    labels: Sequence[str] = SEGMENT_LABELS,
) -> DataFrame:
    """Aggregate the report metrics by customer, `dimension` and `segment`. Each position counts once per dimension."""
    labelled = with_instrument_labels(
        valued_positions(trades, prices), instruments, *labels
    )
    segments = labelled.unpivot(
        ["customer_id", *TOTALS, "current_value"], list(labels), "dimension", "segment"
    )
    return summarize(segments, "customer_id", "dimension", "segment")


def book_subtotals(
    trades: DataFrame, prices: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Aggregate the whole book as a cube over instrument type, sector and country.

    `total_level` is the grouping ID, a bitmask of the rolled-up dimensions (type = 4, sector = 2, country = 1). It
    distinguishes a subtotal's null label from that of an unknown instrument.

    Sums are rolled up from the finest grain. Distinct customer counts are not additive, so each customer's groups are
    collected, exploded and counted. This avoids holding state for every customer-group pair in a task.
    """
    labelled = with_instrument_labels(
        valued_positions(trades, prices), instruments, *SUBTOTAL_LABELS
    )
    sum_aggs = [F.sum(name).alias(name) for name in _MONEY_COLUMNS]
    accounts = materialize(
        labelled.groupBy("customer_id", *SUBTOTAL_LABELS).agg(
            F.count("*").alias("n_positions"), *sum_aggs
        )
    )
    sum_aggs.append(F.sum("n_positions").alias("n_positions"))
    base_totals = accounts.groupBy(*SUBTOTAL_LABELS).agg(*sum_aggs)
    totals = base_totals.cube(*SUBTOTAL_LABELS).agg(
        F.grouping_id().cast("int").alias("total_level"), *sum_aggs
    )

    def collect_groups(level: int) -> Column:
        labels = (
            F.when(F.lit(not level & bit), F.col(c)).alias(c)
            for bit, c in zip((4, 2, 1), SUBTOTAL_LABELS)
        )
        return F.collect_set(F.struct(F.lit(level).alias("total_level"), *labels))

    group_cols = ["total_level", *SUBTOTAL_LABELS]
    customer_counts = (
        accounts.repartition("customer_id")
        .groupBy("customer_id")
        .agg(
            F.concat(*map(collect_groups, range(2 ** len(SUBTOTAL_LABELS)))).alias(
                "groups"
            )
        )
        .select(F.inline("groups"))
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_customers"))
    )
    subtotals = join_null_safe(totals, customer_counts, group_cols)
    return with_return(
        subtotals.select(
            "total_level",
            *SUBTOTAL_LABELS,
            "n_customers",
            "n_positions",
            *_MONEY_COLUMNS
        )
    )


def top_accounts(report: DataFrame, places: int = 10) -> DataFrame:
    """Rank the best and worst customers by return per instrument type, breaking ties by lowest customer ID."""
    candidates = report.filter(F.isnotnull("return")).withColumn(
        "side", F.explode(F.lit(["best", "worst"]))
    )
    order_by = [
        F.when(F.col("side") == "best", F.col("return")).desc(),
        "return",
        "customer_id",
    ]
    ranked = top_n_per_key(candidates, ["instrument_type", "side"], order_by, places)
    return ranked.select(
        "instrument_type",
        "side",
        "place",
        "customer_id",
        "total_buys",
        "current_value",
        "return",
        "roi",
    )


def portfolio_concentration(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each customer's largest holding, its portfolio weight and the Herfindahl index (sum of squared weights)."""
    priced = join_lookup(
        holdings(trades), latest_prices(prices), "instrument_id"
    ).filter(F.col("latest_price") > 0)
    valued = priced.withColumn(
        "value", market_value(F.col("quantity"), F.col("latest_price"))
    )
    lowest_id_tiebreaker = F.bitwise_not("instrument_id")
    customers = valued.groupBy("customer_id").agg(
        F.count("*").alias("n_holdings"),
        F.sum("value").alias("portfolio_value"),
        F.sum(F.pow("value", 2)).alias("squares"),
        F.max(F.struct("value", lowest_id_tiebreaker, "instrument_id")).alias("top"),
    )
    return customers.select(
        "customer_id",
        "n_holdings",
        "portfolio_value",
        F.col("top.instrument_id").alias("top_instrument_id"),
        safe_divide(F.col("top.value"), F.col("portfolio_value")).alias("top_share"),
        (F.col("squares") / F.pow("portfolio_value", 2)).alias("concentration"),
    )


def run_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each account's whole portfolio."""
    return account_summary(
        *read_tables(spark, data_dir, TRADES, PRICES, PREFIXES, CURRENCIES)
    )


def run_book_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate account counts and values by preferred currency."""
    return book_by_currency(
        *read_tables(spark, data_dir, TRADES, PRICES, PREFIXES, CURRENCIES)
    )


def run_portfolio_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break each customer's results down by sector, country and index."""
    return portfolio_by_segment(
        *read_tables(spark, data_dir, TRADES, PRICES, INSTRUMENTS)
    )


def run_book_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute book subtotals for every combination of type, sector and country."""
    return book_subtotals(*read_tables(spark, data_dir, TRADES, PRICES, INSTRUMENTS))


def run_top_accounts(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank the best and worst accounts for each instrument type."""
    return top_accounts(
        portfolio_report(*read_tables(spark, data_dir, TRADES, PRICES, INSTRUMENTS)),
        places,
    )


def run_portfolio_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each portfolio's concentration in individual instruments."""
    return portfolio_concentration(*read_tables(spark, data_dir, TRADES, PRICES))
