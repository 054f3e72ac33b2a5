"""Feed quality checks: constraint violations, duplicate keys, orphan references and trades a load would drop."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.operators.constraints import (
    accepted,
    count_failures,
    find_duplicate_keys,
    validate,
)
from brokerbook.operators.joins import join_lookup, filter_by_keys
from brokerbook.operators.keyed import first_per_key
from brokerbook.sources.store import read_tables
from brokerbook.sources.workspace import materialize
from brokerbook.tables import (
    FEED_BY_TABLE,
    INSTRUMENT_FEED,
    INSTRUMENTS,
    MARKET_TABLES,
    PRICE_FEED,
    TRADE_FEED,
    TRADES,
)


def feed_constraint_report(
    instrument_feed: DataFrame,
    price_feed: DataFrame,
    trade_feed: DataFrame,
    instruments: DataFrame,
) -> DataFrame:
    """Return the violation count and first failing row for each constraint of each feed."""
    reports = (
        count_failures(feed, table, instruments, "row_id").select(
            F.lit(FEED_BY_TABLE[table].name).alias("feed"), "*"
        )
        for table, feed in zip(MARKET_TABLES, (instrument_feed, price_feed, trade_feed))
    )
    return reduce(DataFrame.unionByName, reports)


def find_duplicate_feed_keys(
    instrument_feed: DataFrame, price_feed: DataFrame, trade_feed: DataFrame
) -> DataFrame:
    """Find duplicate keys in each feed. `n_versions` is 1 for exact duplicates and higher for conflicting values."""
    keyed_feeds = (
        instrument_feed.withColumns(
            {"key_id": F.col("instrument_id"), "key_text": F.lit("")}
        ),
        price_feed.withColumns(
            {"key_id": F.col("instrument_id"), "key_text": F.col("date")}
        ),
        trade_feed.withColumns(
            {"key_id": F.col("customer_id"), "key_text": F.col("execution_time")}
        ),
    )
    reports = []
    for table, feed in zip(MARKET_TABLES, keyed_feeds):
        value_cols = [name for name in table.columns if name not in table.key]
        duplicates = find_duplicate_keys(
            feed, ["key_id", "key_text"], value_cols, "row_id"
        )
        reports.append(
            duplicates.select(F.lit(FEED_BY_TABLE[table].name).alias("feed"), "*")
        )
    return reduce(DataFrame.unionByName, reports)


def orphan_instruments(
    instrument_feed: DataFrame,
    price_feed: DataFrame,
    trade_feed: DataFrame,
    instruments: DataFrame,
) -> DataFrame:
    """Find instruments referenced by the trade or price feed but missing from `instruments`.

    `announced_on` is the delivery date of the instrument's first valid row in the instrument feed, or null if none.
    """
    trades = trade_feed.select(
        "instrument_id", "delivered_on", "customer_id", F.lit(True).alias("is_trade")
    )
    prices = price_feed.select(
        "instrument_id", "delivered_on", F.lit(False).alias("is_trade")
    )
    valid_by_instrument = accepted(validate(instrument_feed, INSTRUMENTS)).groupBy(
        "instrument_id"
    )
    references = trades.unionByName(prices, allowMissingColumns=True).filter(
        F.isnotnull("instrument_id")
    )
    return (
        join_lookup(references, instruments, "instrument_id", "left_anti")
        .groupBy("instrument_id")
        .agg(
            F.count_if("is_trade").alias("n_trades"),
            F.count_if(~F.col("is_trade")).alias("n_prices"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.min("delivered_on").alias("first_seen"),
        )
        .join(
            valid_by_instrument.agg(F.min("delivered_on").alias("announced_on")),
            "instrument_id",
            "left",
        )
    )


def lost_trades(
    trade_feed: DataFrame, trades: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Find valid feed rows that deduplication on customer and time would drop although they are not exact duplicates.

    `lost_to` indicates whether the retained row is in the store or earlier in the feed. `kind` distinguishes a trade
    in a different instrument from a likely correction.
    """
    key = list(TRADES.key)
    valid_rows = (
        accepted(validate(trade_feed, TRADES, instruments))
        .dropna(subset=key)
        .select("row_id", *TRADES.columns)
    )
    existing = materialize(filter_by_keys(trades, valid_rows.select(*key)).distinct())
    inserts = first_per_key(valid_rows, key, ["row_id"]).join(
        existing.select(*key).distinct(), key, "left_anti"
    )
    retained_from_feed = inserts.drop("row_id").withColumn("lost_to", F.lit("feed"))
    retained = materialize(
        existing.withColumn("lost_to", F.lit("store")).unionByName(retained_from_feed)
    )
    retained_instruments = retained.select(
        *key, "instrument_id", F.lit("changed_values").alias("kind")
    ).distinct()
    dropped = join_lookup(
        valid_rows.join(retained, TRADES.columns, "left_anti"),
        retained.select(*key, "lost_to").distinct(),
        key,
    )
    kind = F.coalesce("kind", F.lit("other_instrument")).alias("kind")
    return join_lookup(dropped, retained_instruments, [*key, "instrument_id"]).select(
        *valid_rows.columns, "lost_to", kind
    )


def run_feed_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of every constraint in the three feeds."""
    return feed_constraint_report(
        *read_tables(
            spark, data_dir, INSTRUMENT_FEED, PRICE_FEED, TRADE_FEED, INSTRUMENTS
        )
    )


def run_repeated_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each feed."""
    return find_duplicate_feed_keys(
        *read_tables(spark, data_dir, INSTRUMENT_FEED, PRICE_FEED, TRADE_FEED)
    )


def run_orphan_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the unknown instruments referenced by the feeds."""
    return orphan_instruments(
        *read_tables(
            spark, data_dir, INSTRUMENT_FEED, PRICE_FEED, TRADE_FEED, INSTRUMENTS
        )
    )


def run_lost_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct trades and corrections dropped by deduplication on customer and execution time."""
    return lost_trades(*read_tables(spark, data_dir, TRADE_FEED, TRADES, INSTRUMENTS))
