"""Quality checks for stored tables. Parquet enforces no constraints, and constraints miss incorrect prices or rates."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerbook.operators.constraints import count_failures, count_duplicates
from brokerbook.operators.joins import join_lookup
from brokerbook.plans.basics import get_valid_quotes
from brokerbook.sources.rate_responses import flatten_rates
from brokerbook.sources.store import Store, read_tables
from brokerbook.tables import (
    CURRENCIES,
    FX_RESPONSES,
    INSTRUMENTS,
    PRICES,
    STORED_TABLES,
)

SPIKE_FACTOR = 5


def store_constraint_report(store: Store) -> DataFrame:
    """Count the rows violating each declared constraint on the five stored tables, including unique keys."""
    reports = []
    for table in STORED_TABLES:
        df = store.read(table)
        violation_counts = count_failures(df, table, store.read(INSTRUMENTS))
        if table.key:
            violation_counts = violation_counts.unionByName(
                count_duplicates(df, table.key)
            )
        reports.append(
            violation_counts.select(F.lit(table.name).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, reports)


def price_spikes(prices: DataFrame, factor: int = SPIKE_FACTOR) -> DataFrame:
    """Return quotes more than `factor` times higher or lower than both adjacent quotes (likely decimal point errors).

    A persistent level shift, such as a stock split, is not a spike. An instrument's latest quote is compared only
    with the previous one; latest quotes matter most because they are used to value holdings.
    """
    window = Window.partitionBy("instrument_id").orderBy("quote_date")
    neighbours = {
        "previous_price": F.lag("price").over(window),
        "next_price": F.lead("price").over(window),
    }

    def exceeds_factor(higher: Column, lower: Column) -> Column:
        return higher > lower * factor

    is_spike = exceeds_factor(F.col("price"), F.greatest(*neighbours)) | exceeds_factor(
        F.least(*neighbours), F.col("price")
    )
    return (
        get_valid_quotes(prices)
        .withColumns(neighbours)
        .filter(F.isnotnull("previous_price") & is_spike)
    )


def rate_revisions(responses: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return stored rates that differ from at least one response. Loads silently keep the stored rate on conflict."""
    join_keys = list(CURRENCIES.key)
    response_rates = flatten_rates(responses).filter(F.isnotnull("price"))
    stored_rates = currencies.select(*join_keys, F.col("price").alias("stored_price"))
    return (
        join_lookup(response_rates, stored_rates, join_keys, "inner")
        .groupBy(*join_keys, "stored_price")
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if(F.col("price") != F.col("stored_price")).alias("n_differing"),
            F.max("response_id").alias("last_response_id"),
            F.max_by("price", "response_id").alias("last_price"),
        )
        .filter(F.col("n_differing") > 0)
    )


def run_store_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each declared constraint."""
    return store_constraint_report(Store.at(spark, data_dir))


def run_price_spikes(
    spark: SparkSession, data_dir: str, factor: int = SPIKE_FACTOR
) -> DataFrame:
    """Find prices that are outliers relative to both the previous and next quotes."""
    return price_spikes(*read_tables(spark, data_dir, PRICES), factor)


def run_rate_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored exchange rates that differ from an archived response."""
    return rate_revisions(*read_tables(spark, data_dir, FX_RESPONSES, CURRENCIES))
