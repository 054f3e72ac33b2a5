"""CLI commands that operate on a store in place. The store path comes from `store`, falling back to the environment."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from brokerbook.ingest import (
    corrections,
    csv_export,
    deliveries,
    end_to_end,
    migration,
    publishing,
    rates,
)
from brokerbook.ingest.batched import BatchedLoad
from brokerbook.sources.csv_records import read_csv_lines
from brokerbook.sources.database import Database
from brokerbook.sources.location import Location
from brokerbook.sources.parquet_table import ParquetTable
from brokerbook.sources.rate_responses import BASE_CURRENCY, RateScope, read_responses
from brokerbook.sources.store import Store
from brokerbook.streaming.loads import start_feed_load, start_rate_load
from brokerbook.tables import (
    FEED_BY_TABLE,
    FIRST_DAY,
    LAST_DAY,
    MARKET_TABLES,
    PRICES,
    STORED_TABLES,
    Table,
)

log = logging.getLogger(__name__)


def create(spark: SparkSession, store: str | None = None) -> None:
    """Create the five tables if they do not exist."""
    Store.at(spark, store).create(*STORED_TABLES)


def compact(spark: SparkSession, store: str | None = None) -> None:
    """Compact the small files left by repeated loads within each monthly partition."""
    Store.at(spark, store).compact(*STORED_TABLES)


def publish(spark: SparkSession, namespace: str, store: str | None = None) -> None:
    """Refresh both reports and register them and the five tables in the catalog for other tools to query."""
    publishing.publish_store(Store.at(spark, store), namespace)


def load_csv(
    spark: SparkSession, folder: str, store: str | None = None, strict: bool = False
) -> None:
    """Load the CSV files under a folder, quarantining invalid records. With --strict, fail at the first invalid file."""
    export = Location(spark, folder)
    target = Store.at(spark, store)
    if not strict:
        for result in csv_export.load_export(export, target):
            result.report()
    elif error := csv_export.load_export_strictly(
        read_csv_lines(export, MARKET_TABLES), target
    ).error:
        raise error


def load_rates(
    spark: SparkSession,
    responses: str,
    store: str | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    base_currency: str = BASE_CURRENCY,
) -> None:
    """Load exchange rates from a folder of JSON responses, or from a Parquet archive of them."""
    scope = RateScope(first_day, last_day, base_currency)
    rates.load_rates(
        read_responses(Location(spark, responses)), Store.at(spark, store), scope
    ).report()


def set_preferences(
    spark: SparkSession, prefixes: str, store: str | None = None
) -> DataFrame:
    """Replace the table of preferred currencies with a prefixes.csv or a Parquet table."""
    return rates.set_preferences(
        Store.at(spark, store), rates.read_preferences(Location(spark, prefixes))
    )


def load_and_report(
    spark: SparkSession,
    folder: str,
    responses: str,
    prefixes: str,
    report: str,
    store: str | None = None,
) -> DataFrame:
    """Load CSV files, rate responses and preferred currencies, then write the portfolio report."""
    return end_to_end.files_to_report(
        Location(spark, folder),
        read_responses(Location(spark, responses)),
        rates.read_preferences(Location(spark, prefixes)),
        Store.at(spark, store),
        Location(spark, report),
    )


def load_feed(
    spark: SparkSession,
    table: Table,
    feed: str,
    store: str | None = None,
    batches: int = 1,
) -> None:
    """Incrementally load new rows from a Parquet feed, resuming any interrupted run."""
    for result in BatchedLoad(
        Store.at(spark, store), table, _read_feed(spark, feed, table)
    ).finish(batches):
        result.report()


def load_deliveries(
    spark: SparkSession, feeds: str, store: str | None = None
) -> DataFrame:
    """Load daily deliveries that are not yet in the run log from a folder containing the three feeds."""
    return deliveries.load_deliveries(Store.at(spark, store), Store.at(spark, feeds))


def correct_prices(
    spark: SparkSession, feed: str, store: str | None = None
) -> DataFrame:
    """Upsert a price feed into the prices table."""
    merged_df = corrections.upsert_prices(
        Store.at(spark, store), _read_feed(spark, feed, PRICES)
    )
    return merged_df.groupBy("outcome").count()


def replay_quarantine(spark: SparkSession, store: str | None = None) -> DataFrame:
    """Reprocess feed trades that were quarantined for an unknown instrument."""
    return (
        corrections.replay_quarantined_trades(Store.at(spark, store))
        .groupBy("outcome")
        .count()
    )


def import_database(spark: SparkSession, store: str | None = None) -> DataFrame:
    """Seed a store with the five tables from the database configured in the environment, and profile them."""
    target = Store.at(spark, store)
    migration.import_database(Database.from_environment(spark), target)
    return migration.profile_store(target)


def export_database(
    spark: SparkSession, store: str | None = None, unconstrained: bool = False
) -> None:
    """Insert missing rows into the configured database. With --unconstrained, create new tables without constraints."""
    inserted = migration.export_to_database(
        Store.at(spark, store), Database.from_environment(spark), not unconstrained
    )
    log.info("inserted into the database: %s", inserted)


def sql(spark: SparkSession, query: str, store: str | None = None) -> DataFrame:
    """Run a Spark SQL query against the five tables."""
    Store.at(spark, store).create_views(*STORED_TABLES)
    return spark.sql(query)


def watch_feed(
    spark: SparkSession,
    table: Table,
    inbox: str,
    store: str | None = None,
    every: str | None = None,
) -> None:
    """Load new feed files from a folder. With --every "30 seconds", keep streaming at that trigger interval."""
    start_feed_load(
        Location(spark, inbox), Store.at(spark, store), table, every
    ).awaitTermination()


def watch_rates(
    spark: SparkSession, inbox: str, store: str | None = None, every: str | None = None
) -> None:
    """Load new rate response archives from a folder. With --every, keep streaming at that trigger interval."""
    start_rate_load(
        Location(spark, inbox), Store.at(spark, store), every=every
    ).awaitTermination()


COMMANDS = (
    create,
    compact,
    publish,
    load_csv,
    load_rates,
    set_preferences,
    load_and_report,
    load_feed,
    load_deliveries,
    correct_prices,
    replay_quarantine,
    import_database,
    export_database,
    sql,
    watch_feed,
    watch_rates,
)


def _read_feed(spark: SparkSession, path: str, table: Table) -> DataFrame:
    return ParquetTable(Location(spark, path), FEED_BY_TABLE[table].schema).read()
