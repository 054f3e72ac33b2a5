"""Publish a store's tables and reports to the catalog and compact small files for downstream consumers."""

import hashlib
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brokerbook.functions.money import MONEY
from brokerbook.functions.trades import notional
from brokerbook.ingest.loading import load_feed, validate_feed, create_working_copy
from brokerbook.ingest.rates import load_rates
from brokerbook.operators.constraints import accepted
from brokerbook.operators.joins import broadcast_if_small
from brokerbook.operators.keyed import absent_rows, latest_per_key
from brokerbook.plans.portfolio.currency import with_converted_value
from brokerbook.plans.portfolio.report import portfolio_report, publish_report
from brokerbook.session import run_concurrently
from brokerbook.sources.location import Location
from brokerbook.sources.store import Store
from brokerbook.sources.workspace import materialize, scratch_scope
from brokerbook.tables import (
    CURRENCIES,
    FEED_BY_TABLE,
    FX_RESPONSES,
    INSTRUMENTS,
    MARKET_TABLES,
    PREFIXES,
    PRICES,
    STORED_TABLES,
    TRADES,
    Table,
)

REPORT = "portfolio_report"
REPORT_FX = "portfolio_report_fx"
PUBLISHED_TABLES = (*(table.name for table in STORED_TABLES), REPORT, REPORT_FX)


def publish_store(store: Store, namespace: str) -> None:
    """Register the five stored tables in the session catalog, then overwrite and register both reports.

    These are external tables over the store's directories, so they reflect later loads. Rerun to refresh the reports.
    """
    spark = store.spark
    db_dir = store.root / "catalog"
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :home",
        {"name": namespace, "home": db_dir.url()},
    )

    def register_table(name: str, schema: StructType) -> DataFrame:
        return _register_external_table(
            f"{namespace}.{name}", _table_location(store, name), schema
        )

    def write_report(name: str, report: DataFrame) -> DataFrame:
        return register_table(
            name, publish_report(report, _table_location(store, name).path).schema
        )

    tables = {
        table: register_table(table.name, store.read(table).schema)
        for table in STORED_TABLES
    }
    with scratch_scope():
        # Both lookups are tiny relative to the positions. Broadcasting avoids a shuffle and sort for each join.
        latest_prices = broadcast_if_small(
            materialize(latest_per_key(tables[PRICES], ["instrument_id"], "date"))
        )
        instrument_types = broadcast_if_small(
            tables[INSTRUMENTS].select("instrument_id", "instrument_type")
        )
        report = write_report(
            REPORT, portfolio_report(tables[TRADES], latest_prices, instrument_types)
        )
    write_report(
        REPORT_FX, with_converted_value(report, tables[PREFIXES], tables[CURRENCIES])
    )


def audit_published_tables(store: Store, namespace: str) -> DataFrame:
    """Return each published table's catalog row count, file row count and control total, read from a new session."""
    audit_session = store.spark.newSession()

    def audit_table(name: str) -> DataFrame:
        catalog_df = audit_session.table(f"{namespace}.{name}")
        parquet_df = audit_session.read.schema(catalog_df.schema).parquet(
            _table_location(store, name).path
        )
        return catalog_df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            parquet_df.agg(F.count("*")).scalar().alias("n_file_rows"),
            F.sum(_control_amount(name)).alias("control_total"),
        )

    return store.spark.createDataFrame(
        reduce(DataFrame.union, map(audit_table, PUBLISHED_TABLES)).toArrow()
    )


def summarize_files_by_month(store: Store, table: Table) -> DataFrame:
    """Return a dated table's row count, instrument count, control total, file count and total file size by month."""
    df = store.read(table).select(
        F.trunc(table.day(), "month").alias("month_start"),
        "instrument_id",
        _control_amount(table.name).alias("amount"),
        "_metadata.file_size",
        (F.col("_metadata.row_index") == 0).alias("opens_file"),
    )
    by_month = df.groupBy(F.lit(table.name).alias("table_name"), "month_start")
    return by_month.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("instrument_id").alias("n_instruments"),
        F.sum("amount").alias("control_total"),
        F.count_if("opens_file").alias("n_files"),
        F.sum(F.when(F.col("opens_file"), F.col("file_size"))).alias("n_bytes"),
    )


def _table_location(store: Store, name: str) -> Location:
    return store.root / f"{name}.parquet"


def _register_external_table(
    name: str, location: Location, schema: StructType
) -> DataFrame:
    spark = location.spark
    if not spark.catalog.tableExists(name):
        return spark.catalog.createTable(
            name, location.url(), "parquet", schema, recursiveFileLookup="true"
        )
    details = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name})
    registered_url = details.filter(F.col("col_name") == "Location").first().data_type
    if Location(spark, registered_url).url() != location.url():
        raise ValueError(f"{name} already names {registered_url}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _control_amount(name: str) -> Column:
    amount_cols = {
        PRICES.name: "price",
        CURRENCIES.name: "price",
        REPORT: "return",
        REPORT_FX: "currency_usd_price",
    }
    amounts = {
        TRADES.name: notional(),
        **{table: F.col(column) for table, column in amount_cols.items()},
    }
    return amounts.get(name, F.lit(None)).cast(MONEY)


def _append_daily_batches(store: Store, table: Table, feed: DataFrame) -> None:
    """Append the same rows as a full feed load, split by delivery date to simulate the small files of daily loads."""
    valid_df = accepted(validate_feed(store, table, feed))
    new_df = absent_rows(valid_df, store.read_keys(table, feed), table.key, ["row_id"])
    min_date, max_date = feed.agg(F.min("delivered_on"), F.max("delivered_on")).first()
    if min_date:
        daily_df = new_df.repartitionById(
            (max_date - min_date).days + 1, F.datediff("delivered_on", F.lit(min_date))
        )
        store.table(table).append(daily_df, "deliveries")


def run_publish_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Publish a copy of the store once before loading the feeds and twice after, and return each stage's audit."""
    source, store = create_working_copy(spark, data_dir, output, *STORED_TABLES)
    namespace = (
        namespace
        or f"book_{hashlib.sha256(store.root.url().encode()).hexdigest()[:12]}"
    )

    def publish_and_audit(stage: int) -> DataFrame:
        publish_store(store, namespace)
        return audit_published_tables(store, namespace).select(
            F.lit(stage).alias("stage"), "*"
        )

    def load_table(table: Table) -> None:
        load_feed(store, table, source.read(FEED_BY_TABLE[table]), "feed")

    initial_audit = publish_and_audit(1)
    load_table(INSTRUMENTS)
    load_fx_rates = partial(load_rates, source.read(FX_RESPONSES), store)
    run_concurrently(
        spark, partial(load_table, PRICES), partial(load_table, TRADES), load_fx_rates
    )
    return initial_audit.union(publish_and_audit(2)).union(publish_and_audit(3))


def run_compact_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append daily batches to a copy of prices and trades, compact both, and return monthly file statistics."""
    source, store = create_working_copy(spark, data_dir, output, *MARKET_TABLES)

    def load_and_compact(table: Table) -> DataFrame:
        _append_daily_batches(store, table, source.read(FEED_BY_TABLE[table]))
        store.compact(table)
        return summarize_files_by_month(store, table)

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, partial(load_and_compact, PRICES), partial(load_and_compact, TRADES)
        ),
    )
