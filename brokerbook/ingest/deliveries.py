"""Incremental loading of daily deliveries from the three feeds, tracked in a run log.

The result matches loading one day at a time, instruments first, but a backlog of any size takes one pass per table:
each row is validated against its instrument's arrival date, and deduplication keeps the earliest delivery per key.
"""

import json
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from brokerbook.ingest.loading import (
    LoadResult,
    load_validated_feed,
    create_working_copy,
)
from brokerbook.operators.constraints import (
    UNKNOWN_INSTRUMENT,
    add_failure_reason,
    validate,
)
from brokerbook.operators.joins import join_lookup
from brokerbook.operators.series import running_window
from brokerbook.session import run_concurrently
from brokerbook.sources.parquet_table import ParquetTable
from brokerbook.sources.store import Store
from brokerbook.tables import (
    FEED_BY_TABLE,
    INSTRUMENTS,
    MARKET_TABLES,
    PRICES,
    TEXT,
    TRADES,
    Table,
)

_ARRIVAL_ORDER = ("delivered_on", "row_id")
_COUNT_COLUMNS = ("n_read", "n_rejected", "n_skipped", "n_inserted", "n_stored")
_LOG_TABLE = Table(
    "delivery_log",
    {
        "delivered_on": DateType(),
        "table_name": TEXT,
        **dict.fromkeys(_COUNT_COLUMNS, LongType()),
    },
)


def delivery_log(store: Store) -> ParquetTable:
    """Return the run log: one row per loaded delivery date and table, with load counts and the resulting row count."""
    return store.table(_LOG_TABLE)


def load_deliveries(store: Store, feed_store: Store) -> DataFrame:
    """Load every delivery in `feed_store` that is not yet in the run log, and return the full log.

    Each run saves a manifest of its deliveries before writing data and updates the log last. An interrupted run is
    resumed first, using exactly the deliveries in its manifest, even if more have arrived since.
    """
    log_table = delivery_log(store).create()
    manifest_dir = store.root / "progress" / "deliveries"
    run_ids = manifest_dir.names("run-*")
    if run_ids and not log_table.has_batch(run_ids[-1]):
        _load_run(
            store,
            feed_store,
            run_ids[-1],
            json.loads(manifest_dir.read_note(run_ids[-1])),
        )
    if pending_days := _get_pending_days(feed_store, log_table.read()):
        run_id = f"run-{len(run_ids) + 1:06d}"
        manifest_dir.write_note(run_id, json.dumps(pending_days))
        _load_run(store, feed_store, run_id, pending_days)
    return log_table.read()


def _get_pending_days(feed_store: Store, log_df: DataFrame) -> dict[str, list[str]]:
    delivery_dfs = (
        feed_store.read(FEED_BY_TABLE[table]).select(
            F.lit(table.name).alias("table_name"), "delivered_on"
        )
        for table in MARKET_TABLES
    )
    pending_df = (
        reduce(DataFrame.union, delivery_dfs)
        .distinct()
        .join(log_df, ["table_name", "delivered_on"], "left_anti")
    )
    return dict(
        pending_df.groupBy("table_name")
        .agg(F.collect_list(F.col("delivered_on").cast("string")))
        .collect()
    )


def _load_run(
    store: Store, feed_store: Store, run_id: str, days_by_table: dict[str, list[str]]
) -> None:
    def read_feed(table: Table) -> DataFrame:
        delivery_dates = [
            date.fromisoformat(day) for day in days_by_table.get(table.name, [])
        ]
        return feed_store.read(FEED_BY_TABLE[table]).filter(
            F.col("delivered_on").isin(delivery_dates)
        )

    instrument_result = load_validated_feed(
        store,
        INSTRUMENTS,
        validate(read_feed(INSTRUMENTS), INSTRUMENTS),
        run_id,
        _ARRIVAL_ORDER,
    )
    arrivals_df = instrument_result.inserted.select(
        "instrument_id", F.col("delivered_on").alias("known_from")
    )

    def load_dependent(table: Table) -> LoadResult:
        validated_df = validate(read_feed(table), table, store.read(INSTRUMENTS))
        is_early = F.col("delivered_on") < F.col("known_from")
        flagged_df = add_failure_reason(
            join_lookup(validated_df, arrivals_df, "instrument_id"),
            is_early,
            UNKNOWN_INSTRUMENT,
        )
        return load_validated_feed(
            store,
            table,
            flagged_df.select(*validated_df.columns),
            run_id,
            _ARRIVAL_ORDER,
        )

    dependent_results = run_concurrently(
        store.spark, partial(load_dependent, PRICES), partial(load_dependent, TRADES)
    )
    delivery_log(store).append(
        _build_log_entries(store, [instrument_result, *dependent_results]), run_id
    )


def _build_log_entries(store: Store, results: list[LoadResult]) -> DataFrame:
    def get_daily_counts(result: LoadResult) -> DataFrame:
        initial_row_count = store.read(result.table).count() - result.inserted.count()
        return result.counts("delivered_on").withColumn(
            "n_stored", F.lit(initial_row_count)
        )

    count_dfs = run_concurrently(
        store.spark, *(partial(get_daily_counts, result) for result in results)
    )
    cumulative_inserted = F.sum("n_inserted").over(
        running_window(["table_name"], "delivered_on")
    )
    return reduce(DataFrame.union, count_dfs).withColumn(
        "n_stored", F.col("n_stored") + cumulative_inserted
    )


def run_load_daily_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all daily deliveries into a copy of the store, and return the run log."""
    source, store = create_working_copy(spark, data_dir, output, *MARKET_TABLES)
    return load_deliveries(store, source)
