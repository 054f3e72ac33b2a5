"""Changes that an insert-only load would drop: price upserts, instrument history (SCD Type 2) and quarantine replay."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerbook.ingest.loading import (
    load_feed,
    quarantine_rows,
    validate_feed,
    create_working_copy,
)
from brokerbook.operators.constraints import (
    UNKNOWN_INSTRUMENT,
    accepted,
    rejected,
    validate,
)
from brokerbook.operators.joins import bloom_semi_join, bloom_anti_join
from brokerbook.operators.keyed import absent_rows, latest_per_key
from brokerbook.session import run_concurrently
from brokerbook.sources.parquet_table import ParquetTable
from brokerbook.sources.store import Store, read_tables
from brokerbook.sources.workspace import materialize, output_folder
from brokerbook.tables import (
    INSTRUMENT_FEED,
    INSTRUMENTS,
    LABEL_COLUMNS,
    PRICE_FEED,
    PRICES,
    TRADE_FEED,
    TRADES,
)


def upsert_prices(store: Store, feed_df: DataFrame) -> DataFrame:
    """Upsert the latest valid feed row per key, and return all prices with their `outcome` and `old_price`.

    Only monthly partitions with changes are rewritten, and only existing rows that may match a feed key are shuffled.
    The rewritten partitions are committed atomically; until then, readers see the previous version.
    """
    key, table = list(PRICES.key), store.table(PRICES)
    validated_df = validate_feed(store, PRICES, feed_df)
    _, incoming_df = run_concurrently(
        store.spark,
        lambda: quarantine_rows(store, PRICE_FEED.name, rejected(validated_df)),
        lambda: materialize(
            latest_per_key(accepted(validated_df), key, "row_id").select(
                *PRICES.columns
            )
        ),
    )
    existing_df = bloom_semi_join(
        table.read_near(incoming_df), incoming_df.select(*key)
    )
    comparison_df = incoming_df.join(
        existing_df.withColumnRenamed("price", "old_price"), key, "left"
    )
    changes_df = materialize(
        comparison_df.filter(~F.col("price").eqNullSafe(F.col("old_price")))
    )
    changed_keys_df = changes_df.select(*key)

    def join_changes(prices_df: DataFrame, right_df: DataFrame, how: str) -> DataFrame:
        joined_df = bloom_semi_join(prices_df, changed_keys_df).join(right_df, key, how)
        return joined_df.unionByName(
            bloom_anti_join(prices_df, changed_keys_df), allowMissingColumns=True
        )

    partitions = table.parts(table.partitioning.values_in(changes_df))
    unaffected_df = table.read(sorted(set(table.partitions()) - set(partitions)))
    rewritten_df = join_changes(
        table.read(partitions), changed_keys_df, "left_anti"
    ).unionByName(changes_df.drop("old_price"))
    if not changes_df.isEmpty():
        rewritten_df = table.replace(rewritten_df, partitions)

    outcomes_df = changes_df.drop("price").withColumn(
        "outcome", F.nvl2("old_price", F.lit("updated"), F.lit("inserted"))
    )
    merged_df = join_changes(rewritten_df, outcomes_df, "left").unionByName(
        unaffected_df, allowMissingColumns=True
    )
    return merged_df.withColumn(
        "old_price", F.nvl2("outcome", "old_price", "price")
    ).fillna({"outcome": "unchanged"})


def build_initial_history(instruments_df: DataFrame) -> DataFrame:
    """Build a history with one version per instrument, with null `valid_from` (unknown) and `valid_to` (current)."""
    null_date = F.lit(None).cast("date")
    return instruments_df.select(
        "instrument_id",
        F.lit(1).alias("version_no"),
        *LABEL_COLUMNS,
        null_date.alias("valid_from"),
        null_date.alias("valid_to"),
    )


def merge_history(history_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Merge a feed into the SCD Type 2 history. Each day's latest valid row adds a version if any label changed.

    Rows delivered on or before the `valid_from` of an instrument's current version count as processed and are ignored.
    """
    valid_df = accepted(validate(feed_df, INSTRUMENTS))
    daily_latest_df = latest_per_key(
        valid_df, ["instrument_id", "delivered_on"], "row_id"
    )
    candidates_df = daily_latest_df.select(
        "instrument_id", *LABEL_COLUMNS, F.col("delivered_on").alias("valid_from")
    )
    instrument_window = Window.partitionBy("instrument_id")
    version_window = instrument_window.orderBy("valid_from")
    is_existing = F.isnotnull("version_no")
    labels = F.struct(*LABEL_COLUMNS)
    return (
        history_df.unionByName(candidates_df, allowMissingColumns=True)
        .withColumn(
            "current_since",
            F.max(F.when(is_existing, F.col("valid_from"))).over(instrument_window),
        )
        .filter(
            is_existing
            | F.isnull("current_since")
            | (F.col("valid_from") > F.col("current_since"))
        )
        .withColumn("unchanged", labels.eqNullSafe(F.lag(labels).over(version_window)))
        .filter(~F.col("unchanged"))
        .withColumn("version_no", F.row_number().over(version_window))
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .select(*history_df.columns)
    )


def record_instrument_history(
    history_table: ParquetTable, instruments_df: DataFrame, feed_df: DataFrame
) -> DataFrame:
    """Merge a feed into the history table, seeded from `instruments_df` on the first run, and return the written rows."""
    history_table.append(build_initial_history(instruments_df), "start")
    return history_table.replace(merge_history(history_table.read(), feed_df))


def replay_quarantined_trades(store: Store) -> DataFrame:
    """Reprocess trades quarantined only for an unknown instrument, and return each with its `outcome`.

    Outcomes go to a write-ahead log under a batch name that changes only after the quarantine table is rewritten.
    An interrupted replay therefore resumes with the logged outcomes, and no trade is inserted twice.
    """
    quarantine = store.quarantine(TRADE_FEED.name)
    quarantined_df = quarantine.read()
    batch = f"replay-{quarantine.version() + 1:06d}"

    retryable_df = quarantined_df.filter(F.col("reasons") == UNKNOWN_INSTRUMENT).select(
        "row_id", *TRADES.columns
    )
    validated_df = validate_feed(store, TRADES, retryable_df)
    new_df = absent_rows(
        accepted(validated_df),
        store.read_keys(TRADES, retryable_df),
        TRADES.key,
        ["row_id"],
    )
    outcome = (
        F.when(F.col("reasons") != "", "still_unknown")
        .when(F.col("released"), "inserted")
        .otherwise("skipped")
    )
    flagged_df = validated_df.join(
        new_df.select("row_id", F.lit(True).alias("released")), "row_id", "left"
    )
    outcomes_df = ParquetTable(store.root / "replay_log").append(
        flagged_df.select(*retryable_df.columns, outcome.alias("outcome")), batch
    )

    store.table(TRADES).append(
        outcomes_df.filter(F.col("outcome") == "inserted").drop("outcome"), batch
    )
    quarantine.replace(
        quarantined_df.join(
            outcomes_df.filter(F.col("outcome") != "still_unknown"),
            "row_id",
            "left_anti",
        )
    )
    return outcomes_df.select("row_id", *TRADES.key, "instrument_id", "outcome")


def run_upsert_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the price feed, including corrections, into a copy of the prices table."""
    source, store = create_working_copy(spark, data_dir, output, INSTRUMENTS, PRICES)
    return upsert_prices(store, source.read(PRICE_FEED))


def run_instrument_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each instrument's labels."""
    history_table = ParquetTable(output_folder(spark, output, "instrument-history"))
    return record_instrument_history(
        history_table, *read_tables(spark, data_dir, INSTRUMENTS, INSTRUMENT_FEED)
    )


def run_replay_quarantined_trades(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load trades and then late-arriving instruments into a copy of the store, and replay the quarantined trades."""
    source, store = create_working_copy(spark, data_dir, output, INSTRUMENTS, TRADES)
    load_feed(store, TRADES, source.read(TRADE_FEED), batch="before-instruments")
    load_feed(store, INSTRUMENTS, source.read(INSTRUMENT_FEED))
    return replay_quarantined_trades(store)
