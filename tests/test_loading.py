"""Test load idempotency and crash recovery: reruns must produce the same state as a single successful run."""

from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from brokerbook.ingest import loading, sql
from brokerbook.ingest.batched import BatchedLoad
from brokerbook.ingest.corrections import (
    record_instrument_history,
    replay_quarantined_trades,
    upsert_prices,
)
from brokerbook.ingest.deliveries import load_deliveries
from brokerbook.ingest.feeds import run_quarantine_trades
from brokerbook.ingest.loading import load_feed
from brokerbook.sources.parquet_table import ParquetTable
from brokerbook.sources.store import Store
from brokerbook.tables import (
    FEED_BY_TABLE,
    INSTRUMENT_FEED,
    INSTRUMENTS,
    MARKET_TABLES,
    PRICE_FEED,
    PRICES,
    TRADE_FEED,
    TRADES,
)
from tests.awkward_book import EDGE_CASE_DATASET
from tests.building import create_dataframe, settings, write_dataset
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    track_shuffle_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.crashing import Crash, crash_before_commit


@pytest.fixture
def source(spark, awkward_book) -> Store:
    return Store.at(spark, awkward_book)


@pytest.fixture
def store(source, folder) -> Store:
    return source.copy_to(folder / "store", *MARKET_TABLES)


@pytest.mark.parametrize("table", MARKET_TABLES, ids=lambda table: table.name)
def test_load_is_idempotent_for_non_null_keys(source, store, table):
    feed_df = source.read(FEED_BY_TABLE[table])
    first_counts = load_feed(store, table, feed_df).counts().first()
    assert (
        store.read(table).count()
        == len(EDGE_CASE_DATASET[table]) + first_counts.n_inserted
    )

    second_load = load_feed(store, table, feed_df)

    assert first_counts.n_read == feed_df.count()
    assert (
        min(first_counts.n_rejected, first_counts.n_skipped, first_counts.n_inserted)
        > 0
    )
    assert second_load.inserted.dropna(subset=table.key).isEmpty()
    assert (
        store.quarantine(FEED_BY_TABLE[table].name).read().count()
        == first_counts.n_rejected
    )


def test_load_is_fully_idempotent_with_whole_row_deduplication(source, store):
    first_load, second_load = (
        load_feed(store, TRADES, source.read(TRADE_FEED), whole_row=True)
        for _ in range(2)
    )
    assert not first_load.inserted.filter(F.isnull("execution_time")).isEmpty()
    assert second_load.inserted.isEmpty()


@pytest.mark.parametrize(
    "kind", ["copy", "compacted", "overlay of a copy", "overlay of plain files"]
)
def test_single_month_batch_prunes_partitions_and_matches_full_load(
    awkward_book, source, store, folder, kind
):
    if kind.startswith("overlay"):
        store = (store if kind.endswith("copy") else source).overlay(folder / "overlay")
    feed_df = source.read(TRADE_FEED)
    in_december = F.coalesce(
        F.col("execution_time").startswith("2020-12"), F.lit(False)
    )
    load_feed(store, TRADES, feed_df.filter(~in_december))
    load_feed(store, TRADES, feed_df.filter(in_december))
    if kind == "compacted":
        store.compact(*MARKET_TABLES)

    with patch.object(
        loading, "absent_rows", wraps=loading.absent_rows
    ) as absent_rows_spy:
        load_feed(store, TRADES, feed_df.filter(in_december))

    files = absent_rows_spy.call_args.args[1].inputFiles()
    assert files and all("/month=2020-12/" in file for file in files)
    assert_matches_sql(store.read(TRADES), awkward_book, sql.LOAD_TRADES_SQL)


def test_compaction_writes_one_file_per_month_and_is_idempotent(source, store):
    load_feed(store, TRADES, source.read(TRADE_FEED))
    rows_before = collect_sorted_rows(store.read(TRADES))
    with crash_before_commit("_incoming"), pytest.raises(Crash):
        store.compact(TRADES)
    assert_rows(store.read(TRADES), rows_before)

    for _ in range(2):
        store.compact(TRADES)

    months = [file.split("/")[-2] for file in store.read(TRADES).inputFiles()]
    assert len(months) == len(set(months)) and store.table(TRADES).version() == 1
    assert_rows(store.read(TRADES), rows_before)


def test_batched_load_handles_reused_and_backfilled_row_ids(spark, source, folder):
    store = source.copy_to(folder, INSTRUMENTS).create(TRADES)

    def load(customer: int, row_ids: list[int]) -> list[int]:
        feed_df = create_dataframe(
            spark,
            TRADE_FEED,
            [(n, date(2020, 12, 1), customer, None, "BUY", n, 1, 1) for n in row_ids],
        )
        counts = [
            batch.counts().first()
            for batch in BatchedLoad(store, TRADES, feed_df).finish()
        ]
        assert all(count.n_read == count.n_inserted for count in counts)
        return [count.n_inserted for count in counts]

    assert [
        load(1, [1, 2, 4]),
        load(2, [1, 2, 3, 4]),
        load(1, [0, 1, 2, 3, 4]),
        load(2, [1, 2]),
    ] == [[3], [4], [2], []]
    assert_rows(store.read(TRADES).groupBy("customer_id").count(), [(1, 5), (2, 4)])


def test_price_upsert_does_not_rewrite_or_shuffle_unchanged_partitions(
    spark, small_book, folder
):
    store = Store.at(spark, small_book).copy_to(folder, INSTRUMENTS, PRICES)
    files_before = set(store.read(PRICES).inputFiles())
    march, may = (
        store.read(PRICES).filter(F.col("date") == day).first()
        for day in ("20200316", "20200515")
    )
    feed_rows = [
        (1, date(2020, 12, 1), march.date, march.price + 1, march.instrument_id),
        (2, date(2020, 12, 1), *may),
    ]

    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), track_shuffle_rows(spark) as shuffle_counts:
        outcomes = (
            upsert_prices(store, create_dataframe(spark, PRICE_FEED, feed_rows))
            .groupBy("outcome")
            .count()
            .collect()
        )

    assert dict(outcomes) == {"updated": 1, "unchanged": store.read(PRICES).count() - 1}
    assert {
        file.split("/")[-2]
        for file in files_before ^ set(store.read(PRICES).inputFiles())
    } == {"month=2020-03"}
    assert 0 < sum(shuffle_counts) < store.read(PRICES).count() / 12


def test_accepted_and_quarantined_rows_reconcile_with_feed_after_rerun(
    spark, awkward_book, source, folder
):
    for _ in range(2):
        quarantined_df = run_quarantine_trades(spark, awkward_book, folder.path)
    combined_df = spark.read.parquet((folder / "accepted").path).union(
        quarantined_df.drop("reasons")
    )
    assert_rows(combined_df, source.read(TRADE_FEED).drop("delivered_on"))


@pytest.mark.parametrize("point", ["trades.parquet/batch=", "quarantine/", "done_"])
def test_batched_load_applies_exactly_once_after_crash(
    awkward_book, source, store, point
):
    with crash_before_commit(point), pytest.raises(Crash):
        BatchedLoad(
            store, TRADES, source.read(TRADE_FEED).filter(F.col("row_id") < 100_000)
        ).finish()

    load = BatchedLoad(store, TRADES, source.read(TRADE_FEED))
    assert len(load.finish()) == 2
    assert load.finish() == []
    assert_matches_sql(store.read(TRADES), awkward_book, sql.LOAD_TRADES_SQL)
    quarantined_df = (
        store.quarantine(TRADE_FEED.name)
        .read()
        .select("row_id", *TRADES.columns, "reasons")
    )
    assert_matches_sql(quarantined_df, awkward_book, sql.QUARANTINE_TRADES_SQL)


def test_interrupted_deliveries_resume_before_new_deliveries_load(
    spark, awkward_book, source, store, tmp_path
):
    early_feeds = {
        feed: [row for row in EDGE_CASE_DATASET[feed] if row[1].day <= 2]
        for feed in FEED_BY_TABLE.values()
    }
    with crash_before_commit("prices.parquet/batch="), pytest.raises(Crash):
        load_deliveries(
            store, Store.at(spark, write_dataset(tmp_path / "early", early_feeds))
        )

    log_df = load_deliveries(store, source)

    assert_matches_sql(log_df, awkward_book, sql.LOAD_DAILY_DELIVERIES_SQL)
    with crash_before_commit(store.root.path):
        assert_rows(load_deliveries(store, source), log_df)
    row_counts = [(table.name, store.read(table).count()) for table in MARKET_TABLES]
    assert_rows(log_df.groupBy("table_name").agg(F.max("n_stored")), row_counts)


def test_price_upsert_is_atomic_and_idempotent(awkward_book, source, store):
    feed_df = source.read(PRICE_FEED)
    with crash_before_commit("prices.parquet/_incoming"), pytest.raises(Crash):
        upsert_prices(store, feed_df)
    assert_rows(store.read(PRICES), source.read(PRICES))

    upsert_prices(store, feed_df)

    assert_rows(
        upsert_prices(store, feed_df).select("outcome").distinct(), [("unchanged",)]
    )
    expected_sql = f"SELECT date, price, instrument_id FROM ({sql.UPSERT_PRICES_SQL})"
    assert_matches_sql(store.read(PRICES), awkward_book, expected_sql)


def test_instrument_history_matches_full_load_after_incremental_and_repeated_loads(
    awkward_book, source, folder
):
    feed_df = source.read(INSTRUMENT_FEED)
    for batch_df in (
        feed_df.filter(F.col("delivered_on") <= date(2020, 12, 2)),
        feed_df,
        feed_df,
    ):
        history_df = record_instrument_history(
            ParquetTable(folder), source.read(INSTRUMENTS), batch_df
        )
    assert_matches_sql(history_df, awkward_book, sql.INSTRUMENT_HISTORY_SQL)


def test_quarantine_replay_loads_trades_exactly_once_and_retains_only_unresolved(
    awkward_book, source, store
):
    first_counts = load_feed(store, TRADES, source.read(TRADE_FEED)).counts().first()
    load_feed(store, INSTRUMENTS, source.read(INSTRUMENT_FEED))
    with crash_before_commit("trade_feed/_incoming"), pytest.raises(Crash):
        replay_quarantined_trades(store)

    assert_matches_sql(
        replay_quarantined_trades(store),
        awkward_book,
        sql.REPLAY_QUARANTINED_TRADES_SQL,
    )
    assert_rows(
        replay_quarantined_trades(store).select("outcome").distinct(),
        [("still_unknown",)],
    )

    outcomes = dict(
        run_sql(awkward_book, sql.REPLAY_QUARANTINED_TRADES_SQL)
        .aggregate("outcome, count(*)")
        .fetchall()
    )
    assert (
        store.read(TRADES).count()
        == len(EDGE_CASE_DATASET[TRADES])
        + first_counts.n_inserted
        + outcomes["inserted"]
    )
    n_unresolved = first_counts.n_rejected - outcomes["inserted"] - outcomes["skipped"]
    assert store.quarantine(TRADE_FEED.name).read().count() == n_unresolved
