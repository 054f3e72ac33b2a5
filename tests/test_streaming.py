"""Streams that die in the middle of a batch, or have to repeat a finished one, must still count every row once."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from brokerbook.sources.keyed_table import SummedTable
from brokerbook.sources.store import Store
from brokerbook.streaming import sql, trading
from brokerbook.streaming.inbox import replay
from brokerbook.streaming.loads import run_stream_load_fx_rates, run_stream_load_trades
from brokerbook.streaming.prices import (
    match_table,
    run_stream_latest_prices,
    run_stream_trade_price_match,
    start_price_matching,
)
from brokerbook.streaming.trading import (
    run_stream_hourly_volume,
    run_stream_oversell_alerts,
    run_stream_portfolio_report,
)
from brokerbook.tables import POSITION_KEY, PRICE_FEED, TRADE_FEED
from tests.building import copy_without_history
from tests.comparing import assert_matches_sql, assert_rows
from tests.crashing import Crash, crash_before_commit

# Each stream, its result, and the last table that one of its steps writes.
STREAMS = [
    (
        run_stream_load_trades,
        sql.STREAM_LOAD_TRADES_SQL,
        "trade_feed/batch=stream-000002",
    ),
    (run_stream_load_fx_rates, sql.STREAM_LOAD_FX_RATES_SQL, "current_rates/_incoming"),
    (
        run_stream_latest_prices,
        sql.STREAM_LATEST_PRICES_SQL,
        "latest_prices/batch=step-000002",
    ),
    (
        run_stream_trade_price_match,
        sql.STREAM_TRADE_PRICE_MATCH_SQL,
        "waiting_trades/batch=stream-000002",
    ),
    (
        run_stream_portfolio_report,
        sql.STREAM_PORTFOLIO_REPORT_SQL,
        "report/batch=step-000002",
    ),
    (
        run_stream_hourly_volume,
        sql.STREAM_HOURLY_VOLUME_SQL,
        "hourly_volume/batch=step-000002",
    ),
    (
        run_stream_oversell_alerts,
        sql.STREAM_OVERSELL_ALERTS_SQL,
        "balances/batch=step-000002",
    ),
]


@pytest.mark.parametrize(
    ("job", "statement", "last_write"),
    STREAMS,
    ids=[job.__name__ for job, *_ in STREAMS],
)
def test_a_stream_recovers_from_a_half_written_and_then_an_unacknowledged_batch(
    spark, awkward_book, folder, monkeypatch, job, statement, last_write
):
    with crash_before_commit(last_write), pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        job(spark, awkward_book, folder.path)

    for_each_batch = DataStreamWriter.foreachBatch

    def die_after_handling(writer, handle):
        def handle_and_die(rows, batch_id):
            handle(rows, batch_id)
            raise Crash(batch_id)

        return for_each_batch(writer, handle_and_die)

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="Crash"
    ):
        patched.setattr(DataStreamWriter, "foreachBatch", die_after_handling)
        job(spark, awkward_book, folder.path)

    assert_matches_sql(job(spark, awkward_book, folder.path), awkward_book, statement)


@pytest.mark.parametrize(
    "feeds",
    [(TRADE_FEED, PRICE_FEED), (PRICE_FEED, TRADE_FEED)],
    ids=["trades", "prices"],
)
def test_trades_meet_their_prices_whichever_arrive_first(
    spark, awkward_book, folder, feeds
):
    for feed in feeds:
        for _ in replay(
            Store.at(spark, awkward_book).read(feed),
            folder / feed.name,
            "row_id",
            deliveries=1,
        ):
            start_price_matching(
                folder / TRADE_FEED.name, folder / PRICE_FEED.name, folder
            ).awaitTermination()

    assert_matches_sql(
        match_table(folder).read(), awkward_book, sql.STREAM_TRADE_PRICE_MATCH_SQL
    )
    waited = spark.read.parquet((folder / "waiting_trades").path).select("row_id")
    assert waited.count() == waited.distinct().count() and not folder.names(
        "*/_history"
    )


def test_alerts_restart_alike_from_a_copy_without_history(
    spark, awkward_book, folder, monkeypatch
):
    monkeypatch.setattr(trading, "SummedTable", partial(SummedTable, compact_after=1))
    first = folder / "first"
    run_stream_oversell_alerts(spark, awkward_book, first.path, deliveries=1)
    copy = copy_without_history(first, folder / "copy")

    trading.start_oversell_alerts(
        first / "inbox", Store.at(spark, awkward_book), copy
    ).awaitTermination()

    assert not copy.names("balances/batch=step-000000")
    assert_rows(
        *(
            SummedTable(place / "balances", POSITION_KEY).read()
            for place in (copy, first)
        )
    )
    assert_matches_sql(
        trading.alert_table(copy).read(), awkward_book, sql.STREAM_OVERSELL_ALERTS_SQL
    )
