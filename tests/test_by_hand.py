"""Test jobs on a tiny dataset against schemas and rows derived by hand from each job's specification."""

from dataclasses import dataclass, field
from datetime import date, datetime

import pytest

from brokerbook.jobs import discover_jobs
from brokerbook.plans.performance.returns import money_weighted_return
from brokerbook.tables import LAST_DAY, PRICES, TRADES
from tests.building import create_dataframe, write_dataset
from tests.columns import EXECUTION_DDL, MONEY, POSITION_KEY_DDL, QUANTITY, TRADE_DDL
from tests.comparing import assert_rows

MAY, JUNE, JULY, NOVEMBER = (date(2020, month, 1) for month in (5, 6, 7, 11))
MAY_29 = date(2020, 5, 29)
JUNE_26 = date(2020, 6, 26)
JUNE_29 = date(2020, 6, 29)
JUNE_30 = date(2020, 6, 30)


def at(month_day_time: str) -> datetime:
    return datetime.fromisoformat(f"2020-{month_day_time}Z")


@dataclass(frozen=True)
class Expected:
    columns: str
    rows: list[tuple]
    where: str = "true"
    options: dict = field(default_factory=dict)
    ignored: tuple[str, ...] = ()


def test_annualized_return_does_not_overflow_on_old_sentinel_date(spark):
    trades_df = create_dataframe(
        spark,
        TRADES,
        [(1, "1753-01-01", "BUY", 2, 10, 1), (1, "1754-01-01", "SELL", 1, 30, 1)],
    )

    returns_df = money_weighted_return(
        trades_df, create_dataframe(spark, PRICES, [("20201230", 10, 1)]), LAST_DAY
    )

    assert_rows(returns_df, [(1, 2, 10, 1.5)])


def test_running_positions_orders_by_time_side_price_and_quantity(spark, tmp_path):
    ledger = [
        (None, "SELL", 1, 10, -1, -10),
        ("noon", "BUY", 5, 2, 4, 0),
        ("noon", "BUY", 1, 3, 5, 3),
        ("noon", "BUY", 2, 3, 7, 9),
        ("noon", "BUY", 2, 3, 9, 15),
        ("noon", "SELL", 0.5, 1, 8.5, 14.5),
    ]
    trades = [(7, *entry[:4], 1) for entry in reversed(ledger)] + [
        (7, "noon", "buy", 1, 1, 1)
    ]
    expected_df = create_dataframe(
        spark,
        f"{POSITION_KEY_DDL}, trade_no long, execution_time string, {EXECUTION_DDL}, qty_after {QUANTITY}, net_paid_after {MONEY}",
        [(7, 1, trade_no, *entry) for trade_no, entry in enumerate(ledger, 1)],
    )

    result_df = discover_jobs()["running_positions"](
        spark, write_dataset(tmp_path, {TRADES: trades})
    )

    assert result_df.dtypes == expected_df.dtypes
    assert_rows(result_df, expected_df)


def test_execution_times_are_parsed_strictly_without_rollover(spark, tmp_path):
    cases = {
        "2020-02-29 23:59:59.123456": (at("02-29T23:59:59.123456"), "ok"),
        "2020-07-01T00:30:00+01:00": (at("06-30T23:30:00"), "ok"),
        "2020-06-30T20:00:00.5-05:30": (at("07-01T01:30:00.5"), "ok"),
        "2020-06-30 20:00:00Z": (at("06-30T20:00:00"), "ok"),
        "01.07.2020 09:00:00": (at("07-01T09:00:00"), "ok"),
        **dict.fromkeys((None, ""), (None, "missing")),
        **dict.fromkeys(
            ("2020-02-30 10:00:00", "2020-06-30 24:00:00", "2020-06-30"),
            (None, "unreadable"),
        ),
        **dict.fromkeys(
            (" 2020-06-30 10:00:00", "2020-06-30 10:00:00\n"), (None, "unreadable")
        ),
        **dict.fromkeys(
            ("2020-06-30 10:00:00.1234567", "01.07.2020 09:00:00Z"),
            (None, "unreadable"),
        ),
    }
    trades = [(7, text, "BUY", 1, 1, 1) for text in cases]
    rows = [(*trade, *parsed) for trade, parsed in zip(trades, cases.values())]
    expected_df = create_dataframe(
        spark, f"{TRADE_DDL}, executed_at timestamp, time_status string", rows
    )

    result_df = discover_jobs()["normalize_execution_times"](
        spark, write_dataset(tmp_path, {TRADES: trades})
    )

    assert result_df.dtypes == expected_df.dtypes
    assert_rows(result_df, expected_df)
