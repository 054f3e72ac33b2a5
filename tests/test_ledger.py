"""Test FIFO gains, average cost and money-weighted return against plain Python reference implementations."""

from collections import defaultdict, deque
from decimal import Decimal, localcontext
from fractions import Fraction

import pytest

from brokerbook.plans.performance.returns import (
    money_weighted_return,
    run_money_weighted_return,
)
from brokerbook.plans.portfolio.ledger import (
    average_cost_basis,
    run_average_cost_basis,
    run_fifo_gains,
)
from brokerbook.plans.sql import PRICED_TRADES
from brokerbook.tables import LAST_DAY, PRICES, TRADES
from tests.building import create_dataframe
from tests.comparing import assert_rows, run_sql


@pytest.fixture(params=["medium_book", "awkward_book"])
def book(request) -> str:
    if request.param == "awkward_book":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def exact_decimals():
    with localcontext(prec=60):
        yield


def query_by_position(dataset_path: str, query: str) -> dict[tuple, list]:
    positions = defaultdict(list)
    for customer, instrument, *trade in run_sql(
        dataset_path, f"WITH {PRICED_TRADES} {query}"
    ).fetchall():
        positions[customer, instrument].append(trade)
    return positions


def ledgers(dataset_path: str) -> dict[tuple, list]:
    return query_by_position(
        dataset_path,
        """SELECT customer_id, instrument_id, direction, execution_size, execution_price FROM priced_trades
           WHERE side <> 0 AND execution_size > 0
           ORDER BY execution_time NULLS FIRST, direction, execution_price, execution_size""",
    )


def latest_prices(dataset_path: str) -> dict[int, Decimal]:
    return dict(
        run_sql(
            dataset_path, "SELECT instrument_id, price FROM prices ORDER BY date"
        ).fetchall()
    )


def test_fifo_gains_match_sequential_lot_matching(spark, book):
    prices, expected = latest_prices(book), []
    for (customer, instrument), trades in ledgers(book).items():
        lots, matched_qty, uncovered_qty, realized = deque(), 0, 0, 0
        for direction, size, price in trades:
            if direction == "BUY":
                lots.append((size, price))
                continue
            while size and lots:
                units, cost = lots.popleft()
                sold = min(size, units)
                size = size - sold
                matched_qty = matched_qty + sold
                realized = realized + sold * (price - cost)
                if sold < units:
                    lots.appendleft((units - sold, cost))
            uncovered_qty += size
        open_qty = sum(units for units, _ in lots)
        open_cost = sum(units * cost for units, cost in lots)
        unrealized = (
            open_qty * prices[instrument] - open_cost if instrument in prices else None
        )
        expected.append(
            (
                customer,
                instrument,
                matched_qty,
                uncovered_qty,
                realized,
                open_qty,
                open_cost,
                unrealized,
            )
        )

    assert_rows(run_fifo_gains(spark, book), expected)


def compute_moving_average_cost(trades: list) -> tuple[Decimal, float]:
    quantity, avg_cost = Decimal(0), Decimal(0)
    for direction, size, price in trades:
        if direction == "BUY":
            quantity, avg_cost = quantity + size, (
                quantity * avg_cost + size * price
            ) / (quantity + size)
        else:
            quantity = max(quantity - size, 0)
    return quantity, float(avg_cost)


def test_average_cost_matches_sequential_moving_average(spark, book):
    averages = [
        (*position, *compute_moving_average_cost(trades))
        for position, trades in ledgers(book).items()
    ]
    assert_rows(
        run_average_cost_basis(spark, book), [row for row in averages if row[2] > 0]
    )


def test_average_cost_is_numerically_stable_over_repeated_near_liquidations(spark):
    ledger = [
        trade
        for cycle in range(3000)
        for trade in (("BUY", 10**6, 1 + cycle % 7), ("SELL", 10**6 - 1, 5))
    ]
    trades_df = create_dataframe(
        spark,
        TRADES,
        [(1, f"{index:05d}", *trade, 1) for index, trade in enumerate(ledger)],
    )
    assert_rows(
        average_cost_basis(trades_df), [(1, 1, *compute_moving_average_cost(ledger))]
    )


def solve_irr_by_bisection(cash_flows: dict[int, Decimal]) -> float | None:
    def net_future_value(growth: float) -> Fraction:
        return sum(
            Fraction(float(amount) * growth ** (days / 365))
            for days, amount in cash_flows.items()
        )

    low, high = 0.01, 100.0
    value_at_low = net_future_value(low)
    if value_at_low * net_future_value(high) >= 0:
        return None
    while high - low > 1e-13:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if net_future_value(mid) * value_at_low > 0 else (low, mid)
        )
    return low


def test_money_weighted_return_matches_per_customer_bisection(spark, book):
    query = f"""SELECT customer_id, instrument_id, trade_date, side * execution_size::DECIMAL(28,6), execution_price
                 FROM dated_trades WHERE trade_date <= '{LAST_DAY}'"""
    prices = latest_prices(book)
    counts = defaultdict(int)
    values = defaultdict(int)
    cash_flows = defaultdict(lambda: defaultdict(int))
    for (customer, instrument), trades in query_by_position(book, query).items():
        quantity = sum(signed_qty for _, signed_qty, _ in trades)
        if quantity >= 0 and instrument in prices:
            counts[customer] += len(trades)
            values[customer] += quantity * prices[instrument]
            cash_flows[customer][0] += quantity * prices[instrument]
            for trade_date, signed_qty, price in trades:
                cash_flows[customer][(LAST_DAY - trade_date).days] -= signed_qty * price

    expected = [
        (
            customer,
            counts[customer],
            values[customer],
            solve_irr_by_bisection(cash_flows[customer]),
        )
        for customer in counts
    ]
    assert_rows(run_money_weighted_return(spark, book), expected)


def test_growth_is_1_05_for_five_percent_annual_return_and_null_for_zero_net_flows(
    spark,
):
    trades = [
        (1, "2019-12-31", "BUY", 2, 100, 1),
        (2, "2020-05-05", "BUY", 3, "0.1", 1),
    ]
    trades += [(2, "2020-05-05", "SELL", 1, "0.1", 1)] * 3
    result = money_weighted_return(
        create_dataframe(spark, TRADES, trades),
        create_dataframe(spark, PRICES, [("20201230", 105, 1)]),
        LAST_DAY,
    )
    assert_rows(result, [(1, 1, 210, 1.05), (2, 4, 0, None)])
