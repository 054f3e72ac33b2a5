"""Test the pairwise jobs on a handcrafted dataset with pairs exactly at and just below each threshold."""

import pytest

from brokerbook.jobs import discover_jobs
from brokerbook.tables import INSTRUMENTS, PRICES, TRADES
from tests.building import create_dataframe, write_dataset
from tests.comparing import assert_rows

ALTERNATING_PRICES = [10, 20] * 10 + [10]
# Instrument ID -> (index name, daily closing prices starting March 1).
PRICE_SERIES = {
    1: ("A", ALTERNATING_PRICES),  # exactly 20 returns
    2: (
        "A",
        [30 - price for price in ALTERNATING_PRICES],
    ),  # negatively correlated with instrument 1
    3: ("A", [5] * len(ALTERNATING_PRICES)),
    4: ("A", ALTERNATING_PRICES[:-1]),  # one return short of the minimum
    5: ("a", ALTERNATING_PRICES),
    6: ("", ALTERNATING_PRICES),
    7: ("", ALTERNATING_PRICES),
}
PURCHASES = {
    **dict.fromkeys(
        range(1, 6), (1, 2, 3)
    ),  # exactly five holders, until customer 5 sells instrument 3
    6: (1,),
    11: range(100, 110),
    12: range(100, 107),  # exactly 70% overlap with customer 11
    13: range(100, 106),
    **dict.fromkeys(
        (14, 15), range(200, 204)
    ),  # one instrument short of the minimum portfolio size
    **dict.fromkeys((16, 17), range(300, 305)),
}
DATASET = {
    INSTRUMENTS: [
        (instrument, "", "", index, "STOCK")
        for instrument, (index, _) in PRICE_SERIES.items()
    ],
    PRICES: [
        (f"202003{day:02d}", price, instrument)
        for instrument, (_, closes) in PRICE_SERIES.items()
        for day, price in enumerate(closes, 1)
    ],
    TRADES: [
        *(
            (customer, None, "BUY", 1, 1, instrument)
            for customer, purchased in PURCHASES.items()
            for instrument in purchased
        ),
        (5, None, "SELL", 1, 1, 3),
    ],
}

EXPECTED = {
    "instrument_correlations": (
        "index_name string, instrument_a long, instrument_b long, n_days long, correlation double",
        [("A", 1, 2, 20, -1.0), ("A", 1, 3, 20, None), ("A", 2, 3, 20, None)],
    ),
    "correlated_instrument_groups": (
        "instrument_id long, group_id long, group_size long",
        [(1, 1, 2), (2, 1, 2), (3, 3, 1), (4, 4, 1), (5, 5, 1), (6, 6, 1), (7, 7, 1)],
    ),
    "co_held_instruments": (
        "instrument_a long, instrument_b long, n_both long, n_a long, n_b long, lift double",
        [(1, 2, 5, 6, 5, 13 / 6)],
    ),
    "similar_portfolios": (
        "customer_a long, customer_b long, n_shared long, n_union long, similarity double",
        [(11, 12, 7, 10, 0.7), (12, 13, 6, 7, 6 / 7), (16, 17, 5, 5, 1.0)],
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_pairwise_job_matches_hand_computed_results(spark, tmp_path, name):
    expected = create_dataframe(spark, *EXPECTED[name])

    result = discover_jobs()[name](spark, write_dataset(tmp_path, DATASET))

    assert result.dtypes == expected.dtypes
    assert_rows(result, expected)
