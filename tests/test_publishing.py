from decimal import Decimal, localcontext
from itertools import product

from brokerbook.ingest.publishing import publish_store
from brokerbook.plans.portfolio.positions import position_totals
from brokerbook.sources.store import Store
from brokerbook.tables import STORED_TABLES, TRADES
from tests.building import create_dataframe, settings, write_dataset
from tests.comparing import assert_rows, track_shuffle_rows
from tests.tiny_book import TINY_DATASET


def test_publishing_shuffles_positions_only_for_aggregation(spark, tmp_path, folder):
    trades = [
        (customer, None, "BUY", 1, 2, instrument)
        for customer in range(20)
        for instrument in range(100)
    ]
    source = Store.at(
        spark, write_dataset(tmp_path / "source", {**TINY_DATASET, TRADES: trades})
    )
    store = source.copy_to(folder / "store", *STORED_TABLES)

    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), track_shuffle_rows(spark) as shuffle_counts:
        publish_store(store, "lean")

    assert sum(n_rows >= len(trades) for n_rows in shuffle_counts) == 1
    assert_rows(
        spark.sql("SELECT sum(total_buys) FROM lean.portfolio_report"),
        [(2 * len(trades),)],
    )


def test_position_totals_preserve_precision_for_extreme_and_negative_amounts(spark):
    literals = (
        "0",
        "0.000001",
        "999.999999",
        "1000",
        "2147.483649",
        "123456789.987654",
        "999999999999.999999",
    )
    amounts = [sign * Decimal(literal) for literal in literals for sign in (1, -1)]
    pairs = list(enumerate(product(amounts, [*amounts, None])))
    sides = ["BUY"] * 90 + ["SELL", "buy", None]
    trades = [
        (n, None, side, size, price, 1) for n, (size, price) in pairs for side in sides
    ]
    trades += [(n, None, "SELL", size, 3, 1) for n, _ in pairs for size in (None, -7)]

    with localcontext(prec=60):
        expected = [
            (n, 1, 90 * s, s - 7, 90 * s * (p or 0), s * (p or 0) - 21)
            for n, (s, p) in pairs
        ]

    assert_rows(position_totals(create_dataframe(spark, TRADES, trades)), expected)
