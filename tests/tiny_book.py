"""Synthetic dataset small enough to calculate every job's result by hand, with boundary cases at job thresholds."""

from datetime import UTC, date, datetime

from brokerbook.tables import (
    CSV_LINES,
    CURRENCIES,
    FX_RESPONSES,
    INSTRUMENT_FEED,
    INSTRUMENTS,
    PREFIXES,
    PRICE_FEED,
    PRICES,
    TRADE_FEED,
    TRADES,
)

FRIDAY = date(2020, 12, 4)
MONDAY = date(2020, 12, 7)
TUESDAY = date(2020, 12, 8)

_FETCHED_AT = datetime(2020, 12, 1, tzinfo=UTC)

TINY_DATASET = {
    INSTRUMENTS: [
        (1, "Tech", "US", "A", "STOCK"),
        (2, "Tech", "DE", "A", "STOCK"),
        (3, "Gov", "DE", "", "BOND"),
    ],
    PRICES: [
        ("20200626", 10, 1),
        ("20200629", 100, 1),
        ("20200630", 12, 1),
        ("20200701", 15, 1),
        ("20200231", 7, 2),
        ("20200629", 20, 2),
        ("20200630", 0, 2),
        ("20200701", 4, 2),  # exactly 20% of the previous nonzero quote
    ],
    TRADES: [
        (11, "2020-05-29 10:00:00", "BUY", 10, 10, 1),
        (
            11,
            "2020-07-01 10:00:00",
            "SELL",
            4,
            18,
            1,
        ),  # exactly 20% above the market price
        (
            11,
            "2020-07-01 10:30:00",
            "BUY",
            1,
            100,
            3,
        ),  # exactly 30 minutes later; instrument has no prices
        (22, "2020-06-30 23:59:59.999", "BUY", 2, 25, 2),
        (
            22,
            "2020-07-01 00:30:00",
            "SELL",
            3,
            4,
            2,
        ),  # just over 30 minutes later; oversold from here on
        (33, "2020-06-30 09:00:00", "SELL", 1, 12, 1),  # oversold until July
        (33, "2020-07-01 09:00:00", "BUY", 1, 15, 1),
        (33, "2020-07-01 09:00:01", "BUY", 1, 15, 1),  # exactly one second later
        (44, None, "buy", 5, 1, 1),
        (55, "2020-06-26 12:00:00", "BUY", 1, 10, 9),
    ],
    CURRENCIES: [
        ("2020-06-30", "EUR", "USD", 1.1),
        ("2020-07-01", "EUR", "USD", 1.2),
        ("2020-06-01", "EUR", "GBP", 0.9),
    ],
    PREFIXES: [("1", "USD"), ("2", "GBP"), ("3", "USD"), ("3", "CHF")],
    INSTRUMENT_FEED: [
        (1, FRIDAY, 1, "Tech", "US", "B", "STOCK"),
        (2, TUESDAY, 7, "", "", "", "ETF"),
        (3, TUESDAY, 8, None, "", "", "ETF"),
    ],
    PRICE_FEED: [
        (1, FRIDAY, "20200701", 16, 1),
        (2, FRIDAY, "20201127", 17, 1),  # exactly a week old
        (3, TUESDAY, "20201127", 18, 1),
        (4, TUESDAY, "20201207", 5, 7),
        (5, TUESDAY, "2020-12-07", 5, 1),
    ],
    # Tuesday's batch has exactly 25% fewer rows than Friday's.
    TRADE_FEED: [
        (1, FRIDAY, 11, "2020-05-29 10:00:00", "BUY", 10, 10, 1),
        (2, FRIDAY, 11, "2020-05-29 10:00:00", "BUY", 10, 11, 1),
        (3, FRIDAY, 66, "", "BUY", 1, 1, 1),
        (4, FRIDAY, 66, "", "BUY", 1, 1, 2),
        (5, TUESDAY, 66, None, "BUY", 1, 1, 7),
        (6, TUESDAY, 66, "2020-12-07", "BUY", 1, 1, 8),
        (7, TUESDAY, 66, "2020-11-30", "SELL", 2, 1, 1),
    ],
    FX_RESPONSES: [
        (
            1,
            _FETCHED_AT,
            '{"data": {"2020-06-30": {"USD": 1.15}, "2020-07-01": {"USD": 1.2, "GBP": 0.8}}}',
        ),
        (
            2,
            _FETCHED_AT,
            '{"data": {"2020-06-30": {"USD": 1.1}, "2020-06-01": {"GBP": null}}}',
        ),
    ],
    CSV_LINES: [
        (
            "a/instruments.csv",
            3,
            "instrument_type,instrument_id,remark,sector_name,index_name",
        ),
        ("a/instruments.csv", 5, 'ETF, +7 ,ignored,"Oil, ""Gas""", A'),
        ("a/instruments.csv", 6, "ETF,8"),
        ("prices.csv", 1, "date,price,instrument_id"),
        ("prices.csv", 2, "20200102,1.0000005,1"),
        ("prices.csv", 3, ""),
        ("prices.csv", 4, ",1e12,1.0"),
        ("old_prices.csv", 1, "date,price,instrument_id"),
        ("old_prices.csv", 2, "20200102,1,1"),
    ],
}
