"""A small brokerage dataset of edge cases. All data, including the malformed text, is synthetic.

Values are sampled from short lists to produce duplicate keys, tied amounts and positions that net to exactly zero.
"""

import json
from datetime import UTC, date, datetime, timedelta
from random import Random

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

random = Random(7)

KNOWN_INSTRUMENT_IDS = [-3, *range(1, 23), 2**62]
LATE_INSTRUMENT_IDS = [40, 41, 42]
UNKNOWN_INSTRUMENT_IDS = [90, 91]
OMNIBUS_CUSTOMER_ID = 700
CUSTOMER_IDS = [-(2**63), -17, 0, *range(101, 125), 2**63 - 1]

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "unknown",
    "2020-02-30 10:00:00",
    "2020-03-02",
    "2020-03-021",
    "2020-3-2 10:00:00",
    " 2020-03-02 10:00:00",
    "2020-03-02 10:00:00 ",
    "2020-03-02 10:00:00\n",
    "2020-03-02 24:00:00",
    "2020-03-02 23:59:60",
    "2020-03-02 10:00:00.5",
    "2020-03-02 10:00:00.1234567",
    "2020-03-02T10:00:00.123456Z",
    "2020-03-02T00:30:00+01:00",
    "2020-03-02 22:00:00-05:30",
    "2020-03-02T10:00:00+25:00",
    "18.08.2020 11:37:18",
    "31.02.2020 11:37:18",
    "٢٠٢٠-03-02 10:00:00",
    "0000-01-01 00:00:00",
    "1969-12-31 23:59:59.500",
    "2019-11-20 09:00:00",
    "2019-12-31 09:00:00",
    "2020-01-01 09:00:00",
    "2020-01-02 09:00:00",
    "2020-06-30 23:59:59.999",
    "2020-12-29 09:00:00",
    "2020-12-30 09:00:00",
    "2020-12-31 09:00:00",
    "2021-02-01 09:00:00",
]
EDGE_CASE_DATES = ["", "20200231", "202003", "21.03.20", "2020 3 2", "00000101"]


def _generate_execution_time() -> str | None:
    if random.random() < 0.2:
        return random.choice(EDGE_CASE_TIMESTAMPS)
    start = datetime(2020, random.randint(1, 12), random.choice([2, 16]), 23, 15)
    timestamp = start + timedelta(
        seconds=random.choice([0, 1, 2, 3.001, 1800, 3600, 5400.001])
    )
    return timestamp.isoformat(" ", random.choice(["seconds", "milliseconds"]))


def _generate_trade(instrument_ids: list[int]) -> tuple:
    return (
        random.choice(CUSTOMER_IDS + [OMNIBUS_CUSTOMER_ID] * 6),
        _generate_execution_time(),
        random.choice(["BUY"] * 9 + ["SELL"] * 6 + ["buy", "SELL ", "", "TRANSFER"]),
        random.choice([1, 1, 2, 2, 3, 10, "0.5", "0.000001", "7.654321", 0, -1]),
        random.choice([8, 10, 10, 12, "12.000001", "9.876543", 1000, 0, -2]),
        random.choice(instrument_ids),
    )


def _generate_trades() -> list[tuple]:
    rows = [
        _generate_trade(KNOWN_INSTRUMENT_IDS + UNKNOWN_INSTRUMENT_IDS)
        for _ in range(500)
    ] + [_generate_trade([1, 2, 3]) for _ in range(300)]
    rows += [(OMNIBUS_CUSTOMER_ID, *_generate_trade([1])[1:]) for _ in range(200)]
    rows += [(OMNIBUS_CUSTOMER_ID, None, "BUY", 1, 10, 1)] * 60 + [
        (OMNIBUS_CUSTOMER_ID, "2020-05-05 10:00:00", "SELL", 2, 11, 1)
    ] * 60
    # Identical and near-identical portfolios, some exactly at the similarity threshold.
    portfolios = (
        [KNOWN_INSTRUMENT_IDS[:7]] * 6
        + [KNOWN_INSTRUMENT_IDS[:10]] * 5
        + [
            KNOWN_INSTRUMENT_IDS[:11],
            KNOWN_INSTRUMENT_IDS[1:8],
            KNOWN_INSTRUMENT_IDS[:5],
            KNOWN_INSTRUMENT_IDS[:4],
            KNOWN_INSTRUMENT_IDS[:4],
            KNOWN_INSTRUMENT_IDS,
        ]
    )
    for customer_id, portfolio in enumerate(portfolios, start=200):
        rows += [
            (customer_id, "2020-04-01 10:00:00", "BUY", 1, 10, instrument_id)
            for instrument_id in portfolio
        ]
    # A quantity with too many digits for a single decimal multiplication, and customers who only trade outside 2020.
    rows += [
        (300, "2020-07-01 10:00:00", "BUY", "999999999999.999999", "9.999999", 4)
    ] * 12
    return rows + [
        (301, "2019-05-01 10:00:00", "BUY", 1, 10, 2),
        (302, "2021-05-01 10:00:00", "BUY", 1, 10, 2),
    ]


def _generate_labels() -> tuple:
    return (
        random.choice(["Tech", "tech", "", 'Oil, "Gas"']),
        random.choice(["DE", "Österreich", ""]),
        random.choice(["Wide", "Narrow", ""]),
        random.choice(["STOCK", "STOCK", "STOCK ", "DERIVATIVE", "ETF", ""]),
    )


def _generate_instruments() -> list[tuple]:
    rows = [
        (instrument_id, *_generate_labels()) for instrument_id in KNOWN_INSTRUMENT_IDS
    ]
    return [
        (
            *row[:3],
            "Wide" if row[0] < 15 else row[3],
            "UNQUOTED" if row[0] == 22 else row[4],
        )
        for row in rows
    ]


def _prices() -> list[tuple]:
    days = [date(2019, 12, 20) + timedelta(offset) for offset in range(0, 390, 3)]
    # Adjacent instruments share most of their random shocks, which links them transitively into correlation clusters.
    shocks = [[random.gauss(0, 0.004) for _ in range(40)] for _ in days]
    rows = []
    for i, instrument_id in enumerate(
        [*range(3, 19), -3, 2**62, UNKNOWN_INSTRUMENT_IDS[0]]
    ):
        price = 10.0
        start = random.choice([0, 0, 30])
        end = random.choice([60, 200, 200])
        for day, day_shocks in list(zip(days, shocks))[start:end]:
            price *= 1 + (-1) ** i * sum(day_shocks[i : i + 8])
            if random.random() < 0.98:
                rows.append((f"{day:%Y%m%d}", round(price, 6), instrument_id))
    rows += [(f"{day:%Y%m%d}", random.choice([10] * 8 + [0, -1]), 1) for day in days]
    rows += [
        (
            f"{day:%Y%m%d}",
            10 if day.month > 3 or day.year > 2020 else random.randint(5, 900),
            2,
        )
        for day in days
    ]
    rows += [("20200315", 7, 19), ("20210110", 0, 20), ("20200104", 3, 20), ("", 5, 21)]
    return rows + [
        (date_str, 11, instrument_id)
        for instrument_id, date_str in enumerate(EDGE_CASE_DATES, start=5)
    ]


def _generate_fx_rates() -> list[tuple]:
    days = [date(2020, 1, 10) + timedelta(offset) for offset in range(0, 300, 11)]
    rows = [
        (str(day), "EUR", currency, round(random.uniform(0.5, 2), 8))
        for day in days
        for currency in ("USD", "GBP", "CAD")
    ]
    return rows + [
        ("2020-09-01", "USD", "JPY", 125),
        ("2020-02-30", "EUR", "USD", 9),
        ("latest", "EUR", "GBP", 3),
    ]


def _generate_feed(rows: list[tuple]) -> list[tuple]:
    """Add non-contiguous row IDs and out-of-order delivery dates, and set a few values to null."""
    random.shuffle(rows)
    return [
        (
            i**2 - 50,
            date(2020, 12, random.randint(1, 5)),
            *(None if random.random() < 0.03 else v for v in row),
        )
        for i, row in enumerate(rows)
    ]


def _generate_price_feed(prices: list[tuple]) -> list[tuple]:
    dates = [f"2020{month:02d}{day:02d}" for month in range(1, 13) for day in (2, 16)]
    dates += [*EDGE_CASE_DATES, "20210301", "2020-12-01"]
    instrument_ids = [1, 2, 3, 3, 21, 22, *LATE_INSTRUMENT_IDS, *UNKNOWN_INSTRUMENT_IDS]
    rows = [
        (
            random.choice(dates),
            random.choice([9, 10, 11, 0]),
            random.choice(instrument_ids),
        )
        for _ in range(300)
    ]
    return _generate_feed(
        rows
        + prices[:10]
        + [(day, 1, instrument_id) for day, _, instrument_id in prices[5:15]]
    )


def _generate_fx_responses() -> list[tuple]:
    days = [
        "2020-01-01",
        "2020-01-02",
        "2020-01-10",
        "2020-12-30",
        "2020-12-31",
        "2020-06-01T00",
        "2020-1",
        "",
    ]
    currencies = ["USD", "usd", "GBP", "CHF", "JPY", "TOOLONG", "", "€"]
    rates = [
        1.5,
        2,
        -3,
        1.2345678949,
        1e-7,
        1e10,
        "1.25",
        "1e2",
        " 1",
        "+1",
        "n/a",
        None,
        True,
        [1],
        {"rate": 1},
    ]

    def generate_body() -> str:
        sampled_days = random.sample(days, 3)
        data = {
            day: {
                currency: random.choice(rates)
                for currency in random.sample(currencies, 4)
            }
            for day in sampled_days
        }
        query = {
            "base_currency": random.choice(["EUR", "EUR", "USD", "eur", "", 5, None])
        }
        return json.dumps(
            {"query": query, "data": data}, indent=random.choice([None, 2])
        )

    bodies = [generate_body() for _ in range(30)] + [
        None,
        "",
        " ",
        "<html>busy</html>",
        "[]",
        "{}",
        generate_body()[:-5],
        generate_body() + " trailing",
        '{"error": {"status": 429}}',
        '{"data": {}}',
        '{"data": {"2020-05-05": {}}}',
        '{"data": {"2020-05-05": {"USD": 1}, "2020-05-06": null}}',
        '{"query": 1, "data": {"2020-05-04": {}, "2020-05-05": {"USD": 1, "USD": 2}}}',
        '{"data": 1, "data": {"2020-05-07": {"GBP": 1}, "2020-05-07": {"CHF": 2}}}',
    ]
    random.shuffle(bodies)
    return [
        (3 * i, datetime(2020, 1, 1, tzinfo=UTC), body) for i, body in enumerate(bodies)
    ]


def _generate_csv_lines() -> list[tuple]:
    header = ",".join(TRADES.columns)

    def generate_trade_lines(count: int, instrument_ids: list[int]) -> list[str]:
        records = (_generate_trade(instrument_ids) for _ in range(count))
        return [
            ",".join(
                "" if value is None else str(value).rstrip("\n") for value in record
            )
            for record in records
        ]

    files = {
        "01 a+b%20/instruments.csv": [
            ",".join(INSTRUMENTS.columns),
            '1,"Oil, ""Gas""",DE,,STOCK',
            "1,x,y,z,ETF",
        ],
        "01 a+b%20/prices.csv": [
            '"instrument_id","price","date","price"',
            '"1"," 1.5e1 ","20200102","9"',
            "",
            "1,2,,",
        ],
        "01 a+b%20/trades.csv": [
            header,
            *generate_trade_lines(30, [1]),
            "5,noon,BUY,1,1,1",
            "5,noon,BUY,1,1,90",
        ],
        "02/Zürich/instruments.csv": [
            "instrument_type,instrument_id",
            "ETF,+2",
            " bond ,003",
        ],
        "02/Zürich/prices.csv": ["date,price,instrument_id"],
        "02/Zürich/trades.csv": [
            header,
            *generate_trade_lines(30, [1, 2, 3]),
            "6,noon,BUY,1,1,4",
            "7,noon,BUY,,1,1",
        ],
        "03/instruments.csv": [
            ",".join(INSTRUMENTS.columns),
            "4,a,b,c,FUND",
            ",a,b,c,d",
            "5.0,a,b,c,d",
            "6,a,b",
        ],
        "03/prices.csv": [
            "date,price,instrument_id",
            "2020-01-02,1,2",
            "20200103,.0000005,2",
            "20200104,5.,3",
            "20200105,NaN,2",
            '20200106,"12,50",2',
            "20200107,999999999999.9999995,2",
            "20200108,1,9223372036854775808",
            "20200109,1,90",
            "123456789, ,x",
        ],
        "03/trades.csv": [
            header,
            *generate_trade_lines(40, [1, 4, 6]),
            header,
            '8,a"b,BUY,1,1,1',
            '8,"a"b,BUY,1,1,1',
            '8,"a',
            " ",
        ],
        "_hidden/prices.csv": ['date,"price"x,instrument_id', "20200110,1,1"],
        "../notes.txt": ["not data", "1,2,3"],
        "old_trades.csv": [header, *generate_trade_lines(3, [1])],
        "trades.csv": ["customer_id,Price,,Price", "1,2,3,4"],
    }
    rows = [
        (file_name, 2 * i + 5, line)
        for file_name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    random.shuffle(rows)
    return rows


def _generate_dataset() -> dict:
    instruments = _generate_instruments()
    prices = _prices()
    trades = _generate_trades()
    labels = [_generate_labels() for _ in range(3)]
    instrument_updates = [
        (random.choice([1, 2, 3, *LATE_INSTRUMENT_IDS]), *random.choice(labels))
        for _ in range(30)
    ]
    feed_trades = [
        _generate_trade(
            [1, 1, 2, 3, 5, 22, *LATE_INSTRUMENT_IDS, UNKNOWN_INSTRUMENT_IDS[0]]
        )
        for _ in range(400)
    ]
    feed_trades += [
        (
            OMNIBUS_CUSTOMER_ID,
            None,
            random.choice(["BUY", "SELL"]),
            random.randint(1, 9),
            10,
            2,
        )
        for _ in range(120)
    ]
    currency_by_digit = {
        "0": "USD",
        "1": "GBP",
        "2": "JPY",
        "4": "EUR",
        "7": "CAD",
        "8": "USD",
        "x": "USD",
    }
    return {
        INSTRUMENTS: instruments,
        PRICES: prices,
        TRADES: trades,
        CURRENCIES: _generate_fx_rates(),
        PREFIXES: [*currency_by_digit.items(), ("7", "CAD"), ("7", "GBP")],
        INSTRUMENT_FEED: _generate_feed(instruments[:5] + instrument_updates),
        PRICE_FEED: _generate_price_feed(prices),
        TRADE_FEED: _generate_feed(
            feed_trades + feed_trades[:60] + random.sample(trades, 60)
        ),
        FX_RESPONSES: _generate_fx_responses(),
        CSV_LINES: _generate_csv_lines(),
    }


EDGE_CASE_DATASET = _generate_dataset()
