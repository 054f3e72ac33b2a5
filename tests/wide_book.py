"""Synthetic test dataset: a year of prices, many single-holding accounts, and one account holding every instrument."""

import random
from datetime import date, timedelta
from pathlib import Path

from brokerbook.tables import INSTRUMENTS, PRICES, TRADES
from tests.building import write_dataset

N_CUSTOMERS = 2000
INSTRUMENT_IDS = range(12)
N_TRADES = N_CUSTOMERS + len(INSTRUMENT_IDS)
# Use 31-day blocks and Arrow batches small enough that one account's holdings span multiple batches.
SMALL_BLOCKS_CONF = {
    "spark.brokerbook.blockBytes": 3000,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}


def write_wide_dataset(output_dir: Path) -> str:
    rng = random.Random(0)
    days = [date(2020, 1, 1) + timedelta(n) for n in range(366)]
    price_keys = [
        (day, i) for day in days for i in INSTRUMENT_IDS if rng.random() < 0.3
    ]
    holdings = [
        *((n, rng.choice(INSTRUMENT_IDS)) for n in range(N_CUSTOMERS)),
        *((-1, i) for i in INSTRUMENT_IDS),
    ]
    tables = {
        INSTRUMENTS: [
            (i, f"sector {i % 2}", f"country {i % 3}", "", f"type {i % 5}")
            for i in INSTRUMENT_IDS[1:]
        ],
        PRICES: [(f"{day:%Y%m%d}", rng.randint(90, 110), i) for day, i in price_keys],
        TRADES: [
            (n, f"{rng.choice(days[:20])} 10:00:00", "BUY", rng.randint(1, 9), 100, i)
            for n, i in holdings
        ],
    }
    return write_dataset(output_dir, tables)
