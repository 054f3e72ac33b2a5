"""Table definitions for the brokerage dataset: columns, primary keys and constraints."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from brokerbook.functions.dates import compact_date, leading_date
from brokerbook.functions.money import AMOUNT, RATE

ID = LongType()
TEXT = StringType()

# Default reporting period, used when the caller does not specify one.
FIRST_DAY = date(2020, 1, 2)
LAST_DAY = date(2020, 12, 30)


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints. These are enforced by the loaders, not by Parquet.

    Large tables are partitioned by the month of `day`, which is derived from the key and is null if unparseable.
    """

    name: str
    types: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    optional: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    needs_known_instrument: bool = False
    day: Callable[[], Column] | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def required(self) -> list[str]:
        return [name for name in self.types if name not in self.optional]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        return spark.range(0).select().to(self.schema)


LABEL_COLUMNS = ("sector_name", "country_name", "index_name", "instrument_type")
POSITION_KEY = ("customer_id", "instrument_id")

INSTRUMENTS = Table(
    "instruments",
    {"instrument_id": ID, **dict.fromkeys(LABEL_COLUMNS, TEXT)},
    key=("instrument_id",),
)

PRICES = Table(
    "prices",
    {"date": TEXT, "price": AMOUNT, "instrument_id": ID},
    key=("date", "instrument_id"),
    max_lengths={"date": 8},
    needs_known_instrument=True,
    day=lambda: compact_date(F.col("date")),
)

TRADES = Table(
    "trades",
    {
        "customer_id": ID,
        "execution_time": TEXT,
        "direction": TEXT,
        "execution_size": AMOUNT,
        "execution_price": AMOUNT,
        "instrument_id": ID,
    },
    key=("customer_id", "execution_time"),
    optional=("execution_time",),
    needs_known_instrument=True,
    day=lambda: leading_date(F.col("execution_time")),
)

CURRENCIES = Table(
    "currencies",
    {"date": TEXT, "base_currency": TEXT, "currency": TEXT, "price": RATE},
    key=("date", "currency"),
    max_lengths={"date": 10, "base_currency": 5, "currency": 5},
)

# Despite its name, this table maps the last digit of a customer ID to the customer's preferred currency.
PREFIXES = Table(
    "prefixes",
    {"last_digit": TEXT, "currency": TEXT},
    max_lengths={"last_digit": 1, "currency": 5},
)

# In load order: prices and trades have a foreign key to instruments.
MARKET_TABLES = (INSTRUMENTS, PRICES, TRADES)
STORED_TABLES = (*MARKET_TABLES, CURRENCIES, PREFIXES)


def _build_feed_table(name: str, target: Table) -> Table:
    types = {"row_id": ID, "delivered_on": DateType(), **target.types}
    return Table(name, types, key=("row_id",), optional=tuple(target.types))


# Staging tables for parsed but unvalidated feed records; row_id is the arrival order.
INSTRUMENT_FEED = _build_feed_table("instrument_feed", INSTRUMENTS)
PRICE_FEED = _build_feed_table("price_feed", PRICES)
TRADE_FEED = _build_feed_table("trade_feed", TRADES)
FEED_BY_TABLE = {INSTRUMENTS: INSTRUMENT_FEED, PRICES: PRICE_FEED, TRADES: TRADE_FEED}

# Raw input archives: FX rate API responses and lines from CSV exports.
FX_RESPONSES = Table(
    "fx_responses",
    {"response_id": ID, "fetched_at": TimestampType(), "body": TEXT},
    key=("response_id",),
    optional=("body",),
)
CSV_LINES = Table(
    "csv_lines",
    {"file_name": TEXT, "line_no": ID, "line_text": TEXT},
    key=("file_name", "line_no"),
)
