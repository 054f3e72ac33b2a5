"""End-to-end tests from raw files to the report, using a small synthetic export and hand-calculated expected values."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from brokerbook.cli import main
from brokerbook.sources.store import STORE_ENV_VAR, Store
from brokerbook.tables import MARKET_TABLES, STORED_TABLES
from tests.building import settings, write_files
from tests.comparing import assert_rows
from tests.crashing import Crash, crash_before_commit

VALID_TRADES_CSV = """customer_id,execution_time,direction,execution_size,execution_price,instrument_id
11,2020-01-02 09:00:00,BUY,10,10,1
11,2020-02-03 09:00:00,SELL,4,11,1
11,2020-02-03 09:00:00,BUY,100,1,2
11,2020-03-02 09:00:00,BUY,0.5,40,3
22,2020-01-02 09:00:00,BUY,1,10,1
22,2020-01-03 09:00:00,SELL,2,10,1
22,2020-01-06 09:00:00,SELL,5,18,2
22,2020-01-07 09:00:00,BUY,5,15,2
33,2020-01-02 09:00:00,BUY,1,10,1
33,2020-01-03 09:00:00,BUY,2,10,4
33,2020-01-06 09:00:00,BUY,1,100,5
44,2020-01-02 09:00:00,buy,3,10,1
55,,BUY,3,9,1
55,,BUY,7,9,1
"""
INVALID_TRADES_CSV = """66,2020-01-02 09:00:00,BUY,,,1
66,2020-01-03 09:00:00,BUY,1,1,900
66,2020-01-06 09:00:00,BUY,1,1,
"""
FILES = {
    "export/instruments.csv": """instrument_id,sector_name,country_name,index_name,instrument_type
1,Tech,US,IDX_A,STOCK
2,Energy,DE,IDX_B,STOCK
3,,IE,IDX_A,ETF
4,Health,FR,IDX_B,STOCK
5,Gov,DE,,BOND
1,Other,GB,IDX_C,ETF
""",
    "export/prices.csv": """date,price,instrument_id
20201230,12,1
20200102,10,1
20201230,99,1
20201229,20,2
20201230,50,3
""",
    "export/trades.csv": VALID_TRADES_CSV + INVALID_TRADES_CSV,
    "responses/rates.json": """{"query": {"note": "ignored", "n": 1},
 "data": {"2020-12-29": {"USD": 1.2, "GBP": 0.9}, "2020-12-30": {"USD": 1.25}, "2020-12-31": {"USD": 9}}}""",
    "prefixes.csv": "last_digit,currency\n1,USD\n2,GBP\n3,USD\n4,CHF\n",
}

USD = ("USD", Decimal("1.25"))
GBP = ("GBP", Decimal("0.9"))
EXPECTED_REPORT = [
    (11, "ETF", Decimal("0.5"), 0, 20, 0, 25, 5, 25.0, *USD, 31.25),
    (11, "STOCK", 10, 4, 100, 44, 72, 16, 16.0, *USD, 90.0),
    (22, "STOCK", 5, 5, 75, 90, 0, 15, 20.0, *GBP, 0.0),
    (33, "BOND", 1, 0, 100, 0, None, None, None, *USD, None),
    (33, "STOCK", 3, 0, 30, 0, 12, -18, -60.0, *USD, 15.0),
    (44, "STOCK", 0, 0, 0, 0, 0, 0, None, "CHF", None, None),
    (55, "STOCK", 3, 0, 27, 0, 36, 9, 100 / 3, None, None, None),
]


@pytest.fixture
def raw(tmp_path) -> Path:
    return Path(write_files(tmp_path / "raw", FILES))


def test_rerun_completes_pipeline_after_crash_between_stages(
    spark, raw, folder, monkeypatch
):
    monkeypatch.setenv(STORE_ENV_VAR, (folder / "store").path)
    input_paths = [str(raw / name) for name in ("export", "responses", "prefixes.csv")]
    command = ["load-and-report", *input_paths, (folder / "report").path]

    with crash_before_commit("trades.parquet/batch="), pytest.raises(Crash):
        main(command)
    assert main(command) == 0

    assert_rows(spark.read.parquet((folder / "report").path), EXPECTED_REPORT)
    assert [Store.at(spark).read(table).count() for table in STORED_TABLES] == [
        5,
        4,
        12,
        3,
        4,
    ]


def test_strict_load_reports_invalid_line_and_succeeds_after_fix(raw, folder, caplog):
    store = Store(folder / "store")
    command = ["load-csv", str(raw / "export"), "--strict", "--store", store.root.path]

    assert main(command) == 1
    assert "trades.csv, line 16: missing_execution_size" in caplog.text
    assert [store.read(table).count() for table in MARKET_TABLES] == [5, 4, 0]

    write_files(raw, {"export/trades.csv": VALID_TRADES_CSV})
    assert main(command) == 0
    assert [store.read(table).count() for table in MARKET_TABLES] == [5, 4, 12]
