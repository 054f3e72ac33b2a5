"""Shared types and DDL fragments for expected schemas, defined independently of the library's own schemas."""

AMOUNT = "decimal(18,6)"
RATE = "decimal(18,8)"
QUANTITY = "decimal(28,6)"
MONEY = "decimal(38,12)"
POSITION_KEY_DDL = "customer_id long, instrument_id long"
CASH_DDL = f"total_buys {MONEY}, total_sells {MONEY}"
TOTALS_DDL = f"qty_buys {QUANTITY}, qty_sells {QUANTITY}, {CASH_DDL}"
RESULTS_DDL = f"current_value {MONEY}, return {MONEY}, roi double"
EXECUTION_DDL = f"direction string, execution_size {AMOUNT}, execution_price {AMOUNT}"
TRADE_DDL = (
    f"customer_id long, execution_time string, {EXECUTION_DDL}, instrument_id long"
)
LABELS_DDL = (
    "sector_name string, country_name string, index_name string, instrument_type string"
)
