"""Reference SQL queries for the expected output of each ingest job."""

from brokerbook.ingest.publishing import PUBLISHED_TABLES
from brokerbook.plans.portfolio.sql import PORTFOLIO_REPORT_FX_SQL, PORTFOLIO_REPORT_SQL
from brokerbook.plans.sql import CSV_RECORDS, RESPONSE_RATES, TRADE_COLUMNS, VALID_FEEDS
from brokerbook.tables import STORED_TABLES, TEXT

_LABEL_COLUMNS = "sector_name, country_name, index_name, instrument_type"

# Per-table deduplication key for a relation that combines instruments, prices and trades.
_KEY = "table_name, if(table_name = 'trades', customer_id, instrument_id), coalesce(date, execution_time)"

_LOADED_CSV = f"""{CSV_RECORDS},
checked_records AS (
    SELECT *, faulty OR instrument_id NOT IN (
        SELECT instrument_id FROM csv_records WHERE table_name = 'instruments' AND NOT faulty) AS rejected
    FROM csv_records
),
loaded AS (
    SELECT * FROM checked_records WHERE NOT rejected
    QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY file_name, line_no) = 1
)"""

LOAD_MARKET_DATA_SQL = f"""
WITH {_LOADED_CSV}
SELECT table_name, count(j.line_no) AS n_read, count(*) FILTER (j.rejected) AS n_rejected,
       n_read - n_rejected - count(l.rejected) AS n_skipped, count(l.rejected) AS n_inserted, n_inserted AS n_stored,
       sum(coalesce(l.price, l.execution_size::DECIMAL(38,6) * l.execution_price)) AS control_total
FROM csv_layouts LEFT JOIN checked_records j USING (table_name)
LEFT JOIN loaded l USING (table_name, file_name, line_no)
GROUP BY table_name"""

LOAD_MARKET_DATA_STRICT_SQL = f"""
WITH {CSV_RECORDS},
firsts AS (SELECT * FROM csv_records QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY file_name, line_no) = 1),
bad AS (
    SELECT file_name, line_no FROM csv_records WHERE faulty
    UNION ALL
    SELECT file_name, line_no FROM firsts r WHERE table_name <> 'instruments' AND NOT EXISTS (
        FROM firsts i
        WHERE i.table_name = 'instruments' AND i.instrument_id = r.instrument_id AND i.file_name < r.file_name)
),
stop AS (SELECT min(file_name) AS failed_file, first(line_no ORDER BY file_name, line_no) AS failed_line FROM bad)
SELECT file_name,
       CASE WHEN file_name > failed_file THEN 'not_run' WHEN file_name = failed_file THEN 'failed' ELSE 'loaded' END
           AS status,
       CASE WHEN status = 'failed' THEN failed_line END AS first_bad_line,
       if(status = 'loaded', (SELECT count(*) FROM firsts f WHERE f.file_name = csv_files.file_name), 0) AS n_inserted
FROM csv_files, stop"""

LOAD_FX_RATES_SQL = f"""
WITH {RESPONSE_RATES}
SELECT * FROM currencies UNION ALL SELECT * FROM first_rates ANTI JOIN currencies USING (date, currency)"""

FILES_TO_REPORT_SQL = f"""
WITH {_LOADED_CSV}, {RESPONSE_RATES},
instruments AS (SELECT instrument_id, {_LABEL_COLUMNS} FROM loaded WHERE table_name = 'instruments'),
prices AS (SELECT date, price, instrument_id FROM loaded WHERE table_name = 'prices'),
trades AS (SELECT {TRADE_COLUMNS} FROM loaded WHERE table_name = 'trades'),
currencies AS (FROM first_rates)
SELECT * FROM ({PORTFOLIO_REPORT_FX_SQL})"""

LOAD_INSTRUMENTS_SQL = f"""
WITH {VALID_FEEDS}
SELECT * FROM instruments
UNION ALL
SELECT instrument_id, {_LABEL_COLUMNS} FROM valid_instruments ANTI JOIN instruments USING (instrument_id)
QUALIFY row_id = min(row_id) OVER (PARTITION BY instrument_id)"""

LOAD_PRICES_SQL = f"""
WITH {VALID_FEEDS} SELECT * FROM prices UNION ALL SELECT date, price, instrument_id FROM inserted_prices"""

LOAD_TRADES_SQL = f"WITH {VALID_FEEDS} SELECT * FROM trades UNION ALL SELECT {TRADE_COLUMNS} FROM inserted_trades"

RESUME_TRADE_LOAD_SQL = LOAD_TRADES_SQL

LOAD_TRADES_FULL_KEY_SQL = f"""
WITH {VALID_FEEDS}
SELECT min(row_id) AS row_id, {TRADE_COLUMNS} FROM (FROM valid_trades UNION ALL BY NAME FROM trades)
GROUP BY ALL HAVING count(row_id) = count(*)"""

QUARANTINE_TRADES_SQL = f"""
SELECT row_id, {TRADE_COLUMNS},
       concat_ws(',', if(customer_id IS NULL, 'missing_customer_id', NULL),
                      if(direction IS NULL, 'missing_direction', NULL),
                      if(execution_size IS NULL, 'missing_execution_size', NULL),
                      if(execution_price IS NULL, 'missing_execution_price', NULL),
                      CASE WHEN instrument_id IS NULL THEN 'missing_instrument_id'
                           WHEN instrument_type IS NULL THEN 'unknown_instrument' END) AS reasons
FROM trade_feed LEFT JOIN instruments USING (instrument_id) WHERE reasons <> ''"""

CREATE_STORE_SQL = "\nUNION ALL".join(
    f"""
SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
       count(*) FILTER (text = '') AS n_empty, count(DISTINCT {name}) AS n_distinct,
       max(length(text))::INT AS max_length
FROM (SELECT {name}, {name if data_type == TEXT else "NULL::VARCHAR"} AS text FROM {table.name})"""
    for table in STORED_TABLES
    for name, data_type in table.types.items()
)

LOAD_DAILY_DELIVERIES_SQL = f"""
WITH {VALID_FEEDS},
arrivals AS (
    SELECT instrument_id, min(coalesce(delivered_on, '-infinity')) AS known_from
    FROM (FROM valid_instruments UNION ALL BY NAME FROM instruments) GROUP BY ALL
),
everything AS (
    SELECT 'instruments' AS table_name, *, row_id NOT IN (SELECT row_id FROM valid_instruments) AS incomplete
    FROM instrument_feed
    UNION ALL BY NAME
    SELECT 'prices' AS table_name, *, price IS NULL OR coalesce(length(date) > 8, true) AS incomplete FROM price_feed
    UNION ALL BY NAME
    SELECT 'trades' AS table_name, *,
           customer_id IS NULL OR direction IS NULL OR execution_size IS NULL OR execution_price IS NULL AS incomplete
    FROM trade_feed
    UNION ALL BY NAME SELECT 'instruments' AS table_name, * FROM instruments
    UNION ALL BY NAME SELECT 'prices' AS table_name, * FROM prices
    UNION ALL BY NAME SELECT 'trades' AS table_name, * FROM trades
),
checked AS (
    SELECT *, row_id IS NOT NULL AND (incomplete OR coalesce(delivered_on < known_from, true)) AS rejected
    FROM everything LEFT JOIN arrivals USING (instrument_id)
),
decided AS (
    SELECT *, NOT rejected AND (
        row_id IS NULL OR (table_name = 'trades' AND execution_time IS NULL)
        OR row_number() OVER (PARTITION BY rejected, {_KEY} ORDER BY delivered_on NULLS FIRST, row_id) = 1) AS kept
    FROM checked
)
SELECT delivered_on, table_name, count(*) AS n_read, count(*) FILTER (rejected) AS n_rejected,
       count(*) FILTER (NOT rejected AND NOT kept) AS n_skipped, count(*) FILTER (kept) AS n_inserted,
       (sum(n_inserted) OVER (PARTITION BY table_name ORDER BY delivered_on NULLS FIRST))::BIGINT AS n_stored
FROM decided GROUP BY delivered_on, table_name QUALIFY delivered_on IS NOT NULL"""

DATABASE_LOAD_TRADES_SQL = f"""
WITH {VALID_FEEDS}
SELECT {TRADE_COLUMNS} FROM valid_trades
QUALIFY execution_time IS NULL OR row_id = min(row_id) OVER (PARTITION BY customer_id, execution_time)"""

REFRESH_PORTFOLIO_REPORT_SQL = f"""
WITH all_trades AS ({LOAD_TRADES_SQL}), all_prices AS ({LOAD_PRICES_SQL})
SELECT * FROM (WITH trades AS (FROM all_trades), prices AS (FROM all_prices) SELECT * FROM ({PORTFOLIO_REPORT_SQL}))"""

UPSERT_PRICES_SQL = f"""
WITH {VALID_FEEDS},
delivered AS (SELECT date, instrument_id, arg_max(price, row_id) AS new_price FROM valid_prices GROUP BY ALL)
SELECT date, instrument_id, coalesce(new_price, prices.price) AS price, prices.price AS old_price,
       CASE WHEN old_price IS NULL THEN 'inserted' WHEN new_price <> old_price THEN 'updated' ELSE 'unchanged' END
           AS outcome
FROM prices FULL JOIN delivered USING (date, instrument_id)"""

INSTRUMENT_HISTORY_SQL = f"""
WITH {VALID_FEEDS},
states AS (
    SELECT instrument_id, {_LABEL_COLUMNS}, NULL::DATE AS valid_from FROM instruments
    UNION ALL
    SELECT instrument_id, {_LABEL_COLUMNS}, delivered_on FROM valid_instruments
    QUALIFY row_id = max(row_id) OVER (PARTITION BY instrument_id, delivered_on)
),
changes AS (
    SELECT * FROM states WINDOW history AS (PARTITION BY instrument_id ORDER BY valid_from NULLS FIRST)
    QUALIFY [{_LABEL_COLUMNS}] IS DISTINCT FROM lag([{_LABEL_COLUMNS}]) OVER history
)
SELECT instrument_id, (row_number() OVER history)::INT AS version_no, {_LABEL_COLUMNS}, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY instrument_id ORDER BY valid_from NULLS FIRST)"""

REPLAY_QUARANTINED_TRADES_SQL = f"""
WITH {VALID_FEEDS},
waiting AS (
    SELECT *, instrument_id IN (SELECT instrument_id FROM valid_instruments) AS known
    FROM ({QUARANTINE_TRADES_SQL}) WHERE reasons = 'unknown_instrument'
),
taken AS (SELECT DISTINCT customer_id, execution_time, true AS is_taken FROM ({LOAD_TRADES_SQL}))
SELECT row_id, customer_id, execution_time, instrument_id,
       CASE WHEN NOT known THEN 'still_unknown'
            WHEN execution_time IS NULL THEN 'inserted'
            WHEN is_taken OR row_id > min(row_id) OVER (PARTITION BY known, customer_id, execution_time) THEN 'skipped'
            ELSE 'inserted' END AS outcome
FROM waiting LEFT JOIN taken USING (customer_id, execution_time)"""

_PUBLISHED_TOTALS = f"""
SELECT table_name, count(is_row) AS n_rows, n_rows AS n_file_rows, sum(amount) AS control_total
FROM unnest({list(PUBLISHED_TABLES)}) names(table_name) LEFT JOIN (
    SELECT 'instruments' AS table_name, true AS is_row, NULL::DECIMAL(38,12) AS amount FROM instruments
    UNION ALL SELECT 'prefixes', true, NULL FROM prefixes
    UNION ALL SELECT 'prices', true, price FROM prices
    UNION ALL SELECT 'currencies', true, price FROM currencies
    UNION ALL SELECT 'trades', true, execution_size::DECIMAL(38,6) * execution_price FROM trades
    UNION ALL SELECT 'portfolio_report', true, "return" FROM ({PORTFOLIO_REPORT_SQL})
    UNION ALL SELECT 'portfolio_report_fx', true, currency_usd_price FROM ({PORTFOLIO_REPORT_FX_SQL})
) USING (table_name) GROUP BY table_name"""

PUBLISH_STORE_SQL = f"""
WITH all_instruments AS ({LOAD_INSTRUMENTS_SQL}),
all_prices AS (WITH instruments AS (FROM all_instruments) FROM ({LOAD_PRICES_SQL})),
all_trades AS (WITH instruments AS (FROM all_instruments) FROM ({LOAD_TRADES_SQL})),
all_rates AS ({LOAD_FX_RATES_SQL})
SELECT 1 AS stage, * FROM ({_PUBLISHED_TOTALS})
UNION ALL
SELECT unnest([2, 3]), * FROM (
    WITH instruments AS (FROM all_instruments), prices AS (FROM all_prices), trades AS (FROM all_trades),
         currencies AS (FROM all_rates)
    FROM ({_PUBLISHED_TOTALS})
)"""
