"""Reference SQL queries for the data quality checks."""

from brokerbook.plans.portfolio.sql import POSITIONS
from brokerbook.plans.sql import (
    CSV_RECORDS,
    LATEST_PRICES,
    PRICED_TRADES,
    QUOTES,
    RESPONSE_RATES,
    TRADE_COLUMNS,
    VALID_FEEDS,
)
from brokerbook.tables import STORED_TABLES, Table

READ_INSTRUMENT_FILES_SQL = f"""
WITH {CSV_RECORDS}
SELECT file_name, line_no, instrument_id, sector_name, country_name, index_name, instrument_type, malformed
FROM csv_records WHERE table_name = 'instruments'"""

READ_PRICE_FILES_SQL = f"""
WITH {CSV_RECORDS}
SELECT file_name, line_no, date, price, instrument_id, malformed FROM csv_records WHERE table_name = 'prices'"""

READ_TRADE_FILES_SQL = f"""
WITH {CSV_RECORDS} SELECT file_name, line_no, {TRADE_COLUMNS}, malformed FROM csv_records WHERE table_name = 'trades'"""

CSV_FILE_AUDIT_SQL = f"""
WITH {CSV_RECORDS},
counts AS (
    SELECT file_name, count(*) AS records, count(*) FILTER (malformed) AS malformed FROM shaped_lines GROUP BY file_name
)
SELECT file_name, table_name, coalesce(records, 0) AS n_records, coalesce(malformed, 0) AS n_malformed,
       coalesce(list_aggregate(list_sort([name FOR name IN expected IF NOT list_contains(coalesce(names, []), name)]),
                               'string_agg', ','), '') AS missing_columns,
       coalesce(list_aggregate(list_sort(list_distinct([name FOR name IN names IF NOT list_contains(expected, name)])),
                               'string_agg', ','), '') AS extra_columns
FROM csv_files LEFT JOIN counts USING (file_name)"""

CSV_PARSE_ERRORS_SQL = f"""
WITH {CSV_RECORDS}
SELECT file_name, line_no, column_name, fault, cell FROM csv_cells WHERE fault IS NOT NULL
UNION ALL
SELECT file_name, line_no, '', 'malformed', line_text FROM shaped_lines WHERE malformed"""

FLATTEN_FX_RESPONSES_SQL = f"WITH {RESPONSE_RATES} SELECT * FROM response_rates"

FX_RESPONSE_AUDIT_SQL = f"""
WITH {RESPONSE_RATES},
bases AS (
    SELECT response_id, last(CASE WHEN q.type = 'VARCHAR' THEN q.value ->> '$' END ORDER BY q.id) AS stated_base
    FROM document_members m, json_each(m.value) q WHERE m.key = 'query' AND q.key = 'base_currency' GROUP BY ALL
),
coverage AS (
    SELECT response_id, count(*) AS dates, min(date) AS first_date, max(date) AS last_date
    FROM response_days GROUP BY ALL
),
ok AS (
    SELECT * FROM (SELECT response_id, count(*) AS rates FROM response_rates GROUP BY ALL)
    JOIN coverage USING (response_id) LEFT JOIN bases USING (response_id)
)
SELECT response_id,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body'
            WHEN response_id NOT IN (SELECT response_id FROM documents) THEN 'not_json'
            WHEN response_id NOT IN (FROM usable_responses) THEN 'no_data'
            WHEN rates IS NULL THEN 'empty' ELSE 'ok' END AS status,
       coalesce(dates, 0) AS n_dates, coalesce(rates, 0) AS n_rates, first_date, last_date, stated_base,
       coalesce(stated_base <> 'EUR', false) AS wrong_base
FROM fx_responses LEFT JOIN ok USING (response_id)"""

FEED_CONSTRAINT_REPORT_SQL = """
WITH nulls AS (
    SELECT 'instrument_feed' AS feed, row_id, COLUMNS(* EXCLUDE (row_id, delivered_on)) IS NULL FROM instrument_feed
    UNION ALL BY NAME
    SELECT 'price_feed' AS feed, row_id, COLUMNS(* EXCLUDE (row_id, delivered_on)) IS NULL FROM price_feed
    UNION ALL BY NAME
    SELECT 'trade_feed' AS feed, row_id, COLUMNS(* EXCLUDE (row_id, delivered_on)) IS NULL FROM trade_feed
),
outcomes AS (
    SELECT feed, column_name, 'required' AS rule, row_id, failed
    FROM (UNPIVOT nulls ON COLUMNS(* EXCLUDE (feed, row_id)) INTO NAME column_name VALUE failed)
    UNION ALL
    SELECT 'price_feed', 'date', 'max_length', row_id, length(date) > 8 FROM price_feed
    UNION ALL
    SELECT feed, 'instrument_id', 'reference', row_id, id IS NOT NULL AND instrument_id IS NULL
    FROM (
        SELECT 'price_feed' AS feed, row_id, instrument_id AS id FROM price_feed
        UNION ALL
        SELECT 'trade_feed', row_id, instrument_id FROM trade_feed
    ) LEFT JOIN instruments ON id = instrument_id
),
checks(feed, rule, column_names) AS (
    VALUES ('instrument_feed', 'required',
            ['instrument_id', 'sector_name', 'country_name', 'index_name', 'instrument_type']),
           ('price_feed', 'required', ['date', 'price', 'instrument_id']),
           ('price_feed', 'max_length', ['date']),
           ('price_feed', 'reference', ['instrument_id']),
           ('trade_feed', 'required',
            ['customer_id', 'direction', 'execution_size', 'execution_price', 'instrument_id']),
           ('trade_feed', 'reference', ['instrument_id'])
)
SELECT feed, column_name, rule, count(row_id) AS n_rows, count(*) FILTER (failed) AS n_failed,
       min(row_id) FILTER (failed) AS first_row_id
FROM (SELECT *, unnest(column_names) AS column_name FROM checks) LEFT JOIN outcomes USING (feed, column_name, rule)
GROUP BY ALL"""

REPEATED_FEED_KEYS_SQL = """
WITH keyed AS (
    SELECT 'instrument_feed' AS feed, instrument_id AS key_id, '' AS key_text, row_id,
           json_array(sector_name, country_name, index_name, instrument_type) AS version
    FROM instrument_feed
    UNION ALL
    SELECT 'price_feed', instrument_id, date, row_id, json_array(price::VARCHAR) FROM price_feed
    UNION ALL
    SELECT 'trade_feed', customer_id, execution_time, row_id,
           json_array(direction, execution_size::VARCHAR, execution_price::VARCHAR, instrument_id)
    FROM trade_feed
)
SELECT feed, key_id, key_text, count(*) AS n_rows, count(DISTINCT version) AS n_versions,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM keyed WHERE key_id IS NOT NULL AND key_text IS NOT NULL GROUP BY ALL HAVING n_rows > 1"""

ORPHAN_INSTRUMENTS_SQL = f"""
WITH {VALID_FEEDS},
mentions AS (SELECT *, true AS is_trade FROM trade_feed UNION ALL BY NAME SELECT *, false AS is_trade FROM price_feed)
SELECT instrument_id, count(*) FILTER (is_trade) AS n_trades, count(*) FILTER (NOT is_trade) AS n_prices,
       count(DISTINCT customer_id) AS n_customers, min(delivered_on) AS first_seen,
       (SELECT min(v.delivered_on) FROM valid_instruments v WHERE v.instrument_id = m.instrument_id) AS announced_on
FROM mentions m ANTI JOIN instruments USING (instrument_id) WHERE instrument_id IS NOT NULL GROUP BY instrument_id"""

LOST_TRADES_SQL = f"""
WITH {VALID_FEEDS},
kept AS (SELECT *, 'store' AS lost_to FROM trades UNION ALL SELECT {TRADE_COLUMNS}, 'feed' FROM inserted_trades)
SELECT v.*, lost_to, if(bool_or(v.instrument_id = kept.instrument_id), 'changed_values', 'other_instrument') AS kind
FROM (FROM valid_trades ANTI JOIN kept USING ({TRADE_COLUMNS})) v JOIN kept USING (customer_id, execution_time)
GROUP BY ALL"""

NORMALIZE_EXECUTION_TIMES_SQL = rf"""
WITH parts AS (
    SELECT *, regexp_extract(
        regexp_replace(execution_time, '^(\d\d)\.(\d\d)\.(\d{{4}})( \d\d:\d\d:\d\d)$', '\3-\2-\1\4'),
        '^(\d{{4}}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,6}})?)(?:Z|([+-])(\d\d:[0-5]\d))?$',
        ['local', 'sign', 'shift']) AS part
    FROM trades
)
SELECT {TRADE_COLUMNS},
       CASE WHEN part.local NOT LIKE '0000%' AND part.shift <= '18:00' THEN
           TRY_CAST(part.local AS TIMESTAMP)
           - if(part.sign = '-', -1, 1) * coalesce(TRY_CAST(part.shift || ':00' AS INTERVAL), INTERVAL 0 HOUR)
       END AS executed_at,
       CASE WHEN executed_at IS NOT NULL THEN 'ok' WHEN execution_time <> '' THEN 'unreadable' ELSE 'missing' END
           AS time_status
FROM parts"""

_DUPLICATE_TRADE_KEY = (
    "customer_id, instrument_id, direction, execution_size, execution_price"
)

NEAR_DUPLICATE_TRADES_SQL = f"""
WITH {PRICED_TRADES},
pauses AS (
    SELECT *, executed_at - lag(executed_at) OVER (PARTITION BY {_DUPLICATE_TRADE_KEY} ORDER BY executed_at) AS pause
    FROM priced_trades WHERE executed_at IS NOT NULL
),
numbered AS (
    SELECT *,
           count(*) FILTER (pause > INTERVAL 1 SECOND) OVER (PARTITION BY {_DUPLICATE_TRADE_KEY} ORDER BY executed_at) AS burst
    FROM pauses
)
SELECT {_DUPLICATE_TRADE_KEY}, min(executed_at) AS first_time, max(executed_at) AS last_time, count(*) AS n_trades
FROM numbered GROUP BY {_DUPLICATE_TRADE_KEY}, burst HAVING n_trades > 1"""

OFF_MARKET_TRADES_SQL = f"""
WITH {PRICED_TRADES}, {QUOTES}
SELECT {TRADE_COLUMNS}, quote_date, price AS market_price, execution_price::DOUBLE / price::DOUBLE AS price_ratio
FROM dated_trades ASOF JOIN (SELECT *, quote_date AS trade_date FROM quotes) USING (instrument_id, trade_date)
WHERE 5 * abs(execution_price::DECIMAL(28,6) - price) > price"""

VALUATION_GAPS_SQL = f"""
WITH {PRICED_TRADES}, {QUOTES}, {LATEST_PRICES},
held AS (SELECT instrument_id, count(*) AS n_holders, sum(quantity) AS held_qty FROM holdings GROUP BY ALL)
SELECT * FROM (
    SELECT instrument_id,
           CASE WHEN date IS NULL THEN 'no_price' WHEN quote_date IS NULL THEN 'bad_date'
                WHEN latest_price <= 0 THEN 'bad_price'
                WHEN quote_date + 7 < (SELECT max(quote_date) FROM dated_prices) THEN 'stale' END AS problem,
           date AS price_date, latest_price, n_holders, held_qty::DECIMAL(28,6) AS held_qty
    FROM held LEFT JOIN latest_prices USING (instrument_id) LEFT JOIN dated_prices USING (instrument_id, date)
) WHERE problem IS NOT NULL"""

RECONCILE_REPORT_SQL = f"""
WITH {POSITIONS}
SELECT instrument_type,
       CASE WHEN side = 0 THEN 'other_direction' WHEN qty_sells > qty_buys THEN 'oversold'
            WHEN latest_price IS NULL THEN 'unpriced' ELSE 'valued' END AS bucket,
       count(*) AS n_trades, count(DISTINCT (customer_id, instrument_id)) AS n_positions, sum(amount) AS traded_value
FROM priced_trades JOIN positions USING (customer_id, instrument_id)
LEFT JOIN latest_prices USING (instrument_id) LEFT JOIN instruments USING (instrument_id)
GROUP BY ALL"""


def _stored_checks(table: Table) -> list[tuple[str, str, str]]:
    """Return (column, rule, SQL clauses selecting the violating rows) for each of the table's constraints."""
    checks = [(name, "required", f"WHERE {name} IS NULL") for name in table.required]
    checks += [
        (name, "max_length", f"WHERE length({name}) > {limit}")
        for name, limit in table.max_lengths.items()
    ]
    if table.needs_known_instrument:
        checks.append(
            (
                "instrument_id",
                "reference",
                "NATURAL ANTI JOIN instruments WHERE instrument_id IS NOT NULL",
            )
        )
    if key := ",".join(table.key):
        key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in table.key)
        checks.append(
            (
                key,
                "unique",
                f"WHERE {key_not_null} QUALIFY row_number() OVER (PARTITION BY {key}) > 1",
            )
        )
    return checks


STORE_CONSTRAINT_REPORT_SQL = "\nUNION ALL".join(
    f"""
SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
       (SELECT count(*) FROM {table.name}) AS n_rows, (SELECT count(*) FROM (FROM {table.name} {clause})) AS n_failed"""
    for table in STORED_TABLES
    for column, rule, clause in _stored_checks(table)
)

PRICE_SPIKES_SQL = f"""
WITH {QUOTES}
SELECT instrument_id, quote_date, price, lag(price) OVER series AS previous_price, lead(price) OVER series AS next_price
FROM quotes WINDOW series AS (PARTITION BY instrument_id ORDER BY quote_date)
QUALIFY (price > 5 * previous_price AND coalesce(price > 5 * next_price, true))
     OR (5 * price < previous_price AND coalesce(5 * price < next_price, true))"""

RATE_REVISIONS_SQL = f"""
WITH {RESPONSE_RATES}
SELECT date, currency, stored.price AS stored_price, count(offered.price) AS n_responses,
       count(*) FILTER (offered.price <> stored.price) AS n_differing, max(response_id) AS last_response_id,
       arg_max(offered.price, response_id) AS last_price
FROM currencies stored JOIN response_rates offered USING (date, currency)
WHERE offered.price IS NOT NULL GROUP BY ALL HAVING n_differing > 0"""

DELIVERY_HEALTH_SQL = f"""
WITH delivered AS (
    SELECT 'instrument_feed' AS feed, delivered_on, NULL::DATE AS day,
           instrument_id || sector_name || country_name || index_name || instrument_type IS NULL AS incomplete
    FROM instrument_feed
    UNION ALL (
        WITH prices AS (FROM price_feed), {QUOTES}
        SELECT 'price_feed', delivered_on, quote_date, date || price || instrument_id IS NULL FROM dated_prices)
    UNION ALL (
        WITH trades AS (FROM trade_feed), {PRICED_TRADES}
        SELECT 'trade_feed', delivered_on, trade_date, direction || customer_id || amount || instrument_id IS NULL
        FROM priced_trades)
),
calendar AS (
    SELECT unnest(generate_series(min(delivered_on), max(delivered_on), INTERVAL 1 DAY))::DATE AS delivered_on
    FROM delivered
),
counts AS (
    SELECT feed, delivered_on, count(incomplete) AS n_rows, count(*) FILTER (incomplete) AS n_incomplete,
           count(*) FILTER (delivered_on - day > 7) AS n_late
    FROM (SELECT *, unnest(['instrument_feed', 'price_feed', 'trade_feed']) AS feed FROM calendar
          WHERE isodow(delivered_on) <= 5 OR delivered_on IN (SELECT delivered_on FROM delivered))
    LEFT JOIN delivered USING (feed, delivered_on) GROUP BY ALL
),
sized AS (
    SELECT *, (SELECT avg(n_rows) FROM (
        FROM counts earlier WHERE earlier.feed = c.feed AND earlier.delivered_on < c.delivered_on AND earlier.n_rows > 0
        ORDER BY earlier.delivered_on DESC LIMIT 5)) AS usual_rows
    FROM counts c
)
SELECT *, CASE WHEN n_rows = 0 THEN 'fatal' WHEN 20 * n_incomplete > n_rows THEN 'error'
               WHEN round(4 * abs(n_rows - usual_rows) - usual_rows, 6) > 0 THEN 'warn'
               WHEN 10 * n_late > n_rows THEN 'alert' ELSE 'ok' END AS level
FROM sized"""
