"""Common table expressions shared by the jobs' reference SQL queries.

The queries use the DuckDB dialect and run against views named after the tables. They define each job's expected
output, favouring clarity over scalability, and the tests compare the Spark results against them.
"""

PRICED_TRADES = r"""
priced_trades AS (
    SELECT *,
           execution_size::DECIMAL(38,6) * execution_price AS amount,
           CASE direction WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 ELSE 0 END AS side,
           CASE WHEN regexp_matches(execution_time, '^\d{4}-\d\d-\d\d') AND execution_time NOT LIKE '0000%'
                THEN TRY_CAST(left(execution_time, 10) AS DATE) END AS trade_date,
           CASE WHEN regexp_full_match(execution_time, '.{10} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?')
                THEN trade_date + TRY_CAST(execution_time[12:] AS TIME) END AS executed_at
    FROM trades
),
dated_trades AS (SELECT * FROM priced_trades WHERE side <> 0 AND trade_date IS NOT NULL),
holdings AS (
    SELECT customer_id, instrument_id, sum(side * execution_size::DECIMAL(28,6)) AS quantity
    FROM priced_trades GROUP BY ALL HAVING quantity > 0
)"""

QUOTES = r"""
dated_prices AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{8}') AND date NOT LIKE '0000%'
                   THEN try_strptime(date, '%Y%m%d')::DATE END AS quote_date
    FROM prices
),
quotes AS (
    SELECT instrument_id, quote_date, price, (price::DECIMAL(38,6) * 1000000)::BIGINT AS ticks,
           ticks / lag(ticks) OVER (PARTITION BY instrument_id ORDER BY quote_date) AS price_factor,
           price_factor - 1 AS daily_return
    FROM dated_prices WHERE quote_date IS NOT NULL AND price > 0
)"""

LATEST_PRICES = """
latest_prices AS (
    SELECT instrument_id, max(date) AS date, arg_max(price, date) AS latest_price FROM prices GROUP BY ALL
)"""

TRADE_COLUMNS = "customer_id, execution_time, direction, execution_size, execution_price, instrument_id"

VALID_FEEDS = f"""
valid_instruments AS (SELECT * FROM instrument_feed WHERE COLUMNS(*) IS NOT NULL),
valid_prices AS (
    SELECT * FROM (SELECT * FROM price_feed WHERE COLUMNS(*) IS NOT NULL) SEMI JOIN instruments USING (instrument_id)
    WHERE length(date) <= 8
),
valid_trades AS (
    SELECT row_id, {TRADE_COLUMNS}
    FROM (SELECT * FROM trade_feed WHERE COLUMNS(* EXCLUDE (execution_time)) IS NOT NULL)
    SEMI JOIN instruments USING (instrument_id)
),
inserted_prices AS (
    SELECT * FROM valid_prices ANTI JOIN prices USING (date, instrument_id)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY date, instrument_id)
),
inserted_trades AS (
    SELECT * FROM valid_trades ANTI JOIN trades USING (customer_id, execution_time)
    QUALIFY execution_time IS NULL OR row_id = min(row_id) OVER (PARTITION BY customer_id, execution_time)
)"""

CSV_RECORDS = r"""
csv_layouts(table_name, expected) AS (
    VALUES ('instruments', ['instrument_id', 'sector_name', 'country_name', 'index_name', 'instrument_type']),
           ('prices', ['date', 'price', 'instrument_id']),
           ('trades',
            ['customer_id', 'execution_time', 'direction', 'execution_size', 'execution_price', 'instrument_id'])
),
split_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
               [CASE WHEN cell LIKE '"%' THEN replace(cell[2:-3], '""', '"') ELSE cell[:-2] END
                FOR cell IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),')]
           END AS cells
    FROM csv_lines JOIN csv_layouts ON split_part(file_name, '/', -1) = table_name || '.csv'
),
csv_files AS (SELECT file_name, table_name, expected, cells AS names FROM split_lines WHERE is_header),
shaped_lines AS (
    SELECT l.*, names, coalesce(len(cells) <> len(names), true) AS malformed
    FROM split_lines l JOIN csv_files USING (file_name) WHERE NOT is_header AND line_text <> ''
),
csv_cells AS (
    SELECT file_name, line_no, column_name, coalesce(cells[list_position(names, column_name)], '') AS cell,
           trim(cell, ' ') AS bare,
           CASE WHEN regexp_full_match(bare, '[+-]?\d+') THEN TRY_CAST(bare AS BIGINT) END AS id,
           CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN TRY_CAST(TRY_CAST(bare AS DECIMAL(38,20)) AS DECIMAL(18,6)) END AS number,
           CASE WHEN column_name = 'date' AND length(cell) > 8 THEN 'too_long'
                WHEN NOT regexp_matches(column_name, '_id|price|size') THEN NULL
                WHEN bare = '' THEN 'missing'
                WHEN if(column_name LIKE '%_id', id IS NULL, number IS NULL) THEN 'unreadable' END AS fault
    FROM (SELECT *, unnest(expected) AS column_name FROM shaped_lines WHERE NOT malformed)
),
csv_records AS (
    SELECT file_name, line_no, table_name, malformed, malformed OR count(fault) > 0 AS faulty,
           max(id) FILTER (column_name = 'customer_id') AS customer_id,
           max(id) FILTER (column_name = 'instrument_id') AS instrument_id,
           max(number) FILTER (column_name = 'price') AS price,
           max(number) FILTER (column_name = 'execution_size') AS execution_size,
           max(number) FILTER (column_name = 'execution_price') AS execution_price,
           max(cell) FILTER (column_name = 'date') AS date,
           max(cell) FILTER (column_name = 'execution_time') AS execution_time,
           max(cell) FILTER (column_name = 'direction') AS direction,
           max(cell) FILTER (column_name = 'sector_name') AS sector_name,
           max(cell) FILTER (column_name = 'country_name') AS country_name,
           max(cell) FILTER (column_name = 'index_name') AS index_name,
           max(cell) FILTER (column_name = 'instrument_type') AS instrument_type
    FROM shaped_lines LEFT JOIN csv_cells USING (file_name, line_no) GROUP BY file_name, line_no, table_name, malformed
)"""

RESPONSE_RATES = r"""
documents AS (
    SELECT response_id, body FROM fx_responses WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
document_members AS (
    SELECT response_id, m.key, m.value, m.type FROM documents, json_each(body) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY response_id, m.key)
),
data_members AS (SELECT response_id, value AS days FROM document_members WHERE key = 'data' AND type = 'OBJECT'),
response_days AS (
    SELECT response_id, d.key AS date, d.value AS rates, d.type FROM data_members, json_each(days) d
    QUALIFY d.id = max(d.id) OVER (PARTITION BY response_id, d.key)
),
usable_responses AS (
    SELECT response_id FROM data_members EXCEPT SELECT response_id FROM response_days WHERE type <> 'OBJECT'
),
response_rates AS (
    SELECT response_id, date, r.key AS currency, 'EUR' AS base_currency,
           CASE WHEN regexp_full_match(r.value ->> '$', '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
                THEN TRY_CAST(TRY_CAST(r.value ->> '$' AS DECIMAL(38,20)) AS DECIMAL(18,8)) END AS price,
           CASE WHEN length(date) > 10 OR length(currency) > 5 THEN 'too_long'
                WHEN r.type = 'NULL' THEN 'missing'
                WHEN price IS NULL THEN 'unreadable'
                WHEN date BETWEEN '2020-01-02' AND '2020-12-30' THEN 'ok'
                ELSE 'out_of_range' END AS status
    FROM (SELECT * FROM response_days SEMI JOIN usable_responses USING (response_id)), json_each(rates) r
    QUALIFY r.id = max(r.id) OVER (PARTITION BY response_id, date, r.key)
),
first_rates AS (
    SELECT date, base_currency, currency, arg_min(price, response_id) AS price
    FROM response_rates WHERE status = 'ok' GROUP BY ALL
)"""
