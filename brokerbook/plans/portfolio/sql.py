"""SQL equivalents of the portfolio jobs."""

from brokerbook.plans.sql import LATEST_PRICES, PRICED_TRADES, QUOTES, TRADE_COLUMNS

POSITIONS = f"""{PRICED_TRADES}, {LATEST_PRICES},
positions AS (
    SELECT customer_id, instrument_id,
           coalesce(sum(execution_size) FILTER (side = 1), 0)::DECIMAL(28,6) AS qty_buys,
           coalesce(sum(execution_size) FILTER (side = -1), 0)::DECIMAL(28,6) AS qty_sells,
           coalesce(sum(amount) FILTER (side = 1), 0) AS total_buys,
           coalesce(sum(amount) FILTER (side = -1), 0) AS total_sells
    FROM priced_trades GROUP BY ALL
),
valued AS (
    SELECT *, (qty_buys - qty_sells)::DECIMAL(28,6) AS current_qty, current_qty * latest_price AS current_value
    FROM positions LEFT JOIN latest_prices USING (instrument_id) LEFT JOIN instruments USING (instrument_id)
    WHERE current_qty >= 0
)"""

_QUANTITIES = "sum(qty_buys)::DECIMAL(28,6) AS qty_buys, sum(qty_sells)::DECIMAL(28,6) AS qty_sells"
_RESULTS = """
    sum(total_buys) AS total_buys, sum(total_sells) AS total_sells, sum(current_value) AS current_value,
    sum(current_value) + sum(total_sells - total_buys) AS "return",
    100 * ("return"::DOUBLE / nullif(sum(total_buys), 0)::DOUBLE) AS roi"""

_LATEST_RATES = """
latest_rates AS (
    SELECT currency, max(date) AS date, arg_max(price, date) AS latest_price FROM currencies GROUP BY ALL
)"""
_PREFERRED_RATE = """
LEFT JOIN prefixes ON last_digit = abs(customer_id % 10)::VARCHAR LEFT JOIN latest_rates USING (currency)"""

POSITION_TOTALS_SQL = f"WITH {POSITIONS} SELECT * FROM positions"

OVERSOLD_POSITIONS_SQL = f"""
WITH {POSITIONS} SELECT *, (qty_sells - qty_buys)::DECIMAL(28,6) AS shortfall FROM positions WHERE shortfall > 0"""

LATEST_PRICES_SQL = f"WITH {LATEST_PRICES} SELECT * FROM latest_prices"

LATEST_RATES_SQL = f"WITH {_LATEST_RATES} SELECT * FROM latest_rates"

MARK_TO_MARKET_SQL = f"""
WITH {POSITIONS}
SELECT customer_id, instrument_id, instrument_type, qty_buys, qty_sells, total_buys, total_sells, current_qty,
       latest_price, current_value
FROM valued"""

PORTFOLIO_REPORT_SQL = f"""
WITH {POSITIONS} SELECT customer_id, instrument_type, {_QUANTITIES}, {_RESULTS} FROM valued GROUP BY ALL"""

PORTFOLIO_REPORT_FX_SQL = f"""
WITH {_LATEST_RATES}
SELECT report.*, currency AS fav_currency, latest_price AS currency_usd_price,
       current_value::DOUBLE * latest_price::DOUBLE AS current_value_fav_currency
FROM ({PORTFOLIO_REPORT_SQL}) report {_PREFERRED_RATE}"""

_DATED_RATES = r"""
dated_rates AS (
    SELECT *, TRY_CAST(date AS DATE) AS rate_date FROM currencies
    WHERE regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date NOT LIKE '0000%' AND rate_date IS NOT NULL
)"""

PORTFOLIO_REPORT_AS_OF_SQL = f"""
WITH {_DATED_RATES},
past_trades AS (WITH {PRICED_TRADES} SELECT {TRADE_COLUMNS} FROM priced_trades WHERE trade_date <= '2020-06-30'),
past_prices AS (WITH {QUOTES} SELECT date, price, instrument_id FROM dated_prices WHERE quote_date <= '2020-06-30')
SELECT * FROM (
    WITH trades AS (FROM past_trades), prices AS (FROM past_prices),
         currencies AS (FROM dated_rates WHERE rate_date <= '2020-06-30')
    SELECT * FROM ({PORTFOLIO_REPORT_FX_SQL})
)"""

ACCOUNT_SUMMARY_SQL = f"""
WITH {POSITIONS}, {_LATEST_RATES},
accounts AS (SELECT customer_id, count(*) FILTER (current_qty > 0) AS n_open, {_RESULTS} FROM valued GROUP BY ALL)
SELECT accounts.*, currency AS fav_currency, current_value::DOUBLE * latest_price::DOUBLE AS current_value_fav_currency
FROM accounts {_PREFERRED_RATE}"""

BOOK_BY_CURRENCY_SQL = f"""
WITH {_LATEST_RATES}
SELECT fav_currency, count(*) AS n_customers, sum(current_value) AS current_value, date AS rate_date,
       latest_price AS rate, sum(current_value_fav_currency) AS current_value_fav_currency
FROM (SELECT DISTINCT * FROM ({ACCOUNT_SUMMARY_SQL})) LEFT JOIN latest_rates ON currency = fav_currency GROUP BY ALL"""

PORTFOLIO_BY_SEGMENT_SQL = f"""
WITH {POSITIONS}
SELECT customer_id, dimension, segment, {_QUANTITIES}, {_RESULTS}
FROM valued UNPIVOT INCLUDE NULLS (segment FOR dimension IN (sector_name, country_name, index_name))
GROUP BY ALL"""

BOOK_SUBTOTALS_SQL = f"""
WITH {POSITIONS}
SELECT grouping(instrument_type, sector_name, country_name)::INT AS total_level,
       instrument_type, sector_name, country_name,
       count(DISTINCT customer_id) AS n_customers, count(*) AS n_positions, {_RESULTS}
FROM valued GROUP BY CUBE (instrument_type, sector_name, country_name) HAVING count(*) > 0"""

TOP_ACCOUNTS_SQL = f"""
WITH sides AS (SELECT *, unnest(['best', 'worst']) AS side FROM ({PORTFOLIO_REPORT_SQL}) WHERE "return" IS NOT NULL)
SELECT instrument_type, side, (row_number() OVER ranking)::INT AS place, customer_id, total_buys, current_value,
       "return", roi
FROM sides
WINDOW ranking AS (PARTITION BY instrument_type, side ORDER BY if(side = 'best', -"return", "return"), customer_id)
QUALIFY place <= 10"""

PORTFOLIO_CONCENTRATION_SQL = f"""
WITH {PRICED_TRADES}, {LATEST_PRICES},
shares AS (
    SELECT *, quantity * latest_price AS value, value::DOUBLE / sum(value) OVER (PARTITION BY customer_id) AS share
    FROM holdings JOIN latest_prices USING (instrument_id) WHERE latest_price > 0
)
SELECT customer_id, count(*) AS n_holdings, sum(value) AS portfolio_value,
       first(instrument_id ORDER BY value DESC, instrument_id) AS top_instrument_id,
       max(share) AS top_share, sum(share * share) AS concentration
FROM shares GROUP BY ALL"""

CASH_FLOWS_IN_PREFERRED_CURRENCY_SQL = f"""
WITH {PRICED_TRADES}, {_DATED_RATES},
flows AS (
    SELECT * FROM dated_trades
    LEFT JOIN (SELECT DISTINCT * FROM prefixes) ON last_digit = abs(customer_id % 10)::VARCHAR
)
SELECT customer_id, flows.currency AS fav_currency, count(*) AS n_trades, count(*) - count(price) AS n_unconverted,
       coalesce(sum(amount::DOUBLE * price) FILTER (side = 1), 0) AS buys_converted,
       coalesce(sum(amount::DOUBLE * price) FILTER (side = -1), 0) AS sells_converted
FROM flows ASOF LEFT JOIN dated_rates ON flows.currency = dated_rates.currency AND trade_date >= rate_date
GROUP BY ALL"""

_LEDGER_ORDER = """(
    PARTITION BY customer_id, instrument_id
    ORDER BY execution_time NULLS FIRST, direction, execution_price, execution_size ROWS UNBOUNDED PRECEDING
)"""

RUNNING_POSITIONS_SQL = f"""
WITH {PRICED_TRADES}
SELECT customer_id, instrument_id, row_number() OVER ledger AS trade_no,
       execution_time, direction, execution_size, execution_price,
       (sum(side * execution_size::DECIMAL(28,6)) OVER ledger)::DECIMAL(28,6) AS qty_after,
       sum(side * amount) OVER ledger AS net_paid_after
FROM priced_trades WHERE side <> 0 WINDOW ledger AS {_LEDGER_ORDER}"""

IMPLIED_OPENING_HOLDINGS_SQL = f"""
SELECT customer_id, instrument_id, -min(qty_after) AS opening_qty,
       first(execution_time ORDER BY trade_no) FILTER (qty_after < 0) AS first_short_time,
       (arg_max(qty_after, trade_no) - min(qty_after))::DECIMAL(28,6) AS closing_qty,
       arg_max(qty_after, trade_no) < 0 AS dropped_by_report
FROM ({RUNNING_POSITIONS_SQL}) GROUP BY ALL HAVING opening_qty > 0"""

RETURN_ATTRIBUTION_SQL = f"""
WITH {PRICED_TRADES}, {QUOTES},
states AS (
    SELECT customer_id, instrument_id, day,
           coalesce(sum(side * execution_size::DECIMAL(28,6)) FILTER (trade_date <= day), 0) AS quantity,
           coalesce(sum(side * amount) FILTER (trade_date <= day), 0) AS paid
    FROM priced_trades, unnest([DATE '2020-06-30', DATE '2020-12-30']) days(day)
    WHERE trade_date <= '2020-12-30' GROUP BY ALL
),
valued AS (
    SELECT states.*, coalesce(dated_prices.price, 0) AS latest, quantity < 0 AS oversold,
           if(oversold, 0, quantity * latest - paid) AS gain
    FROM states ASOF LEFT JOIN dated_prices ON states.instrument_id = dated_prices.instrument_id AND day >= quote_date
)
SELECT customer_id, sum(s.gain) AS start_return, sum(e.gain) AS end_return,
       sum(if(s.oversold OR e.oversold, 0, s.quantity * e.latest - s.quantity * s.latest)) AS price_effect,
       sum(if(s.oversold OR e.oversold, 0, e.gain - s.gain)) - price_effect AS trade_effect,
       sum(if(e.oversold, -s.gain, 0)) AS oversold_effect, sum(if(s.oversold, e.gain, 0)) AS restored_effect,
       count(*) FILTER (e.oversold AND NOT s.oversold) AS n_became_oversold
FROM valued s JOIN valued e USING (customer_id, instrument_id) WHERE s.day < e.day GROUP BY customer_id"""
