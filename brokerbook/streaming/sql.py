"""Reference SQL for the expected output of each streaming job after all input has been processed."""

from brokerbook.ingest.sql import LOAD_FX_RATES_SQL
from brokerbook.plans.portfolio.sql import PORTFOLIO_REPORT_SQL
from brokerbook.plans.sql import PRICED_TRADES, QUOTES, VALID_FEEDS

STREAM_LOAD_TRADES_SQL = f"WITH {VALID_FEEDS} SELECT * FROM inserted_trades"

STREAM_LOAD_FX_RATES_SQL = f"""
SELECT currency, max(date) AS date, arg_max(price, date) AS latest_price, count(*) AS n_dates
FROM ({LOAD_FX_RATES_SQL}) GROUP BY ALL"""

STREAM_LATEST_PRICES_SQL = f"""
WITH {VALID_FEEDS}
SELECT instrument_id, date, price AS latest_price, row_id AS source_row_id
FROM (FROM prices UNION ALL BY NAME FROM valid_prices)
QUALIFY row_number() OVER (PARTITION BY instrument_id ORDER BY date DESC, row_id NULLS FIRST) = 1"""

STREAM_PORTFOLIO_REPORT_SQL = PORTFOLIO_REPORT_SQL

STREAM_HOURLY_VOLUME_SQL = f"""
WITH {PRICED_TRADES}
SELECT date_trunc('hour', executed_at) AS hour_start, instrument_type, count(*) AS n_trades,
       coalesce(sum(amount) FILTER (side = 1), 0) AS bought, coalesce(sum(amount) FILTER (side = -1), 0) AS sold
FROM priced_trades LEFT JOIN instruments USING (instrument_id)
WHERE side <> 0 AND executed_at IS NOT NULL GROUP BY ALL"""

STREAM_OVERSELL_ALERTS_SQL = f"""
WITH {VALID_FEEDS}
SELECT row_id, customer_id, instrument_id, execution_size,
       (sum(CASE direction WHEN 'BUY' THEN execution_size WHEN 'SELL' THEN -execution_size END)
        OVER (PARTITION BY customer_id, instrument_id ORDER BY row_id NULLS FIRST))::DECIMAL(28,6) AS balance_after
FROM (FROM trades UNION ALL BY NAME FROM inserted_trades)
QUALIFY row_id IS NOT NULL AND direction = 'SELL' AND balance_after < 0"""

STREAM_TRADE_PRICE_MATCH_SQL = f"""
WITH trades AS (FROM trade_feed), prices AS (FROM price_feed), {PRICED_TRADES}, {QUOTES},
closes AS (
    SELECT instrument_id, quote_date AS trade_date, arg_min(price, row_id) AS close_price
    FROM dated_prices WHERE price > 0 GROUP BY ALL
)
SELECT row_id, instrument_id, trade_date, execution_price, close_price,
       (execution_price::DECIMAL(28,6) - close_price)::DECIMAL(28,6) AS difference
FROM priced_trades JOIN closes USING (instrument_id, trade_date) WHERE execution_price IS NOT NULL"""
