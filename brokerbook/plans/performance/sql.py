"""SQL implementations of the portfolio performance jobs."""

from brokerbook.plans.sql import PRICED_TRADES, QUOTES

# End-of-day long positions for each day in `calendar`, joined to the latest quote as of that day.
_HELD_BY_DAY = f"""{PRICED_TRADES}, {QUOTES},
held_by_day AS (
    SELECT held.*, price
    FROM (
        SELECT day, customer_id, instrument_id, sum(side * execution_size::DECIMAL(28,6)) AS quantity
        FROM calendar JOIN dated_trades ON trade_date <= day GROUP BY ALL HAVING quantity > 0
    ) held
    ASOF LEFT JOIN quotes ON held.instrument_id = quotes.instrument_id AND day >= quote_date
)"""

MONTHLY_STATEMENTS_SQL = f"""
WITH months AS (SELECT make_date(2020, range::INT, 1) AS month_start FROM range(1, 13)),
calendar AS (SELECT last_day(month_start) AS day FROM months UNION SELECT DATE '2019-12-31'), {_HELD_BY_DAY},
month_ends AS (SELECT customer_id, day, sum(quantity * price) AS value FROM held_by_day GROUP BY ALL),
flows AS (
    SELECT customer_id, month_start,
           coalesce(sum(amount) FILTER (side = 1 AND trade_date >= month_start), 0) AS bought,
           coalesce(sum(amount) FILTER (side = -1 AND trade_date >= month_start), 0) AS sold
    FROM months JOIN dated_trades ON trade_date <= last_day(month_start) GROUP BY ALL
)
SELECT flows.customer_id, month_start, coalesce(opening.value, 0) AS opening_value, bought, sold,
       coalesce(closing.value, 0) AS closing_value, closing_value - opening_value + sold - bought AS gain
FROM flows
LEFT JOIN month_ends opening ON opening.customer_id = flows.customer_id AND opening.day = month_start - 1
LEFT JOIN month_ends closing ON closing.customer_id = flows.customer_id AND closing.day = last_day(month_start)"""

DAILY_BOOK_VALUE_SQL = f"""
WITH calendar AS (SELECT range::DATE AS day FROM range(DATE '2020-01-02', DATE '2020-12-31', INTERVAL 1 DAY)),
{_HELD_BY_DAY}
SELECT day AS value_date, instrument_type, count(*) AS n_holdings, count(*) - count(price) AS n_unpriced,
       sum(quantity * price) AS book_value
FROM held_by_day LEFT JOIN instruments USING (instrument_id) GROUP BY ALL"""

TIME_WEIGHTED_RETURN_SQL = f"""
WITH calendar AS (SELECT range::DATE AS day FROM range(DATE '2020-01-02', DATE '2020-12-30', INTERVAL 1 DAY)),
{_HELD_BY_DAY},
factors AS (
    SELECT customer_id, day, sum(quantity * quotes.price)::DOUBLE / sum(quantity * held.price)::DOUBLE AS factor
    FROM (FROM held_by_day WHERE price IS NOT NULL) held
    ASOF JOIN quotes ON held.instrument_id = quotes.instrument_id AND day + 1 >= quote_date
    GROUP BY ALL
)
SELECT customer_id, count(*) AS n_days, product(factor) AS growth FROM factors GROUP BY ALL"""

PORTFOLIO_VALUE_AT_RISK_SQL = f"""
WITH {PRICED_TRADES}, {QUOTES},
valued AS (
    SELECT customer_id, instrument_id, quantity * price AS value
    FROM holdings
    JOIN (SELECT instrument_id, arg_max(price, quote_date) AS price FROM quotes GROUP BY ALL) USING (instrument_id)
),
scenarios AS (SELECT DISTINCT quote_date FROM quotes WHERE daily_return IS NOT NULL),
losses AS (
    SELECT customer_id, quote_date, 0 - sum(value::DOUBLE * coalesce(daily_return, 0)) AS loss
    FROM (FROM valued, scenarios) LEFT JOIN quotes USING (instrument_id, quote_date) GROUP BY ALL
),
ranked AS (SELECT customer_id, list(loss ORDER BY loss DESC) AS losses FROM losses GROUP BY ALL)
SELECT customer_id, portfolio_value, losses[1] AS worst_loss, losses[(len(losses) + 19) // 20] AS value_at_risk
FROM (SELECT customer_id, sum(value) AS portfolio_value FROM valued GROUP BY ALL)
LEFT JOIN ranked USING (customer_id)"""
