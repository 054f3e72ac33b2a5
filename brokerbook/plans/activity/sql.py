"""Plain SQL equivalents of the trading activity jobs."""

from brokerbook.plans.sql import PRICED_TRADES

DAILY_TRADING_OVERVIEW_SQL = f"""
WITH {PRICED_TRADES},
starts AS (SELECT customer_id, min(trade_date) AS first_date FROM dated_trades GROUP BY ALL),
days AS (
    SELECT trade_date, instrument_type, count(*) AS n_trades, count(DISTINCT customer_id) AS n_customers,
           count(DISTINCT customer_id) FILTER (trade_date = first_date) AS n_new_customers,
           coalesce(sum(amount) FILTER (side = 1), 0) AS bought, coalesce(sum(amount) FILTER (side = -1), 0) AS sold
    FROM dated_trades JOIN starts USING (customer_id) LEFT JOIN instruments USING (instrument_id) GROUP BY ALL
)
SELECT *, sum(bought - sold) OVER (PARTITION BY instrument_type ORDER BY trade_date) AS net_inflow_to_date FROM days"""

TOP_INSTRUMENTS_MONTHLY_SQL = f"""
WITH {PRICED_TRADES},
monthly AS (
    SELECT date_trunc('month', trade_date)::DATE AS month_start, instrument_id, sum(amount) AS turnover,
           count(*) AS n_trades, count(DISTINCT customer_id) AS n_customers
    FROM dated_trades GROUP BY ALL
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY month_start ORDER BY turnover DESC, instrument_id))::INT AS place
    FROM monthly
)
SELECT now.month_start, now.place, now.instrument_id, instrument_type, now.turnover, now.n_trades, now.n_customers,
       earlier.place AS previous_place
FROM ranked now LEFT JOIN instruments USING (instrument_id)
LEFT JOIN ranked earlier
       ON earlier.instrument_id = now.instrument_id AND earlier.month_start + INTERVAL 1 MONTH = now.month_start
WHERE now.place <= 10"""

DAILY_TRADE_BARS_SQL = f"""
WITH {PRICED_TRADES}
SELECT instrument_id, trade_date, first(execution_price ORDER BY execution_time, execution_price) AS open_price,
       max(execution_price) AS high_price, min(execution_price) AS low_price,
       last(execution_price ORDER BY execution_time, execution_price) AS close_price, count(*) AS n_trades,
       sum(execution_size)::DECIMAL(28,6) AS volume, sum(amount)::DOUBLE / volume::DOUBLE AS vwap
FROM dated_trades WHERE execution_size > 0 AND execution_price > 0 GROUP BY instrument_id, trade_date"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH {PRICED_TRADES},
customers AS (
    SELECT customer_id, ((SELECT max(trade_date) FROM dated_trades) - max(trade_date))::INT AS recency_days,
           count(DISTINCT trade_date) AS active_days, sum(amount) AS turnover
    FROM dated_trades GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY active_days) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY turnover) - 1) // count(*) OVER ())::INT AS value_score
FROM customers"""

COHORT_RETENTION_SQL = f"""
WITH {PRICED_TRADES},
members AS (
    SELECT customer_id, date_trunc('month', min(trade_date))::DATE AS cohort_month FROM dated_trades GROUP BY 1
),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, trade_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS n_active, n_active / cohort_size AS retention, sum(amount) AS turnover
FROM dated_trades JOIN members USING (customer_id) JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size"""

TRADING_SESSIONS_SQL = f"""
WITH {PRICED_TRADES},
pauses AS (
    SELECT *, executed_at - lag(executed_at) OVER (PARTITION BY customer_id ORDER BY executed_at) AS pause
    FROM priced_trades WHERE side <> 0 AND executed_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY customer_id ORDER BY executed_at) AS burst
    FROM pauses
)
SELECT customer_id, min(executed_at) AS session_start, max(executed_at) AS session_end, count(*) AS n_trades,
       count(DISTINCT instrument_id) AS n_instruments, sum(amount) AS turnover
FROM numbered GROUP BY customer_id, burst"""

CO_HELD_INSTRUMENTS_SQL = f"""
WITH {PRICED_TRADES},
counted AS (SELECT *, count(*) OVER (PARTITION BY instrument_id) AS holders FROM holdings)
SELECT a.instrument_id AS instrument_a, b.instrument_id AS instrument_b, count(*) AS n_both, a.holders AS n_a,
       b.holders AS n_b, n_both * (SELECT count(DISTINCT customer_id) FROM holdings) / (n_a * n_b) AS lift
FROM counted a JOIN counted b USING (customer_id)
WHERE a.instrument_id < b.instrument_id GROUP BY instrument_a, instrument_b, n_a, n_b HAVING n_both >= 5"""

SIMILAR_PORTFOLIOS_SQL = """
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS size
    FROM (SELECT DISTINCT customer_id, instrument_id FROM trades WHERE direction = 'BUY') QUALIFY size >= 5
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS n_shared,
       a.size + b.size - n_shared AS n_union, n_shared / n_union AS similarity
FROM sets a JOIN sets b USING (instrument_id)
WHERE a.customer_id < b.customer_id GROUP BY customer_a, customer_b, a.size, b.size
HAVING 10 * n_shared >= 7 * n_union"""
