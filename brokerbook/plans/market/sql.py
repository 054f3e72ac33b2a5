"""SQL implementations of the market jobs."""

from brokerbook.plans.sql import QUOTES

_MEMBER_RETURNS = f"""{QUOTES},
member_returns AS (
    SELECT * FROM quotes JOIN instruments USING (instrument_id) WHERE index_name <> '' AND daily_return IS NOT NULL
)"""

FILLED_DAILY_PRICES_SQL = f"""
WITH {QUOTES},
weekdays AS (
    SELECT range::DATE AS price_date FROM range(DATE '2020-01-02', DATE '2020-12-31', INTERVAL 1 DAY)
    WHERE isodow(range) <= 5
),
lifetimes AS (
    SELECT instrument_id, min(quote_date) AS first_date, max(quote_date) AS last_date FROM quotes GROUP BY ALL
),
wanted AS (SELECT * FROM lifetimes JOIN weekdays ON price_date BETWEEN first_date AND last_date)
SELECT wanted.instrument_id, price_date, price, quote_date, (price_date - quote_date)::INT AS age_days
FROM wanted ASOF JOIN quotes ON wanted.instrument_id = quotes.instrument_id AND price_date >= quote_date"""

INSTRUMENT_RISK_SQL = f"""
WITH {QUOTES},
peaks AS (SELECT *, max(price) OVER (PARTITION BY instrument_id ORDER BY quote_date) AS peak FROM quotes)
SELECT instrument_id, count(*) AS n_quotes, min(quote_date) AS first_date, max(quote_date) AS last_date,
       arg_max(price, quote_date)::DOUBLE / arg_min(price, quote_date)::DOUBLE AS growth,
       stddev_samp(daily_return) AS volatility, max(1 - price::DOUBLE / peak::DOUBLE) AS max_drawdown
FROM peaks GROUP BY ALL"""

INDEX_PERFORMANCE_SQL = f"""
WITH {_MEMBER_RETURNS},
days AS (
    SELECT index_name, quote_date AS price_date, count(*) AS n_members, avg(price_factor) AS day_factor
    FROM member_returns GROUP BY ALL
)
SELECT *, 100 * product(day_factor) OVER (PARTITION BY index_name ORDER BY price_date) AS index_level FROM days"""

INSTRUMENT_CORRELATIONS_SQL = f"""
WITH {_MEMBER_RETURNS}
SELECT index_name, a.instrument_id AS instrument_a, b.instrument_id AS instrument_b, count(*) AS n_days,
       CASE WHEN min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
            THEN corr(a.daily_return, b.daily_return) END AS correlation
FROM member_returns a JOIN member_returns b USING (index_name, quote_date)
WHERE a.instrument_id < b.instrument_id GROUP BY ALL HAVING n_days >= 20"""

CORRELATED_INSTRUMENT_GROUPS_SQL = f"""
WITH RECURSIVE strong AS MATERIALIZED (FROM ({INSTRUMENT_CORRELATIONS_SQL}) WHERE abs(correlation) >= 0.8),
links AS (
    SELECT unnest([instrument_a, instrument_b]) AS reached, unnest([instrument_b, instrument_a]) AS neighbour
    FROM strong
),
reach(instrument_id, reached) AS (
    SELECT instrument_id, instrument_id FROM instruments
    UNION
    SELECT instrument_id, neighbour FROM reach JOIN links USING (reached)
)
SELECT instrument_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""
