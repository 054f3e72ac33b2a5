"""Validate sketches, account sampling and the dashboard against exact counts."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerbook.plans.activity.customers import run_sample_accounts, sample_accounts
from brokerbook.plans.activity.dashboard import Dashboard, run_dashboard_refresh
from brokerbook.plans.activity.sketches import (
    active_customers,
    daily_customer_sketches,
    heavy_hitters,
    run_approx_active_customers,
    run_approx_heavy_hitters,
    run_approx_trade_value_quantiles,
)
from brokerbook.plans.portfolio.sql import BOOK_SUBTOTALS_SQL, PORTFOLIO_REPORT_SQL
from brokerbook.plans.sql import PRICED_TRADES
from brokerbook.tables import INSTRUMENTS, TRADES
from tests.comparing import assert_rows, collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_book", "awkward_book"])
def book(request) -> str:
    return request.getfixturevalue(request.param)


def query_priced_trades(data_dir: str, query: str) -> list[tuple]:
    return run_sql(data_dir, f"WITH {PRICED_TRADES} {query}").fetchall()


def test_active_customer_estimates_are_within_five_percent(spark, book):
    exact_counts = query_priced_trades(
        book,
        """, typed AS (FROM dated_trades LEFT JOIN instruments USING (instrument_id)),
        days AS (SELECT trade_date AS day, instrument_type AS kind, count(*) AS n FROM typed GROUP BY ALL)
        SELECT day, kind, n, count(DISTINCT customer_id) FILTER (trade_date = day), count(DISTINCT customer_id)
        FROM days JOIN typed ON kind IS NOT DISTINCT FROM instrument_type AND trade_date BETWEEN day - 29 AND day
        GROUP BY day, kind, n""",
    )
    estimates = {
        row[:3]: row[3:] for row in run_approx_active_customers(spark, book).collect()
    }

    assert estimates.keys() == {row[:3] for row in exact_counts}
    for row in exact_counts:
        assert estimates[row[:3]] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates_and_row_order(
    spark,
):
    def estimate_active_customers(ids_df: DataFrame) -> list[tuple]:
        trade_date = F.date_add(
            F.lit("2020-03-01"), (F.col("id") % 3).cast("int")
        ).cast("string")
        trades_df = ids_df.select("id", trade_date, F.lit("BUY")).toDF(
            "customer_id", "execution_time", "direction"
        )
        sketches_df = daily_customer_sketches(
            trades_df.to(TRADES.schema), INSTRUMENTS.empty(spark)
        )
        return collect_sorted_rows(
            active_customers(sketches_df).select(
                "trade_date", "active_1d", "active_30d"
            )
        )

    unique_ids_df = spark.range(150_000, numPartitions=1)
    estimates = estimate_active_customers(unique_ids_df)

    assert estimates == estimate_active_customers(
        unique_ids_df.union(unique_ids_df).repartition(5)
    )
    for n_days, (_, *counts) in enumerate(estimates, start=1):
        assert counts == pytest.approx([50_000, 50_000 * n_days], rel=0.03)


def test_quantiles_are_actual_trade_values_within_rank_tolerance(spark, book):
    query = """SELECT instrument_type, direction, list(amount ORDER BY amount)
                FROM priced_trades LEFT JOIN instruments USING (instrument_id) WHERE side <> 0 GROUP BY ALL"""
    values_by_group = {
        (instrument_type, direction): values
        for instrument_type, direction, values in query_priced_trades(book, query)
    }
    quantiles = run_approx_trade_value_quantiles(spark, book).collect()

    assert (
        len(quantiles)
        == len({row[:3] for row in quantiles})
        == 5 * len(values_by_group)
    )
    for instrument_type, direction, percentile, count, value in quantiles:
        values = values_by_group[instrument_type, direction]
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 1 + count / 1000
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_heavy_hitters_include_frequent_ids_and_exclude_rare_ids(spark, book):
    query = """SELECT 'customer', customer_id, count(*) FROM trades GROUP BY ALL
                UNION ALL SELECT 'instrument', instrument_id, count(*) FROM trades GROUP BY ALL"""
    exact_counts = {row[:2]: row[2] for row in query_priced_trades(book, query)}
    n_trades = sum(exact_counts.values()) / 2
    estimates = {
        row[:2]: row[2] for row in run_approx_heavy_hitters(spark, book).collect()
    }

    assert {
        key for key, count in exact_counts.items() if count >= n_trades / 100
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert abs(estimate - exact_counts[key]) <= n_trades / 200 <= exact_counts[key]


def test_heavy_hitter_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    customer_id = (
        F.when(F.col("id") % 100 == 0, -1)
        .when(F.col("id") % 250 == 1, -2)
        .otherwise(F.col("id"))
    )
    trades_df = spark.range(600_000).select(
        customer_id.alias("customer_id"), F.col("id").alias("instrument_id")
    )

    [(key_type, key_id, estimate)] = heavy_hitters(trades_df).collect()

    assert (key_type, key_id) == ("customer", -1) and abs(estimate - 6000) <= 3000


def test_sample_includes_all_trades_of_sampled_accounts(spark, book):
    sample_df = run_sample_accounts(spark, book)
    sampled_ids = {row.customer_id for row in sample_df.collect()}
    assert sampled_ids
    assert_rows(
        sample_df,
        [
            trade
            for trade in query_priced_trades(book, "FROM trades")
            if trade[0] in sampled_ids
        ],
    )


def test_samples_ten_percent_of_customers_per_last_id_digit(spark):
    customers_df = spark.range(100_000).toDF("customer_id")
    counts = (
        sample_accounts(customers_df)
        .groupBy(F.col("customer_id") % 10)
        .count()
        .collect()
    )
    assert [row["count"] for row in counts] == pytest.approx(
        [1000] * 10, abs=1.2 * math.sqrt(10_000)
    )


def test_dashboard_panels_match_reports(spark, empty_book, awkward_book, folder):
    assert run_dashboard_refresh(spark, empty_book, folder.path).isEmpty()
    run_dashboard_refresh(spark, awkward_book, folder.path)
    dashboard = Dashboard(folder)

    columns = [
        "sector_name",
        "total_buys",
        "total_sells",
        "current_value",
        "return",
        "roi",
    ]
    subtotals = run_sql(awkward_book, BOOK_SUBTOTALS_SQL).filter(
        "total_level = 1 AND instrument_type = 'STOCK'"
    )
    overview_df = dashboard.overview("sector_name", instrument_type="STOCK")
    assert_rows(overview_df.select(*columns), subtotals.select(*columns).fetchall())

    monthly_sql = """SELECT date_trunc('month', trade_date)::DATE, count(DISTINCT customer_id), count(*),
                       coalesce(sum(amount) FILTER (side = 1), 0), coalesce(sum(amount) FILTER (side = -1), 0)
                FROM dated_trades ANTI JOIN instruments USING (instrument_id) GROUP BY 1"""
    assert_rows(
        dashboard.monthly_activity(country_name=None),
        query_priced_trades(awkward_book, monthly_sql),
    )

    top_accounts_sql = f"""SELECT * EXCLUDE (instrument_type) FROM ({PORTFOLIO_REPORT_SQL}) WHERE instrument_type = 'STOCK'
                  ORDER BY current_value DESC, customer_id LIMIT 3"""
    assert_rows(
        dashboard.largest_accounts(3, instrument_type="STOCK"),
        run_sql(awkward_book, top_accounts_sql).fetchall(),
    )
