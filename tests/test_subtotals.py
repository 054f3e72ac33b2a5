"""Tests for book subtotals on a dataset with many accounts."""

from brokerbook.plans.portfolio.breakdowns import run_book_subtotals
from brokerbook.plans.portfolio.sql import BOOK_SUBTOTALS_SQL
from tests.comparing import assert_matches_sql, track_shuffle_rows
from tests.wide_book import N_TRADES, write_wide_dataset


def test_counts_customers_without_shuffling_a_row_per_customer_and_level(
    spark, tmp_path
):
    dataset_path = write_wide_dataset(tmp_path)

    with track_shuffle_rows(spark) as shuffle_row_counts:
        assert_matches_sql(
            run_book_subtotals(spark, dataset_path), dataset_path, BOOK_SUBTOTALS_SQL
        )

    assert max(shuffle_row_counts) <= N_TRADES
