"""Tests for value at risk on a dataset with many accounts, one of which holds every instrument."""

import pytest

from brokerbook.plans.performance.risk import run_portfolio_value_at_risk
from brokerbook.plans.performance.sql import PORTFOLIO_VALUE_AT_RISK_SQL
from tests.building import settings
from tests.comparing import assert_matches_sql, track_shuffle_rows
from tests.wide_book import N_CUSTOMERS, SMALL_BLOCKS_CONF, write_wide_dataset


@pytest.mark.parametrize(
    ("limits", "rows_per_customer"), [({}, 12), (SMALL_BLOCKS_CONF, 18)]
)
def test_aggregates_losses_without_shuffling_daily_rows(
    spark, tmp_path, limits, rows_per_customer
):
    dataset_path = write_wide_dataset(tmp_path)

    with settings(spark, limits), track_shuffle_rows(spark) as shuffle_row_counts:
        assert_matches_sql(
            run_portfolio_value_at_risk(spark, dataset_path),
            dataset_path,
            PORTFOLIO_VALUE_AT_RISK_SQL,
        )

    assert max(shuffle_row_counts) < rows_per_customer * N_CUSTOMERS
