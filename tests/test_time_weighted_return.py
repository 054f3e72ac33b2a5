"""Tests for time-weighted return on a dataset with many accounts, one of which holds every instrument."""

import pytest

from brokerbook.plans.performance.returns import run_time_weighted_return
from brokerbook.plans.performance.sql import TIME_WEIGHTED_RETURN_SQL
from tests.building import settings
from tests.comparing import assert_matches_sql, track_shuffle_rows
from tests.wide_book import N_CUSTOMERS, SMALL_BLOCKS_CONF, write_wide_dataset


@pytest.mark.parametrize(
    ("limits", "rows_per_customer"), [({}, 12), (SMALL_BLOCKS_CONF, 18)]
)
def test_compounds_returns_without_shuffling_daily_values(
    spark, tmp_path, limits, rows_per_customer
):
    dataset_path = write_wide_dataset(tmp_path)

    with settings(spark, limits), track_shuffle_rows(spark) as shuffle_row_counts:
        assert_matches_sql(
            run_time_weighted_return(spark, dataset_path),
            dataset_path,
            TIME_WEIGHTED_RETURN_SQL,
        )

    assert max(shuffle_row_counts) < rows_per_customer * N_CUSTOMERS
