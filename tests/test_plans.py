"""Test the physical plan properties that determine how jobs scale beyond test-sized data."""

import re

from pyspark.sql import functions as F

from brokerbook.operators.keyed import absent_rows
from brokerbook.plans.portfolio.positions import latest_prices, mark_to_market
from brokerbook.plans.quality.coverage import valuation_gaps
from brokerbook.sources.store import read_tables
from brokerbook.streaming.trading import hourly_volume
from brokerbook.tables import INSTRUMENTS, PRICES, TRADES
from tests.building import settings
from tests.comparing import get_physical_plan

UNTRUNCATED_PLAN_CONF = {"spark.sql.maxMetadataStringLength": 1000}
# Simulate large inputs: disable automatic broadcast joins and lower the AQE partition size thresholds to a few KB.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.shuffle.partitions": 24,
}


def test_latest_prices_applies_partial_window_group_limit_before_shuffle(
    spark, small_book
):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(latest_prices(*read_tables(spark, small_book, PRICES))),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_book):
    with settings(spark, UNTRUNCATED_PLAN_CONF):
        plan = get_physical_plan(
            valuation_gaps(*read_tables(spark, small_book, TRADES, PRICES))
        )

    [scan] = [line for line in plan.splitlines() if "trades.parquet" in line]
    assert "PushedFilters: [In(direction, [BUY,SELL])]" in scan
    assert "execution_time" not in scan and "execution_price" not in scan


def test_hourly_volume_partially_aggregates_before_shuffle_without_broadcast(
    spark, small_book
):
    with settings(spark, LARGE_SCALE_CONF | UNTRUNCATED_PLAN_CONF):
        plan = get_physical_plan(
            hourly_volume(*read_tables(spark, small_book, TRADES, INSTRUMENTS))
        )

    pre_shuffle_plan = plan.split("trades.parquet")[0].rpartition("Exchange")[2]
    assert "partial_sum" in pre_shuffle_plan and "Join" not in pre_shuffle_plan


def test_skewed_instrument_partition_is_split_in_both_joins(spark, small_book):
    instrument = F.when(F.col("id") % 2 == 0, 1001).otherwise(F.col("id") % 1000 + 1000)
    trades_df = spark.range(40_000, numPartitions=8).select(
        "id", F.lit(""), F.lit("BUY"), "id", "id", instrument
    )
    dimension_dfs = read_tables(spark, small_book, PRICES, INSTRUMENTS)

    with settings(spark, LARGE_SCALE_CONF):
        positions_df = mark_to_market(
            trades_df.toDF(*TRADES.columns).to(TRADES.schema), *dimension_dfs
        )
        assert len(positions_df.collect()) == 40_000
        assert get_physical_plan(positions_df).count("skew=true") == 2


def test_null_execution_times_for_one_customer_do_not_cause_partition_skew(
    spark, small_book
):
    feed_df = spark.range(24_000).select(
        F.col("id").alias("row_id"), (F.col("id") % 1).alias("customer_id")
    )
    null_time_df = feed_df.withColumn(
        "execution_time", F.when(F.col("row_id") == 0, "noon")
    )

    with settings(spark, LARGE_SCALE_CONF):
        new_rows_df = absent_rows(
            null_time_df,
            *read_tables(spark, small_book, TRADES),
            TRADES.key,
            ["row_id"],
        )
        partition_sizes = [
            row["count"]
            for row in new_rows_df.groupBy(F.spark_partition_id()).count().collect()
        ]

    assert sum(partition_sizes) == 24_000 and max(partition_sizes) < 1500
