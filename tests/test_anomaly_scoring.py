"""Test the shuffle cost of trade anomaly scoring with automatic broadcast joins disabled."""

from brokerbook.models.anomalies import run_trade_anomaly_scores
from tests.building import settings
from tests.comparing import track_shuffle_rows
from tests.wide_book import N_TRADES, write_wide_dataset


def test_scoring_shuffles_trades_once(spark, tmp_path):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        scored_df = run_trade_anomaly_scores(spark, write_wide_dataset(tmp_path))
        with track_shuffle_rows(spark) as shuffle_row_counts:
            assert len(scored_df.collect()) == N_TRADES

    assert shuffle_row_counts.count(N_TRADES) == 1
