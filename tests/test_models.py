"""Evaluate the models on held-out data and check that they handle edge-case and empty datasets."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from brokerbook.models.anomalies import (
    TradingBaseline,
    add_trade_features,
    run_trade_anomaly_scores,
)
from brokerbook.models.churn import (
    CUTOFF,
    active_days,
    build_churn_features,
    run_churn_scores,
    score_churn,
)
from brokerbook.models.clusters import FEATURES, run_customer_clusters
from brokerbook.models.recommendations import (
    LatentClassModel,
    run_instrument_recommendations,
)
from brokerbook.models.saving import load_model
from brokerbook.plans.sql import PRICED_TRADES, TRADE_COLUMNS
from brokerbook.sources.store import read_tables
from brokerbook.tables import INSTRUMENTS, PRICES, TRADES
from tests.building import write_dataset
from tests.comparing import assert_rows, run_sql


def query_priced_trades(dataset_path: str, query: str) -> list[tuple]:
    return run_sql(dataset_path, f"WITH {PRICED_TRADES} {query}").fetchall()


@pytest.fixture
def awkward_past(awkward_book, tmp_path) -> str:
    """Write a dataset of the edge-case trades dated before the cutoff and return its path."""
    trades = query_priced_trades(
        awkward_book,
        f"SELECT {TRADE_COLUMNS} FROM dated_trades WHERE trade_date < '{CUTOFF}'",
    )
    return write_dataset(tmp_path / "past", {TRADES: trades})


def test_five_clusters_explain_most_of_the_variance(spark, medium_book):
    customers = run_customer_clusters(spark, medium_book).toPandas()
    features = customers[FEATURES].to_numpy()
    clusters = customers["cluster"].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)

    assert set(clusters) == set(range(5))
    distances = np.array(
        [
            ((scaled - scaled[clusters == c].mean(axis=0)) ** 2).sum(axis=1)
            for c in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == clusters).mean() >= 0.9
    assert np.choose(clusters, distances).sum() <= 0.45 * (scaled**2).sum()


def test_cluster_features_match_sql_and_saved_model_reproduces_assignments(
    spark, awkward_book, folder
):
    result = run_customer_clusters(spark, awkward_book, folder.path)

    features_sql = """SELECT customer_id, ln(count(*)), ln(1 + avg(abs(amount))), avg((side = -1)::INT),
                         count(*) FILTER (instrument_type = 'DERIVATIVE') / count(*)
                  FROM priced_trades LEFT JOIN instruments USING (instrument_id) WHERE side <> 0 GROUP BY 1"""
    assert_rows(result.drop("cluster"), query_priced_trades(awkward_book, features_sql))
    assert_rows(
        load_model(folder).transform(result.drop("cluster")).select(*result.columns),
        result,
    )


def test_churn_scores_meet_auc_and_calibration_thresholds(spark, medium_book):
    customers = run_churn_scores(spark, medium_book).toPandas()
    n_churned = customers["churned"].sum()
    n_retained = (~customers["churned"]).sum()
    rank_sum = customers["score"].rank()[customers["churned"]].sum()

    assert (rank_sum - n_churned * (n_churned + 1) / 2) / (
        n_churned * n_retained
    ) >= 0.8
    assert customers["score"].mean() == pytest.approx(
        customers["churned"].mean(), abs=0.1
    )


def test_churn_labels_match_sql_and_scores_have_no_data_leakage(
    spark, awkward_book, awkward_past, folder
):
    result = run_churn_scores(spark, awkward_book, folder.path)

    labels_sql = f"""SELECT customer_id, DATE '{CUTOFF}' - max(trade_date) FILTER (trade_date < '{CUTOFF}') AS recency,
                        count(*) FILTER (trade_date - DATE '{CUTOFF}' BETWEEN 0 AND 59) = 0
                 FROM dated_trades GROUP BY 1 HAVING recency > 0"""
    assert_rows(result.drop("score"), query_priced_trades(awkward_book, labels_sql))
    assert_rows(
        result.drop("churned"), run_churn_scores(spark, awkward_past).drop("churned")
    )
    features_df = build_churn_features(
        active_days(*read_tables(spark, awkward_book, TRADES)), CUTOFF
    )
    assert_rows(score_churn(load_model(folder), features_df), result)


def get_purchases_by_customer(dataset_path: str, predicate: str) -> dict[int, set]:
    query = f"SELECT customer_id, list(instrument_id) FROM dated_trades WHERE side = 1 AND {predicate} GROUP BY 1"
    return defaultdict(
        set,
        {
            customer: set(instruments)
            for customer, instruments in query_priced_trades(dataset_path, query)
        },
    )


def test_recommendations_outperform_popularity_baseline(spark, medium_book):
    train, holdout = (
        get_purchases_by_customer(medium_book, f"trade_date {op} '{CUTOFF}'")
        for op in ("<", ">=")
    )
    buyer_counts = Counter(
        instrument for purchased in train.values() for instrument in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda instrument: (-buyer_counts[instrument], instrument)
    )
    baseline_hits = sum(
        len(
            holdout[customer].intersection(
                [i for i in popular if i not in purchased][:10]
            )
        )
        for customer, purchased in train.items()
    )

    result = run_instrument_recommendations(spark, medium_book).collect()

    assert (
        sum(row.instrument_id in holdout[row.customer_id] for row in result)
        >= 1.2 * baseline_hits
    )


def test_recommendations_are_top_scoring_candidates_and_have_no_data_leakage(
    spark, awkward_book, awkward_past, folder, tight_limits
):
    result = run_instrument_recommendations(spark, awkward_book, folder.path)

    model = LatentClassModel.load(folder)
    purchases = get_purchases_by_customer(awkward_book, f"trade_date < '{CUTOFF}'")
    latent_classes = dict(model.customers.collect())
    scores = {
        (row.taste, row.instrument_id): row.score for row in model.scores.collect()
    }
    expected = []
    for customer, instruments in purchases.items():
        ranked = sorted(
            (-scores[latent_classes[customer], i], i)
            for i in set().union(*purchases.values()) - instruments
        )
        expected += [
            (customer, rank, i, -score)
            for rank, (score, i) in enumerate(ranked[:10], start=1)
        ]
    assert_rows(result, expected)
    assert_rows(result, run_instrument_recommendations(spark, awkward_past))


def test_fat_finger_errors_are_flagged_and_normal_trades_are_not(
    spark, medium_book, folder
):
    scored_df = run_trade_anomaly_scores(spark, medium_book, folder.path)
    model, (prices_df, instruments_df) = TradingBaseline.load(folder), read_tables(
        spark, medium_book, PRICES, INSTRUMENTS
    )
    normal_df = scored_df.filter(~F.col("is_anomaly")).select(*TRADES.columns)

    def compute_detection_rate(column: str, factor: float) -> float:
        corrupted_df = normal_df.withColumn(
            column, (F.col(column) * factor).cast(TRADES.types[column])
        )
        rescored_df = model.score(
            add_trade_features(corrupted_df, prices_df, instruments_df)
        )
        return rescored_df.agg(F.avg(F.col("is_anomaly").cast("int"))).first()[0]

    assert normal_df.count() >= 0.99 * scored_df.count()
    assert compute_detection_rate("execution_price", 100) >= 0.99
    assert compute_detection_rate("execution_price", 0.01) >= 0.99
    assert compute_detection_rate("execution_size", -1) >= 0.99


def test_every_edge_case_trade_gets_a_finite_score(spark, awkward_book):
    scored_df = run_trade_anomaly_scores(spark, awkward_book)
    assert_rows(
        scored_df.select(*TRADES.columns),
        query_priced_trades(awkward_book, "FROM trades"),
    )
    assert all(
        0 <= row.score < float("inf") and row.reason for row in scored_df.collect()
    )


@pytest.mark.parametrize(
    "trades", [[], [(1, "2020-09-01", "BUY", 1, 1, 1)]], ids=["no trade", "one trade"]
)
def test_models_handle_empty_and_single_trade_datasets(spark, tmp_path, trades):
    dataset_path = write_dataset(
        tmp_path, {TRADES: trades, PRICES: [], INSTRUMENTS: []}
    )
    for job in (run_customer_clusters, run_churn_scores, run_trade_anomaly_scores):
        assert len(job(spark, dataset_path).collect()) == len(trades)
    assert run_instrument_recommendations(spark, dataset_path).collect() == []
