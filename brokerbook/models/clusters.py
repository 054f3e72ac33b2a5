"""Customer segmentation by k-means clustering of trading behaviour."""

from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.functions.money import safe_divide
from brokerbook.functions.trades import is_buy_or_sell, is_sell, notional
from brokerbook.models.saving import save_model
from brokerbook.plans.basics import with_instrument_labels
from brokerbook.session import run_concurrently
from brokerbook.sources.store import read_tables
from brokerbook.sources.workspace import materialize, output_folder
from brokerbook.tables import INSTRUMENTS, TRADES

FEATURES = ["log_trades", "log_value", "sell_share", "derivative_share"]
N_CLUSTERS = 5

_N_STARTS = 4


def build_behaviour_features(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute each customer's log trade count, log mean notional, and shares of sell and derivative trades."""
    trade_count = F.count("*")
    return (
        with_instrument_labels(
            trades.filter(is_buy_or_sell()), instruments, "instrument_type"
        )
        .groupBy("customer_id")
        .agg(
            F.log(trade_count).alias("log_trades"),
            F.log1p(safe_divide(F.sum(F.abs(notional())), trade_count)).alias(
                "log_value"
            ),
            (F.count_if(is_sell()) / trade_count).alias("sell_share"),
            (F.count_if(F.col("instrument_type") == "DERIVATIVE") / trade_count).alias(
                "derivative_share"
            ),
        )
    )


def fit_clusters(customers: DataFrame, clusters: int = N_CLUSTERS) -> PipelineModel:
    """Standardise the features and fit k-means, keeping the best of several runs to avoid poor local minima."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="unscaled")
    scaler = StandardScaler(inputCol="unscaled", outputCol="features", withMean=True)
    preprocessor = Pipeline(stages=[assembler, scaler]).fit(customers)
    scaled = preprocessor.transform(customers)
    # Unlike the default solver, the row solver handles fewer distinct customers than clusters.
    options = {
        "k": clusters,
        "predictionCol": "cluster",
        "maxIter": 50,
        "tol": 0.01,
        "solver": "row",
    }
    estimators = (KMeans(seed=seed, **options) for seed in range(_N_STARTS))
    models = run_concurrently(
        customers.sparkSession,
        *(partial(estimator.fit, scaled) for estimator in estimators)
    )
    return PipelineModel(
        [
            *preprocessor.stages,
            min(models, key=lambda model: model.summary.trainingCost),
        ]
    )


def run_customer_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    clusters: int = N_CLUSTERS,
) -> DataFrame:
    """Fit and save the scaling and clustering pipeline, then return each customer's cluster assignment."""
    customers = materialize(
        build_behaviour_features(*read_tables(spark, data_dir, TRADES, INSTRUMENTS))
    )
    if customers.isEmpty():
        return customers.withColumn("cluster", F.lit(0))
    model = fit_clusters(customers, clusters)
    save_model(model, output_folder(spark, output, "cluster-model"))
    return model.transform(customers).select(*customers.columns, "cluster")
