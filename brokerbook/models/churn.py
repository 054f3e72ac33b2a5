"""Churn prediction: the probability that a customer makes no trade within a horizon after a cutoff date.

Labels are not yet known at the cutoff, so the model is trained on a cutoff one horizon earlier, whose label window is
complete. All features are relative to the cutoff, so they generalise from one cutoff to the next.
"""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.models.saving import save_model
from brokerbook.plans.basics import dated_trades
from brokerbook.sources.store import read_tables
from brokerbook.sources.workspace import materialize, output_folder
from brokerbook.tables import TRADES

CUTOFF = date(2020, 10, 1)
HORIZON_DAYS = 60
FEATURES = [
    "log_recency",
    "log_pace",
    "log_missed_days",
    "missed_days",
    "log_recent_days",
    "inverse_days",
]

_RECENT_DAYS = 30
# Cap on missed trading days, since longer inactivity adds no predictive signal.
_MAX_MISSED_DAYS = 10


def active_days(trades: DataFrame) -> DataFrame:
    """Return the distinct dates on which each customer bought or sold."""
    return dated_trades(trades).select("customer_id", "trade_date").distinct()


def build_churn_features(
    activity: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build features from pre-cutoff activity only, plus the `churned` label, for each customer with such activity.

    The most predictive feature is missed trading days: the usual trading frequency times the days since the last trade.
    """
    days_ago = F.datediff(F.lit(cutoff), "trade_date")
    days_before_cutoff = F.when(days_ago > 0, days_ago)
    customers = activity.groupBy("customer_id").agg(
        F.min(days_before_cutoff).alias("recency_days"),
        F.max(days_before_cutoff).alias("tenure_days"),
        F.count(days_before_cutoff).alias("n_days"),
        F.count_if(days_before_cutoff <= _RECENT_DAYS).alias("n_recent_days"),
        (~F.bool_or(days_ago.between(1 - horizon_days, 0))).alias("churned"),
    )
    frequency = F.col("n_days") / (
        F.col("tenure_days") - F.col("recency_days") + _RECENT_DAYS
    )
    missed_days = frequency * F.col("recency_days")
    features = [
        F.log("recency_days"),
        F.log(frequency),
        F.log1p(missed_days),
        F.least(missed_days, F.lit(_MAX_MISSED_DAYS)),
        F.log1p("n_recent_days"),
        1 / F.col("n_days"),
    ]
    return customers.filter(F.col("n_days") > 0).withColumns(
        dict(zip(FEATURES, features))
    )


def fit_churn(
    activity: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> PipelineModel:
    """Fit a logistic regression using only activity before the cutoff.

    One all-zero example per class acts as a prior. It keeps scores balanced and strictly between 0 and 1 when the
    history is too short to contain both classes.
    """
    history = activity.filter(F.col("trade_date") < cutoff)
    examples = build_churn_features(
        history, cutoff - timedelta(horizon_days), horizon_days
    )
    prior = activity.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0.0) for _ in FEATURES), "id"
    )
    training = materialize(
        examples.select(
            *FEATURES, F.col("churned").cast("double").alias("label")
        ).union(prior)
    )
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return Pipeline(
        stages=[assembler, LogisticRegression(regParam=0.001, tol=1e-5)]
    ).fit(training)


def score_churn(model: PipelineModel, customers: DataFrame) -> DataFrame:
    """Return the churn probability as `score` for each row from `build_churn_features`."""
    score = vector_to_array(F.col("probability"))[1].alias("score")
    return model.transform(customers).select(
        "customer_id", "recency_days", "churned", score
    )


def run_churn_scores(
    spark: SparkSession, data_dir: str, output: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Fit and save the churn model, then score customers as of the cutoff."""
    activity = materialize(active_days(*read_tables(spark, data_dir, TRADES)))
    model = fit_churn(activity, cutoff)
    save_model(model, output_folder(spark, output, "churn-model"))
    return score_churn(model, build_churn_features(activity, cutoff))
