"""Anomaly scores for each trade relative to its customer, its instrument and the whole book.

Baselines use the median and interquartile range (IQR), which are robust to the outliers being detected. Estimates for
a customer or instrument with few trades are shrunk towards those of the instrument type. Every signal is expressed as
a z-score, and a trade's score is the maximum across its signals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.functions.dates import leading_date
from brokerbook.functions.money import AMOUNT
from brokerbook.operators.joins import broadcast_if_small, join_null_safe
from brokerbook.plans.basics import with_instrument_labels
from brokerbook.plans.quality.trades import with_market_price
from brokerbook.sources.location import Location
from brokerbook.sources.outputs import TableSet
from brokerbook.sources.store import read_tables
from brokerbook.sources.workspace import materialize, output_folder
from brokerbook.tables import INSTRUMENTS, PRICES, TRADES

ALERT_THRESHOLD = 6.0

_CUSTOMER_MEASURES = ("value",)
_INSTRUMENT_MEASURES = ("size", "price", "market_gap")
_PEER_GROUP_COLUMN = "instrument_type"
_BASE_COLUMNS = (*TRADES.columns, _PEER_GROUP_COLUMN, "market_price")
# Weight of the instrument-type prior, as an equivalent number of trades.
_PEER_PRIOR_TRADES = 10
# Minimum spread of each log-scaled measure, so that a low-variance history does not trigger alerts on small changes.
_MIN_SPREAD = {"value": 0.5, "size": 0.5, "price": 0.05, "market_gap": 0.02}
_IQR_PER_STDDEV = 1.349
_PERCENTILE_ACCURACY = 500


def add_trade_features(
    trades: DataFrame, prices: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Add the log-scaled measures and `form`, which combines a trade's direction and timestamp format.

    Non-positive amounts are clamped to the smallest positive amount, which makes them extreme outliers.
    """
    dated = trades.withColumn("trade_date", leading_date(F.col("execution_time")))
    enriched = with_instrument_labels(
        with_market_price(dated, prices), instruments, "instrument_type"
    ).select(*_BASE_COLUMNS)
    return materialize(enriched).select("*", *_measure_columns())


def _measure_columns() -> list[Column]:
    """Return the feature columns. They are larger than the source row, so they are never written or shuffled with it."""

    def clamped_log(name: str) -> Column:
        return F.log(F.greatest(F.col(name).cast("double"), F.lit(10.0**-AMOUNT.scale)))

    return [
        (clamped_log("execution_size") + clamped_log("execution_price")).alias("value"),
        clamped_log("execution_size").alias("size"),
        clamped_log("execution_price").alias("price"),
        (clamped_log("execution_price") - F.log("market_price")).alias("market_gap"),
        F.concat_ws(
            "@", "direction", F.translate("execution_time", "123456789", "0" * 9)
        ).alias("form"),
    ]


@dataclass(frozen=True)
class TradingBaseline:
    """The centre and spread of each measure per customer and per instrument, and a rarity score for each `form`."""

    customers: DataFrame
    instruments: DataFrame
    forms: DataFrame

    @classmethod
    def fit(cls, features: DataFrame) -> TradingBaseline:
        frequency = F.count("*") / features.count()
        return cls(
            _build_profiles(features, "customer_id", _CUSTOMER_MEASURES),
            _build_profiles(features, "instrument_id", _INSTRUMENT_MEASURES),
            # Convert the frequency to the z-score at which a normal density falls to that fraction of its peak.
            features.groupBy("form").agg(
                F.sqrt(2 * F.log(1 / frequency)).alias("rarity")
            ),
        )

    @classmethod
    def load(cls, location: Location) -> TradingBaseline:
        return cls(*TableSet(location).read("customers", "instruments", "forms"))

    def save(self, location: Location) -> TradingBaseline:
        """Save the model and return a copy backed by the saved tables."""
        return TradingBaseline(*TableSet(location).replace(**vars(self)))

    def score(self, features: DataFrame) -> DataFrame:
        """Return each trade with its `score`, the highest-scoring signal as `reason`, and an `is_anomaly` flag."""

        def abs_z_score(measure: str) -> Column:
            return F.abs(F.col(measure) - F.col(f"{measure}_centre")) / F.col(
                f"{measure}_spread"
            )

        signals = {
            "value_for_customer": abs_z_score("value"),
            "size_for_instrument": abs_z_score("size"),
            # Quotes can be wrong too, so accept a price near either the day's quote or the instrument's baseline.
            "price_off_market": F.least(
                abs_z_score("market_gap"), abs_z_score("price")
            ),
            "rare_direction_or_time": F.coalesce("rarity", F.lit(ALERT_THRESHOLD)),
        }
        top_signal = F.greatest(
            *(
                F.struct(z.alias("score"), F.lit(name).alias("reason"))
                for name, z in signals.items()
            )
        )
        return (
            join_null_safe(
                features.select(*_BASE_COLUMNS),
                self.customers,
                ["customer_id", _PEER_GROUP_COLUMN],
                "left",
            )
            .join(
                broadcast_if_small(self.instruments.drop(_PEER_GROUP_COLUMN)),
                "instrument_id",
                "left",
            )
            .select("*", *_measure_columns())
            .join(broadcast_if_small(self.forms), "form", "left")
            .withColumn("worst", top_signal)
            .select(*TRADES.columns, "market_price", "worst.*")
            .withColumn("is_anomaly", F.col("score") >= ALERT_THRESHOLD)
        )


def _build_profiles(
    features: DataFrame, entity_col: str, measures: Sequence[str]
) -> DataFrame:
    """Compute each measure's centre and spread per entity and instrument type, shrunk towards the type's values."""

    def quartile_aggs(prefix: str) -> list[Column]:
        return [
            F.percentile_approx(name, [0.25, 0.5, 0.75], _PERCENTILE_ACCURACY).alias(
                prefix + name
            )
            for name in measures
        ]

    def shrink_quartile(name: str, index: int) -> Column:
        entity = F.col(f"own_{name}")[index]
        peer = F.col(f"peer_{name}")[index]
        count = F.col(f"n_{name}")
        return (count * entity + _PEER_PRIOR_TRADES * peer) / (
            count + _PEER_PRIOR_TRADES
        )

    counts = (F.count(name).alias(f"n_{name}") for name in measures)
    entity_stats = features.groupBy(entity_col, _PEER_GROUP_COLUMN).agg(
        *quartile_aggs("own_"), *counts
    )
    peer_stats = features.groupBy(_PEER_GROUP_COLUMN).agg(*quartile_aggs("peer_"))
    columns = []
    for name in measures:
        spread = (shrink_quartile(name, 2) - shrink_quartile(name, 0)) / _IQR_PER_STDDEV
        columns.append(shrink_quartile(name, 1).alias(f"{name}_centre"))
        columns.append(
            F.greatest(spread, F.lit(_MIN_SPREAD[name])).alias(f"{name}_spread")
        )
    return join_null_safe(entity_stats, peer_stats, [_PEER_GROUP_COLUMN]).select(
        entity_col, _PEER_GROUP_COLUMN, *columns
    )


def run_trade_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the trading baseline, then score every trade against it."""
    features = add_trade_features(
        *read_tables(spark, data_dir, TRADES, PRICES, INSTRUMENTS)
    )
    return (
        TradingBaseline.fit(features)
        .save(output_folder(spark, output, "anomaly-model"))
        .score(features)
    )
