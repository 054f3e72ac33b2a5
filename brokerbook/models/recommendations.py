"""Recommend the instruments that each customer is likely to buy next.

This is a latent class mixture model: each class (the `taste` column) has its own distribution over instruments. It is
fitted by expectation maximisation, where each step is a join and a sum. It builds no instrument or customer pairs, and
partial aggregation handles hot keys such as omnibus accounts and very popular instruments.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.functions.trades import is_buy
from brokerbook.operators.joins import join_lookup
from brokerbook.operators.keyed import top_n_per_key
from brokerbook.operators.ordered import OrderedGroups, running_agg
from brokerbook.plans.basics import dated_trades
from brokerbook.sources.location import Location
from brokerbook.sources.outputs import TableSet
from brokerbook.sources.store import read_tables
from brokerbook.sources.workspace import materialize, output_folder
from brokerbook.tables import POSITION_KEY, TRADES

CUTOFF = date(2020, 10, 1)
MAX_WEIGHT = 20

_LATENT_CLASSES = [f"taste_{index:02d}" for index in range(16)]
_ITERATIONS = 8
# Pseudo-count per class, distributed by global popularity, which shrinks small classes towards the global distribution.
_PRIOR_PURCHASES = 100


@dataclass(frozen=True)
class LatentClassModel:
    """Each customer's latent class (`taste`) and each instrument's share of every class's purchases (`score`)."""

    customers: DataFrame
    scores: DataFrame

    @classmethod
    def fit(
        cls, purchases: DataFrame, max_weight: int = MAX_WEIGHT
    ) -> LatentClassModel:
        """Fit the model on all distinct (customer_id, instrument_id) pairs.

        Each pair has weight 1, but a customer's total is capped at `max_weight` so no omnibus account dominates a class.
        """
        # Initialise classes by MinHash, since customers with overlapping purchases tend to share their minimum hash.
        initial_class = F.lit(_LATENT_CLASSES)[
            F.pmod(F.min(F.xxhash64("instrument_id")), len(_LATENT_CLASSES)).cast("int")
        ]
        weight = F.least(max_weight / F.count("*"), F.lit(1.0))
        buyers = purchases.groupBy("customer_id").agg(
            weight.alias("weight"), initial_class.alias("taste")
        )
        weighted = materialize(join_lookup(purchases, buyers, "customer_id"))
        shares = _compute_instrument_shares(_one_hot_memberships(weighted))
        for _ in range(_ITERATIONS - 1):
            shares = _compute_instrument_shares(
                join_lookup(
                    weighted, _compute_memberships(weighted, shares), "customer_id"
                )
            )

        top_class = F.greatest(
            *(
                F.struct(F.col(name).alias("share"), F.lit(name).alias("name"))
                for name in _LATENT_CLASSES
            )
        )
        customers = materialize(
            _compute_memberships(weighted, shares).select(
                "customer_id", top_class["name"].alias("taste")
            )
        )
        # The final scores use integer counts, so they do not depend on floating-point summation order.
        assigned_purchases = purchases.join(customers, "customer_id").withColumn(
            "weight", F.lit(1.0)
        )
        scores = _compute_instrument_shares(_one_hot_memberships(assigned_purchases))
        return cls(
            customers,
            scores.unpivot("instrument_id", _LATENT_CLASSES, "taste", "score"),
        )

    @classmethod
    def load(cls, location: Location) -> LatentClassModel:
        return cls(*TableSet(location).read("customers", "scores"))

    def save(self, location: Location) -> LatentClassModel:
        """Save the model and return a copy backed by the saved tables."""
        return LatentClassModel(
            *TableSet(location).replace(customers=self.customers, scores=self.scores)
        )

    def recommend(self, purchases: DataFrame, top_n: int = 10) -> DataFrame:
        """Return the `top_n` highest-scoring instruments that each customer has not yet bought.

        For a customer who bought n instruments, these are always within their class's first n + `top_n` ranks, so
        limiting the candidates to those ranks still gives an exact result.
        """
        by_score = OrderedGroups(
            self.scores, ["taste"], [F.desc("score"), "instrument_id"]
        )
        ranking = by_score.scan(rank=running_agg(F.sum, F.lit(1))).rows()
        candidates = (
            self.customers.join(purchases.groupBy("customer_id").count(), "customer_id")
            .withColumn("rank", F.explode(F.sequence(F.lit(1), F.col("count") + top_n)))
            .join(ranking, ["taste", "rank"])
            .join(purchases, list(POSITION_KEY), "left_anti")
        )
        recommendations = top_n_per_key(candidates, ["customer_id"], ["rank"], top_n)
        return recommendations.select("customer_id", "place", "instrument_id", "score")


def purchases_before(trades: DataFrame, cutoff: date) -> DataFrame:
    """Return the distinct (customer_id, instrument_id) pairs with a buy before the cutoff date."""
    buys = trades.filter(is_buy() & (F.col("execution_time") < cutoff.isoformat()))
    return dated_trades(buys).select(*POSITION_KEY).distinct()


def _per_class_columns(sql_template: str) -> list[Column]:
    """Build one column per latent class from a SQL template, substituting the class name for {taste}."""
    return [
        F.expr(f"{sql_template.format(taste=name)} AS {name}")
        for name in _LATENT_CLASSES
    ]


def _one_hot_memberships(purchases: DataFrame) -> DataFrame:
    return purchases.select(
        "instrument_id", "weight", *_per_class_columns("double(taste = '{taste}')")
    )


def _compute_instrument_shares(purchases: DataFrame) -> DataFrame:
    """M-step: compute each instrument's smoothed share of each class from purchases with class memberships."""
    by_instrument = purchases.groupBy("instrument_id")
    counts = materialize(
        by_instrument.agg(
            F.sum("weight").alias("everyone"),
            *_per_class_columns("sum(weight * {taste})"),
        )
    )
    totals = counts.agg(
        F.struct(
            F.sum("everyone").alias("everyone"), *_per_class_columns("sum({taste})")
        )
    ).scalar()
    return (
        counts.withColumns({"total": totals, "prior": F.lit(_PRIOR_PURCHASES)})
        .withColumn("in_book", F.col("everyone") / F.col("total.everyone"))
        .select(
            "instrument_id",
            *_per_class_columns(
                "({taste} + prior * in_book) / (total.{taste} + prior)"
            ),
        )
    )


def _compute_memberships(purchases: DataFrame, shares: DataFrame) -> DataFrame:
    """E-step: compute the posterior probability of each class given a customer's purchases."""
    return (
        purchases.join(shares, "instrument_id")
        .groupBy("customer_id")
        .agg(*_per_class_columns("sum(weight * ln({taste}))"))
        .withColumn("best", F.greatest(*_LATENT_CLASSES))
        .select("customer_id", *_per_class_columns("exp({taste} - best)"))
        .withColumn("total", F.expr(" + ".join(_LATENT_CLASSES)))
        .select("customer_id", *_per_class_columns("{taste} / total"))
    )


def run_instrument_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = CUTOFF,
    top_n: int = 10,
    max_weight: int = MAX_WEIGHT,
) -> DataFrame:
    """Fit and save the latent class model on purchases before the cutoff, then recommend instruments."""
    purchases = materialize(
        purchases_before(*read_tables(spark, data_dir, TRADES), cutoff)
    )
    model = LatentClassModel.fit(purchases, max_weight).save(
        output_folder(spark, output, "taste-model")
    )
    return model.recommend(purchases, top_n)
