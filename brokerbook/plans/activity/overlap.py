"""Instrument co-occurrence and portfolio similarity.

Both results are exact. Each uses its threshold to prune most pairs up front, and runs a tiled join on the rest.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brokerbook.functions.trades import is_buy
from brokerbook.operators.joins import WORD_BITS, join_lookup, single_bit_mask
from brokerbook.operators.ordered import OrderedGroups, running_agg
from brokerbook.operators.tiles import tiled_join
from brokerbook.plans.basics import holdings
from brokerbook.sources.store import read_tables
from brokerbook.sources.workspace import materialize
from brokerbook.tables import POSITION_KEY, TRADES

MIN_SHARED_HOLDERS = 5
MIN_PORTFOLIO_SIZE = 5
MIN_SIMILARITY = Fraction(7, 10)

_SIGNATURE_WORDS = 2


def co_held_instruments(
    trades: DataFrame, min_holders: int = MIN_SHARED_HOLDERS
) -> DataFrame:
    """Return the instrument pairs held together by at least `min_holders` customers, with their lift.

    An omnibus account holds nearly every instrument and would dominate the self-join output. However, the
    `min_holders` - 1 accounts with the most holdings cannot meet the threshold on their own. Candidate pairs are
    therefore generated from the other accounts only, and the largest accounts holding both are counted afterwards.
    """
    positions = materialize(holdings(trades).select(*POSITION_KEY))
    account_sizes = positions.groupBy("customer_id").count()
    largest_ids = [
        row.customer_id
        for row in account_sizes.orderBy(F.desc("count"), "customer_id").take(
            min_holders - 1
        )
    ]
    is_large_account = F.col("customer_id").isin(largest_ids)
    frequent_items = materialize(
        positions.groupBy("instrument_id")
        .agg(
            F.count("*").alias("n"),
            F.collect_list(F.when(is_large_account, F.col("customer_id"))).alias(
                "wide"
            ),
        )
        .filter(F.col("n") >= min_holders)
    )
    candidate_positions = (
        positions.filter(~is_large_account)
        .join(frequent_items, "instrument_id", "left_semi")
        .select(*POSITION_KEY)
    )
    candidate_pairs = tiled_join(
        candidate_positions.toDF("customer_id", "instrument_a"),
        candidate_positions.toDF("customer_id", "instrument_b"),
        "customer_id",
        F.col("instrument_a") < F.col("instrument_b"),
    )
    n_both = F.col("count") + F.size(F.array_intersect("wide_a", "wide_b"))
    n_customers = account_sizes.agg(F.count("*")).scalar()
    return (
        candidate_pairs.groupBy("instrument_a", "instrument_b")
        .count()
        .join(frequent_items.toDF("instrument_a", "n_a", "wide_a"), "instrument_a")
        .join(frequent_items.toDF("instrument_b", "n_b", "wide_b"), "instrument_b")
        .select("instrument_a", "instrument_b", n_both.alias("n_both"), "n_a", "n_b")
        .filter(F.col("n_both") >= min_holders)
        .withColumn(
            "lift",
            F.col("n_both").cast("double")
            * n_customers
            / (F.col("n_a").cast("double") * F.col("n_b")),
        )
    )


def similar_portfolios(
    trades: DataFrame,
    threshold: Fraction = MIN_SIMILARITY,
    min_size: int = MIN_PORTFOLIO_SIZE,
) -> DataFrame:
    """Return the customer pairs whose sets of purchased instruments have a Jaccard similarity of at least `threshold`.

    Identical sets are deduplicated into one portfolio before the search, so a popular savings plan adds no cost until
    portfolios are expanded back to customers at the end.
    """
    purchases = materialize(trades.filter(is_buy()).select(*POSITION_KEY).distinct())
    members = materialize(_assign_portfolios(purchases, min_size))
    portfolios = members.filter(F.col("customer_id") == F.col("portfolio"))
    items = materialize(
        purchases.join(portfolios, "customer_id").select(
            "portfolio", "size", "bits", "instrument_id"
        )
    )

    overlaps = (
        _candidate_pairs(items, threshold)
        .join(
            items.select(F.col("portfolio").alias("smaller"), "instrument_id"),
            "smaller",
        )
        .join(items, ["portfolio", "instrument_id"], "left_semi")
        .groupBy("smaller", "portfolio", "both_sizes")
        .agg(F.count("*").alias("n_shared"))
        .select(
            "smaller",
            "portfolio",
            "n_shared",
            (F.col("both_sizes") - F.col("n_shared")).alias("n_union"),
        )
        .filter(F.col("n_shared") >= _ceil_share(threshold, F.col("n_union")))
    )
    self_pairs = portfolios.filter(F.col("copies") > 1).select(
        "portfolio", "portfolio", "size", "size"
    )
    partners = members.select(
        F.col("portfolio").alias("smaller"), F.col("customer_id").alias("partner_id")
    )
    pairs = tiled_join(
        materialize(overlaps.union(self_pairs).join(partners, "smaller")),
        members.select("portfolio", "customer_id"),
        "portfolio",
        (F.col("smaller") != F.col("portfolio"))
        | (F.col("partner_id") < F.col("customer_id")),
    )
    return pairs.select(
        F.least("partner_id", "customer_id").alias("customer_a"),
        F.greatest("partner_id", "customer_id").alias("customer_b"),
        "n_shared",
        "n_union",
        (F.col("n_shared") / F.col("n_union")).alias("similarity"),
    )


def _assign_portfolios(purchases: DataFrame, min_size: int) -> DataFrame:
    """Assign each customer a `portfolio` id: the lowest customer id with the same 128-bit instrument fingerprint.

    Each instrument flips one bit in `bits`, so Hamming distance is a lower bound on the symmetric difference size.
    """
    bit_index = F.pmod(F.hash("instrument_id"), _SIGNATURE_WORDS * WORD_BITS)
    word_index = F.floor(bit_index / WORD_BITS)
    words = [
        F.bit_xor(F.when(word_index == i, single_bit_mask(bit_index)).otherwise(0))
        for i in range(_SIGNATURE_WORDS)
    ]
    customers = (
        purchases.groupBy("customer_id")
        .agg(
            F.count("*").alias("size"),
            F.array(*words).alias("bits"),
            F.array(
                *(
                    F.bit_xor(F.xxhash64(F.lit(seed), "instrument_id"))
                    for seed in (0, 1)
                )
            ).alias("fingerprint"),
        )
        .filter(F.col("size") >= min_size)
    )
    portfolios = customers.groupBy("size", "bits", "fingerprint").agg(
        F.min("customer_id").alias("portfolio"), F.count("*").alias("copies")
    )
    return join_lookup(customers, portfolios, ["size", "bits", "fingerprint"]).drop(
        "fingerprint"
    )


def _candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a superset of the similar portfolio pairs, as (`smaller`, `portfolio`, `both_sizes`).

    Uses prefix filtering (Bayardo, Ma and Srikant, 2007): with instruments sorted by ascending frequency, similar sets
    must have overlapping prefixes. The most common instruments are therefore rarely used as join keys.
    """
    frequencies = items.groupBy("instrument_id").agg(F.count("*").alias("frequency"))
    items_with_frequency = join_lookup(items, frequencies, "instrument_id")
    by_frequency = OrderedGroups(
        items_with_frequency, ["portfolio"], ["frequency", "instrument_id"]
    )

    def is_in_prefix(min_overlap: Fraction) -> Column:
        return (
            F.col("rank") <= F.col("size") - _ceil_share(min_overlap, F.col("size")) + 1
        )

    prefixes = materialize(
        by_frequency.scan(rank=running_agg(F.sum, F.lit(1)))
        .rows()
        .filter(is_in_prefix(threshold))
    )
    smaller_prefixes = prefixes.filter(
        is_in_prefix(2 * threshold / (1 + threshold))
    ).select(
        "instrument_id",
        F.col("portfolio").alias("smaller"),
        F.col("size").alias("smaller_size"),
        F.col("bits").alias("smaller_bits"),
    )
    combined_size = F.col("smaller_size") + F.col("size")
    hamming_distance = sum(
        F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("smaller_bits")[i]))
        for i in range(_SIGNATURE_WORDS)
    )
    is_candidate = (
        F.col("smaller_size").between(
            _ceil_share(threshold, F.col("size")), F.col("size")
        )
        & (
            (F.col("smaller_size") < F.col("size"))
            | (F.col("smaller") < F.col("portfolio"))
        )
        & (
            hamming_distance
            <= combined_size
            - 2 * _ceil_share(threshold / (1 + threshold), combined_size)
        )
    )
    pairs = tiled_join(
        smaller_prefixes, prefixes.select(*items.columns), "instrument_id", is_candidate
    )
    return pairs.select(
        "smaller", "portfolio", combined_size.alias("both_sizes")
    ).distinct()


def _ceil_share(share: Fraction, count: Column) -> Column:
    """Return `share * count`, rounded up to an integer."""
    return F.ceil(count * share.numerator / share.denominator)


def run_co_held_instruments(
    spark: SparkSession, data_dir: str, min_holders: int = MIN_SHARED_HOLDERS
) -> DataFrame:
    """Find the instruments that customers tend to hold together."""
    return co_held_instruments(*read_tables(spark, data_dir, TRADES), min_holders)


def run_similar_portfolios(
    spark: SparkSession, data_dir: str, threshold: Fraction = MIN_SIMILARITY
) -> DataFrame:
    """Find the customers who bought nearly the same instruments."""
    return similar_portfolios(*read_tables(spark, data_dir, TRADES), threshold)
