"""Pairwise return correlations between the members of an index.

To avoid a self-join on date, each instrument's return series is collected into a single row. Each index is then
partitioned into tiles of bounded size, and each tile's correlations are computed with a few matrix multiplications.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from brokerbook.functions.dates import day_number
from brokerbook.functions.numeric import correlate, min_connected_ids
from brokerbook.operators.components import find_connected_components
from brokerbook.operators.joins import join_lookup
from brokerbook.operators.tiles import LEFT_BLOCK, RIGHT_BLOCK, partition_into_tiles
from brokerbook.plans.market.prices import member_returns
from brokerbook.sources.store import read_tables
from brokerbook.sources.workspace import materialize
from brokerbook.tables import INSTRUMENTS, PRICES

MIN_SHARED_DAYS = 20
MIN_CORRELATION = 0.8


def instrument_correlations(
    prices: DataFrame, instruments: DataFrame, min_days: int = MIN_SHARED_DAYS
) -> DataFrame:
    """Compute the Pearson correlation for each pair of index members sharing at least `min_days` return dates."""

    def correlate_pairs(left: pa.Table, right: pa.Table, same_block: bool) -> dict:
        n_days, correlation = correlate(left, right, min_days)
        has_min_days = n_days >= min_days
        rows, columns = np.nonzero(
            np.triu(has_min_days, 1) if same_block else has_min_days
        )
        left_ids = left["instrument_id"].to_numpy()[rows]
        right_ids = right["instrument_id"].to_numpy()[columns]
        return {
            "instrument_a": np.minimum(left_ids, right_ids),
            "instrument_b": np.maximum(left_ids, right_ids),
            "n_days": n_days[rows, columns],
            "correlation": pa.array(correlation[rows, columns], from_pandas=True),
        }

    schema = (
        "instrument_a bigint, instrument_b bigint, n_days bigint, correlation double"
    )
    correlations = _map_tiles(prices, instruments, min_days, correlate_pairs, schema)
    index_names = instruments.select(
        F.col("instrument_id").alias("instrument_a"), "index_name"
    )
    return correlations.join(index_names, "instrument_a").select(
        "index_name", *correlations.columns
    )


def correlated_instrument_groups(
    prices: DataFrame,
    instruments: DataFrame,
    threshold: float = MIN_CORRELATION,
    min_days: int = MIN_SHARED_DAYS,
) -> DataFrame:
    """Group instruments into connected components, linking pairs with an absolute correlation of at least `threshold`.

    Each tile reduces its edges to one per instrument before emitting them, so the graph Spark processes stays small
    even if all members of an index are correlated.
    """

    def find_spanning_edges(left: pa.Table, right: pa.Table, same_block: bool) -> dict:
        adjacency = np.abs(correlate(left, right, min_days)[1]) >= threshold
        if same_block:
            np.fill_diagonal(adjacency, True)
        ids = left["instrument_id"].to_numpy(), right["instrument_id"].to_numpy()
        return {
            "instrument_id": np.concatenate(ids),
            "linked_to": min_connected_ids(adjacency, *ids),
        }

    edges = _map_tiles(
        prices,
        instruments,
        min_days,
        find_spanning_edges,
        "instrument_id bigint, linked_to bigint",
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "instrument_id")
    sizes = roots.groupBy(F.col("root").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    group_id = F.coalesce("root", "instrument_id")
    grouped = instruments.join(roots, "instrument_id", "left").withColumn(
        "group_id", group_id
    )
    group_size = F.coalesce("group_size", F.lit(1)).alias("group_size")
    return join_lookup(grouped, sizes, "group_id").select(
        "instrument_id", "group_id", group_size
    )


def _map_tiles(
    prices: DataFrame,
    instruments: DataFrame,
    min_days: int,
    compare: Callable[[pa.Table, pa.Table, bool], dict],
    schema: str,
) -> DataFrame:
    """Apply `compare` once to each unordered pair of blocks within an index, including each block with itself."""
    point = F.struct(
        day_number(F.col("quote_date")).alias("days"),
        F.col("daily_return").alias("returns"),
    )
    series = materialize(
        member_returns(prices, instruments)
        .groupBy("instrument_id", "index_name")
        .agg(F.collect_list(point).alias("points"))
        .filter(F.size("points") >= min_days)
        .select("index_name", "instrument_id", "points.days", "points.returns")
    )

    def process_tile(tile_key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        _, left_block, right_block = tile_key
        same_block = left_block == right_block
        return pa.table(compare(left, left if same_block else right, same_block))

    def group_by_tile(df: DataFrame, condition: Column) -> GroupedData:
        # Both sides share the same lineage; toDF gives each distinct column IDs, which cogroup requires.
        return (
            df.filter(condition)
            .toDF(*df.columns)
            .groupBy("index_name", LEFT_BLOCK, RIGHT_BLOCK)
        )

    left, right = partition_into_tiles(series, series, "index_name")
    offset = F.col(RIGHT_BLOCK) - F.col(LEFT_BLOCK)
    return (
        group_by_tile(left, offset >= 0)
        .cogroup(group_by_tile(right, offset > 0))
        .applyInArrow(process_tile, schema)
    )


def run_instrument_correlations(
    spark: SparkSession, data_dir: str, min_days: int = MIN_SHARED_DAYS
) -> DataFrame:
    """Correlate the daily returns of the instruments within each index."""
    return instrument_correlations(
        *read_tables(spark, data_dir, PRICES, INSTRUMENTS), min_days
    )


def run_correlated_instrument_groups(
    spark: SparkSession, data_dir: str, threshold: float = MIN_CORRELATION
) -> DataFrame:
    """Group instruments with strongly correlated returns."""
    return correlated_instrument_groups(
        *read_tables(spark, data_dir, PRICES, INSTRUMENTS), threshold
    )
