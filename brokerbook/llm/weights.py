"""Sum the weights of each row's keys using a lookup table that is too large for a task's memory.

A plain join would shuffle one row per key occurrence, which is more data than the source texts. Instead, the table is
hash-partitioned, and the keys of thousands of rows are shuffled to each partition as one compressed bundle.
Hot partitions are salted and replicated across several lanes, so task size is bounded regardless of input size or skew.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brokerbook.functions.money import zero_if_null
from brokerbook.llm.arrays import compress_ints, run_starts, decompress_ints
from brokerbook.session import get_shuffle_partitions
from brokerbook.sources.workspace import materialize

KEYS_PER_PART = 2**20
LOOKUPS_PER_LANE = 2**23

_LOOKUPS_PER_BATCH = 2**19
# Keys are first reduced modulo a prime so that keys with a common factor still spread over all partitions.
_PRIME = 2**20 - 3
_BUNDLE_SCHEMA = "part long, uses long, key_steps binary, owners binary"
_ROWS_PER_TASK = 2**33

BatchMap = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def map_and_sum_weights(
    df: DataFrame,
    map_batches: BatchMap,
    schema: StructType,
    weights: DataFrame,
    keys_per_part: int = KEYS_PER_PART,
    lookups_per_lane: int = LOOKUPS_PER_LANE,
) -> DataFrame:
    """Apply `df.mapInArrow(map_batches, schema)` and replace each row's `keys` array with its total `weight`.

    `weights` is a materialized table of `key` and `weight`. Duplicate keys count once per occurrence, and missing keys
    contribute zero. Keys are bundled in the process that computes them, so each task needs only one Python worker.
    A task holds about `keys_per_part` weights and looks up about `lookups_per_lane` keys; neither affects the result.
    """
    n_partitions = max(-(-weights.count() // keys_per_part), 1)
    row_schema = StructType([field for field in schema if field.name != "keys"])
    combined_schema = StructType.fromDDL(f"{_BUNDLE_SCHEMA}, owner long").add(
        "row", row_schema
    )
    # Materialize rows and bundles together so that their row ids stay consistent even if a task is retried.
    combined = materialize(
        df.mapInArrow(
            lambda batches: _split_rows_and_bundles(map_batches(batches), n_partitions),
            combined_schema.toNullable(),
        )
    )
    bundles = combined.filter(F.isnull("owner")).drop("owner", "row")
    totals = _look_up_weights(
        bundles,
        weights.withColumn("part", _partition_id(F.col("key"), n_partitions)),
        lookups_per_lane,
    )
    joined = combined.filter(F.isnotnull("owner")).join(totals, "owner", "left")
    return joined.select("row.*", zero_if_null(F.col("weight")).alias("weight"))


def _look_up_weights(
    bundles: DataFrame, weights: DataFrame, lookups_per_lane: int
) -> DataFrame:
    """Return the total `weight` for each row id (`owner`) in the bundles."""
    lane_counts = bundles.groupBy("part").agg(
        F.ceil(F.sum("uses") / lookups_per_lane).alias("lanes")
    )

    def salt_and_group(df: DataFrame, salt: Column) -> GroupedData:
        salted = (
            df.join(F.broadcast(lane_counts), "part")
            .withColumn("lane", salt)
            .drop("lanes")
        )
        return salted.repartition(
            get_shuffle_partitions(df.sparkSession), "part", "lane"
        ).groupBy("part", "lane")

    grouped_bundles = salt_and_group(bundles, F.pmod(F.xxhash64("owners"), "lanes"))
    grouped_weights = salt_and_group(
        weights, F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    partial_sums = grouped_bundles.cogroup(grouped_weights).applyInArrow(
        _sum_weights_by_owner, "owner long, weight double"
    )
    return partial_sums.groupBy("owner").agg(F.sum("weight").alias("weight"))


def _partition_id(keys: Column | np.ndarray, n_partitions: int) -> Column | np.ndarray:
    """Compute partition ids that match in Spark and NumPy, whose `%` differs in sign for negative numbers."""
    return (keys % _PRIME + _PRIME) % _PRIME % n_partitions


def _split_rows_and_bundles(
    batches: Iterable[pa.RecordBatch], n_partitions: int
) -> Iterator[pa.RecordBatch]:
    """Yield the rows without their keys, plus the key bundles. Each record type has nulls in the other's columns."""
    next_row_id = TaskContext.get().partitionId() * _ROWS_PER_TASK
    for batch in _coalesce_batches(batches):
        row_ids = next_row_id + np.arange(len(batch))
        next_row_id = next_row_id + len(batch)
        key_row_ids = np.repeat(
            row_ids, batch["keys"].value_lengths().fill_null(0).to_numpy()
        )
        bundles = _bundle_keys(
            batch["keys"].flatten().to_numpy(), key_row_ids, n_partitions
        )
        tables = [
            bundles,
            pa.table(
                {"owner": row_ids, "row": batch.drop_columns("keys").to_struct_array()}
            ),
        ]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine batches until they are large enough to compress well."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch) + len(batch["keys"].flatten())
        if size >= _LOOKUPS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, size = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _bundle_keys(keys: np.ndarray, row_ids: np.ndarray, n_partitions: int) -> pa.Table:
    """Build one bundle per partition: its lookup count, its sorted and delta-encoded keys, and each key's row id."""
    partition_ids = _partition_id(keys, n_partitions)
    order = np.lexsort((keys, partition_ids))
    partition_ids, keys, row_ids = partition_ids[order], keys[order], row_ids[order]
    bounds = np.append(run_starts(partition_ids), len(keys))
    columns = {
        "part": partition_ids[bounds[:-1]],
        "uses": np.diff(bounds),
        "key_steps": pa.array(
            [
                compress_ints(np.diff(keys[start:end], prepend=0))
                for start, end in pairwise(bounds)
            ],
            pa.binary(),
        ),
        "owners": pa.array(
            [compress_ints(row_ids[start:end]) for start, end in pairwise(bounds)],
            pa.binary(),
        ),
    }
    return pa.table(columns)


def _sum_weights_by_owner(bundles: pa.Table, part: pa.Table) -> pa.Table:
    """Look up the bundled keys in one partition of the weight table and sum the weights per row id (`owner`)."""
    key_index = pd.Index(part["key"].to_numpy())
    weights = np.append(part["weight"].to_numpy(), 0)
    row_ids, sums = [], []
    for key_deltas, compressed_row_ids in zip(bundles["key_steps"], bundles["owners"]):
        codes, unique_row_ids = pd.factorize(
            decompress_ints(compressed_row_ids.as_py())
        )
        row_ids.append(unique_row_ids)
        sums.append(
            np.bincount(
                codes,
                weights[
                    key_index.get_indexer(
                        np.cumsum(decompress_ints(key_deltas.as_py()))
                    )
                ],
            )
        )
    return pa.table(
        {
            "owner": pa.chunked_array(row_ids, pa.int64()),
            "weight": pa.chunked_array(sums, pa.float64()),
        }
    )
