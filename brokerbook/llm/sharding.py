"""Size-limited sharding with extendible hashing (Fagin et al., 1979).

A bucket holds the documents that share a hash prefix. The root bucket holds the whole corpus, and a bucket is split on
the next bit only while it exceeds the byte limit. As the corpus grows, some shards split and documents in the other
shards keep their assignment.

A bucket ID is a leading 1 bit followed by the hash prefix, so the children of bucket `n` are `2n` and `2n + 1`. The
directory maps fixed-length hash prefixes to shards. It is built level by level, adding a deeper level only for buckets
that are still oversized, and is joined as a regular lookup table. No Python runs on the executors.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerbook.llm.corpus import text_or_empty
from brokerbook.operators.joins import join_lookup
from brokerbook.operators.ordered import OrderedGroups, running_agg
from brokerbook.sources.location import Location
from brokerbook.sources.workspace import materialize

SHARD_BYTES = 64 * 2**20

_HASH_BITS = 62
_LEVEL_BITS = 16


def assign_shards(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add or replace the `shard_id` and `shard_bytes` (total text size of the shard) columns.

    Rows are hashed on `doc_id` and text. Duplicate rows that would overflow a shard are also salted with their row
    number, so a shard exceeds the limit only when it consists of a single oversized document.
    """
    if shard_bytes < 1:
        raise ValueError("a shard must be allowed at least one byte")
    rows = documents.drop("shard_id", "shard_bytes").select(
        F.struct("*").alias("document"),
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
    )
    rows, sizes = _salt_duplicate_rows(
        rows.withColumn("address", _hash_address()), shard_bytes
    )
    levels = _build_shard_directory(sizes, shard_bytes)

    def join_directory_level(df: DataFrame, depth: int) -> DataFrame:
        joined_df = join_lookup(
            df.withColumn("prefix", _address_prefix(depth)), levels[depth], "prefix"
        )
        return joined_df.withColumn("shard", F.coalesce("shard", "entry")).drop("entry")

    return reduce(
        join_directory_level, levels, rows.withColumn("shard", F.lit(None))
    ).select("document.*", "shard.*")


def write_shards(
    documents: DataFrame, output_dir: Location, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per shard to a new directory, partitioned by `shard_id`, and return the written rows."""
    sharded_df = assign_shards(documents, shard_bytes).drop("shard_bytes")
    sharded_df.repartition("shard_id").write.parquet(
        output_dir.path, partitionBy="shard_id"
    )
    return output_dir.spark.read.schema(sharded_df.schema).parquet(output_dir.path)


def hash_prefix(shard_id: Column) -> Column:
    """Return the shard's hash prefix as a bit string. Its length is the shard's local depth."""
    return F.substr(F.bin(shard_id), F.lit(2))


def _hash_address(*salt_columns: str) -> Column:
    digest = F.xxhash64(
        "document.doc_id", text_or_empty("document.text"), *salt_columns
    )
    return F.shiftrightunsigned(digest, 64 - _HASH_BITS).bitwiseOR(1 << _HASH_BITS)


def _salt_duplicate_rows(
    rows: DataFrame, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows and their materialized sizes, salting the addresses of duplicates that would overflow a shard.

    Duplicate rows hash to the same address, so bucket splitting alone cannot separate them.
    """
    sizes = materialize(rows.select("address", "n_bytes"))
    address_stats = sizes.groupBy("address").agg(
        ((F.sum("n_bytes") > max_bytes) & (F.count("*") > 1)).alias("is_pile")
    )
    hot_keys = address_stats.filter("is_pile").select("address")
    if hot_keys.isEmpty():
        return rows, sizes
    hot_keys = materialize(hot_keys)
    skewed_df = materialize(
        join_lookup(rows, hot_keys, "address", "left_semi").withColumn(
            "tie", F.monotonically_increasing_id()
        )
    )
    numbered_df = (
        OrderedGroups(skewed_df, ["address"], ["tie"])
        .scan(repeat=running_agg(F.sum, F.lit(1)))
        .rows()
    )
    salted_df = materialize(numbered_df.withColumn("address", _hash_address("repeat")))

    def replace_skewed_rows(df: DataFrame) -> DataFrame:
        return join_lookup(df, hot_keys, "address", "left_anti").unionByName(
            salted_df.select(*df.columns)
        )

    return replace_skewed_rows(rows), replace_skewed_rows(sizes)


def _build_shard_directory(sizes: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """Build `prefix` to `entry` lookup tables, keyed by prefix length. A null `entry` is resolved at a deeper level."""
    levels, depth = {}, 0
    largest_bucket_bytes = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    while largest_bucket_bytes is not None:
        level_bits = min(
            math.ceil(math.log2(max(largest_bucket_bytes / max_bytes, 1))) + 2,
            _LEVEL_BITS,
            _HASH_BITS - depth,
        )
        depth += level_bits
        buckets = materialize(
            _split_oversized_buckets(sizes, depth, level_bits, max_bytes)
        )
        first_prefix = F.call_function(
            "shiftleft", F.col("bucket"), F.col("spare_bits")
        )
        last_prefix = (
            F.call_function("shiftleft", F.col("bucket") + 1, F.col("spare_bits")) - 1
        )
        entry = F.struct(
            F.col("bucket").alias("shard_id"), F.col("n_bytes").alias("shard_bytes")
        )
        levels[depth] = buckets.select(
            F.explode(F.sequence(first_prefix, last_prefix)).alias("prefix"),
            F.when(~F.col("oversized"), entry).alias("entry"),
        )
        oversized_buckets = buckets.filter("oversized")
        [largest_bucket_bytes] = oversized_buckets.agg(F.max("n_bytes")).first()
        sizes = sizes.join(
            oversized_buckets.select("bucket"),
            _address_prefix(depth) == F.col("bucket"),
            "left_semi",
        )
    return levels


def _split_oversized_buckets(
    sizes: DataFrame, depth: int, level_bits: int, max_bytes: int
) -> DataFrame:
    """Return the leaf buckets after splitting on up to `level_bits` more bits, down to `depth`.

    Aggregates the sizes of all candidate buckets in one pass. A child bucket is created only if its parent is oversized.
    """

    def aggregate_bucket_stats(df: DataFrame, *keys: Column | str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("n_bytes").alias("n_bytes"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )

    def needs_split(
        n_bytes: Column, min_address: Column, max_address: Column
    ) -> Column:
        return (n_bytes > max_bytes) & (min_address < max_address)

    prefix_stats = aggregate_bucket_stats(
        sizes.withColumns(dict.fromkeys(("low", "high"), F.col("address"))),
        _address_prefix(depth).alias("cell"),
    )
    ancestors = prefix_stats.withColumn(
        "spare_bits", F.explode(F.sequence(F.lit(0), F.lit(level_bits)))
    )
    bucket = F.call_function("shiftright", F.col("cell"), F.col("spare_bits")).alias(
        "bucket"
    )
    parent_window = Window.partitionBy(F.shiftright("bucket", 1))
    parent_splits = needs_split(
        F.sum("n_bytes").over(parent_window),
        F.min("low").over(parent_window),
        F.max("high").over(parent_window),
    )
    return (
        aggregate_bucket_stats(ancestors, bucket, "spare_bits")
        .withColumn("arises", parent_splits | (F.col("spare_bits") == level_bits))
        .withColumn(
            "oversized", needs_split(F.col("n_bytes"), F.col("low"), F.col("high"))
        )
        .filter(F.col("arises") & (~F.col("oversized") | (F.col("spare_bits") == 0)))
        .select("bucket", "spare_bits", "n_bytes", "oversized")
    )


def _address_prefix(depth: int) -> Column:
    return F.shiftright("address", _HASH_BITS - depth)
