"""Joins for large DataFrames whose join keys may be heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from brokerbook.session import BROADCAST_BYTES, get_setting

WORD_BITS = 64

_MAX_BLOOM_FILTER_WORDS = 2**20
_BYTES_PER_COLUMN = 8
_BYTES_PER_ENTRY = 48


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with one row per key, letting Spark either broadcast it or split skewed partitions.

    Adaptive query execution does both from runtime statistics. However, it splits a skewed join only if both sides come
    directly from a shuffle and no downstream step relies on the join's partitioning, which does not hold when the
    lookup table was grouped by the same key. Adding a hash to the join key gives the join its own partitioning.
    """
    key = [key] if isinstance(key, str) else list(key)
    key_hash = _hash_key(df, key)
    return (
        df.withColumn("_hash", key_hash)
        .join(lookup.withColumn("_hash", key_hash), [*key, "_hash"], how)
        .drop("_hash")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left side's key columns."""
    right_aliases = {name: f"_right_{name}" for name in key}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match `keys`, plus a few false positives, without shuffling `df`.

    Each key sets three bits of one word in a Bloom filter of at most `_MAX_BLOOM_FILTER_WORDS` words. The filter is safe
    to broadcast for any number of keys; beyond roughly ten million, only the false positive rate grows.
    """
    return _apply_bloom_filter(df, keys, "left_semi")


def bloom_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that `bloom_semi_join` filters out."""
    return _apply_bloom_filter(df, keys, "left_anti")


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match a row of `keys` on all its columns, using a Bloom filter to reduce the shuffle."""
    return join_null_safe(
        bloom_semi_join(df, keys), keys.distinct(), keys.columns, "left_semi"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Estimate the size of a DataFrame of numbers and strings, and add a broadcast hint if within the configured limit."""
    fixed_bytes = _BYTES_PER_ENTRY + _BYTES_PER_COLUMN * sum(
        _estimate_type_width(field.dataType) for field in df.schema
    )
    text = F.concat_ws("", *(name for name, dtype in df.dtypes if dtype == "string"))
    [size_bytes] = df.agg(F.sum(fixed_bytes + F.octet_length(text))).first()
    return (
        F.broadcast(df)
        if (size_bytes or 0) <= get_setting(df.sparkSession, BROADCAST_BYTES)
        else df
    )


def single_bit_mask(bit_index: Column) -> Column:
    """Return a mask with only the bit at `bit_index` modulo `WORD_BITS` set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(bit_index, WORD_BITS).cast("int")
    )


def _estimate_type_width(dtype: DataType) -> int:
    """Estimate a type's width in columns. A struct adds two columns of overhead to the width of its fields."""
    return (
        2 + sum(_estimate_type_width(field.dataType) for field in dtype)
        if isinstance(dtype, StructType)
        else 1
    )


def _apply_bloom_filter(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    key_hash = _hash_key(df, keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, WORD_BITS // 2), _MAX_BLOOM_FILTER_WORDS)
    bit1, bit2, bit3 = (
        single_bit_mask(F.shiftright(key_hash, shift)) for shift in (0, 8, 16)
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys.groupBy(word_index.alias("_word_no")).agg(
        F.bit_or(mask).alias("_word")
    )
    might_contain = (word_index == F.col("_word_no")) & (
        F.col("_word").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, how)


def _hash_key(df: DataFrame, key: Sequence[str]) -> Column:
    """Hash the key columns cast to their types in `df`, so that equal values of different types get the same hash."""
    return F.xxhash64(*(F.col(name).cast(df.schema[name].dataType) for name in key))
