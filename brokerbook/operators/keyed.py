"""Row selection by key: first, latest, top N, and rows missing from a target table.

Spark applies a `row_number` limit both before and after the shuffle, so each input partition shuffles only its local
top rows for a key, regardless of how many it contains.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brokerbook.operators.joins import join_null_safe, bloom_semi_join


def has_null(key: Sequence[str]) -> Column:
    """Return a condition that is true when any key column is null."""
    return reduce(or_, map(F.isnull, key))


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with their 1-based row number in `place`."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to `order`."""
    return top_n_per_key(df, key, order, 1).drop("place")


def latest_per_key(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the greatest `order_col` value per key."""
    return first_per_key(df, key, [F.desc(order_col)])


def absent_rows(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    nulls_conflict: bool = False,
) -> DataFrame:
    """Return the incoming rows that `INSERT ... ON CONFLICT DO NOTHING` would add.

    Stored rows take precedence; otherwise the first incoming row per key is kept, regardless of its duplicates' values.
    `order` must uniquely identify each incoming row. As with a unique constraint, a key containing a null never
    conflicts unless `nulls_conflict` is set.

    The stored key columns are scanned once, and only keys that may conflict are shuffled.
    """
    stored_keys = bloom_semi_join(stored.select(*key), incoming.select(*key))
    if nulls_conflict:
        return join_null_safe(
            first_per_key(incoming, key, order),
            stored_keys.distinct(),
            key,
            "left_anti",
        )

    # Salt keys that contain a null with a value unique to the row, so those rows are all kept and do not cause skew.
    def salt_null_keys(df: DataFrame, salt: Column) -> DataFrame:
        return df.withColumn("_place", F.when(has_null(key), salt).otherwise(""))

    salted_key = [*key, "_place"]
    deduped = first_per_key(
        salt_null_keys(incoming, F.to_json(F.struct(*order))), salted_key, order
    )
    return deduped.join(
        salt_null_keys(stored_keys, F.lit("stored")).distinct(), salted_key, "left_anti"
    ).select(*incoming.columns)
