"""Many-to-many joins that distribute work evenly despite skewed join keys.

Adaptive query execution splits a join by input size, but the cost of these joins is driven by output size. Skewed keys
are therefore salted into blocks on both sides, and each pair of blocks (a tile) becomes a separate join key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerbook.session import TILE_ROWS, get_setting, get_shuffle_partitions
from brokerbook.sources.workspace import materialize

LEFT_BLOCK = "_left_block"
RIGHT_BLOCK = "_right_block"


def partition_into_tiles(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Partition both sides by `key`, `LEFT_BLOCK` and `RIGHT_BLOCK`. Each matching row pair is in exactly one tile."""
    spark = left.sparkSession
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    block_counts = tagged_keys.groupBy(key).agg(
        F.ceil(F.count_if("is_left") / get_setting(spark, TILE_ROWS)).alias("_n_left"),
        F.ceil(F.count_if(~F.col("is_left")) / get_setting(spark, TILE_ROWS)).alias(
            "_n_right"
        ),
    )
    skewed_keys = materialize(
        block_counts.filter(F.greatest("_n_left", "_n_right") > 1)
    )
    n_left = F.greatest("_n_left", F.lit(1))
    n_right = F.greatest("_n_right", F.lit(1))

    def salt_and_replicate(
        df: DataFrame, own_col: str, n_own: Column, other_col: str, n_other: Column
    ) -> DataFrame:
        """Hash each row into one block on its own side, and replicate it for every block on the other side."""
        return (
            df.join(skewed_keys, key, "left")
            .withColumn(own_col, F.pmod(F.xxhash64(*df.columns), n_own))
            .withColumn(other_col, F.explode(F.sequence(F.lit(0), n_other - 1)))
            .drop("_n_left", "_n_right")
            .repartition(get_shuffle_partitions(spark), key, LEFT_BLOCK, RIGHT_BLOCK)
        )

    return salt_and_replicate(
        left, LEFT_BLOCK, n_left, RIGHT_BLOCK, n_right
    ), salt_and_replicate(right, RIGHT_BLOCK, n_right, LEFT_BLOCK, n_left)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, condition: Column
) -> DataFrame:
    """Inner-join on `key` and an additional condition, splitting skewed keys into tiles."""
    left_tiles, right_tiles = partition_into_tiles(left, right, key)
    return (
        left_tiles.join(right_tiles, [key, LEFT_BLOCK, RIGHT_BLOCK])
        .filter(condition)
        .drop(LEFT_BLOCK, RIGHT_BLOCK)
    )
