"""Daily valuation of holdings without creating a row or shuffling a value per holding and day.

The valuation is a tiled matrix product. Each tile covers one block of consecutive days and one hash bucket (`lane`) of
customers. Holdings are shuffled once per block, and series once per bucket. A tile contains all of its customers'
holdings for those days, so it computes their daily sums locally and emits only a summary. The number of buckets scales
with cluster parallelism rather than data size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brokerbook.functions.daily_sums import SummaryFn, TermsFn, summarize_tiles
from brokerbook.session import BLOCK_BYTES, get_setting, get_shuffle_partitions

BLOCK_DAYS = 64

_BYTES_PER_LEVEL = 8
_MIN_LANES = 4
_MAX_DAYS_PER_YEAR = 366


@dataclass(frozen=True)
class DayBlocks:
    """Splits the calendar into blocks of `days` days. A day's offset within its block is its slot."""

    days: int

    @classmethod
    def fitting(cls, prices: DataFrame) -> DayBlocks:
        """Size blocks so that one block of all instruments fits in task memory. Block size does not affect results."""
        [num_instruments] = prices.agg(F.approx_count_distinct("instrument_id")).first()
        days = get_setting(prices.sparkSession, BLOCK_BYTES) // (
            _BYTES_PER_LEVEL * max(num_instruments, 1)
        )
        return cls(min(max(days, 1), BLOCK_DAYS))

    def cut(
        self, intervals: DataFrame, first_day: Column, last_day: Column
    ) -> DataFrame:
        """Explode each row into one row per `block` that its range of day numbers overlaps."""
        blocks = F.sequence(
            F.floor(first_day / self.days), F.floor(last_day / self.days)
        )
        return intervals.filter(first_day <= last_day).withColumn(
            "block", F.explode(blocks)
        )

    def slot(self, day: Column) -> Column:
        """Return the day's offset within the row's block, clamped to [0, `days`]."""
        return F.least(
            F.greatest(day - F.col("block") * self.days, F.lit(0)), F.lit(self.days)
        ).cast("tinyint")

    def series(
        self, df: DataFrame, day: Column, level: Column, *extra_aggs: Column
    ) -> DataFrame:
        """Collect the non-null `levels` and their `slots` per instrument and block, along with any extra aggregates."""
        point = F.when(
            level.isNotNull(),
            F.struct(self.slot(day).alias("slot"), level.alias("level")),
        )
        blocks = df.groupBy("instrument_id", "block").agg(
            F.collect_list(point).alias("points"), *extra_aggs
        )
        return blocks.withColumns(
            {"slots": F.col("points.slot"), "levels": F.col("points.level")}
        ).drop("points")

    def summarize(
        self,
        holdings: DataFrame,
        series: DataFrame,
        terms_fn: TermsFn,
        summary_fn: SummaryFn,
        ddl: str,
        *,
        carry_forward: bool,
    ) -> DataFrame:
        """Sum `terms_fn` over the holdings per customer and block, then apply `summary_fn` to get the columns in `ddl`.

        `terms_fn` receives a batch of holdings and each one's instrument levels for slots 0 through `days`. Missing
        levels are 0, or forward-filled with `carry_forward`. Each task keeps one block of the series in memory and
        streams the holdings, so a customer can have any number of them.
        """
        spark = holdings.sparkSession
        num_buckets = max(spark.sparkContext.defaultParallelism // 2, _MIN_LANES)
        num_partitions = max(
            num_buckets * (_MAX_DAYS_PER_YEAR // self.days + 2),
            get_shuffle_partitions(spark),
        )
        all_buckets = F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))).alias(
            "lane"
        )
        replicated_series = series.filter(F.size("levels") > 0).select(
            "instrument_id", "block", "slots", "levels", all_buckets
        )
        # Use empty arrays for holdings, since a long run of null arrays is very slow to convert to Arrow.
        tiles = (
            holdings.withColumn("lane", F.pmod(F.xxhash64("customer_id"), num_buckets))
            .withColumns({"slots": F.array(), "levels": F.array()})
            .unionByName(replicated_series, allowMissingColumns=True)
            .filter(F.isnotnull("instrument_id"))
            .withColumn("tile", F.col("block") * num_buckets + F.col("lane"))
            .drop("block", "lane")
        )
        # Sorting is fastest when the leading sort key has high cardinality.
        order_in_tile = F.when(F.size("levels") > 0, -1).otherwise(
            F.pmod(F.hash("customer_id"), 2**31)
        )
        schema = StructType([tiles.schema["customer_id"], *StructType.fromDDL(ddl)])
        kwargs = {
            "carry_forward": carry_forward,
            "terms": terms_fn,
            "summary": summary_fn,
            "names": schema.names,
        }
        return (
            tiles.repartitionById(
                num_partitions, F.pmod("tile", num_partitions).cast("int")
            )
            .sortWithinPartitions(F.col("tile") * 2**32 + order_in_tile, "customer_id")
            .mapInArrow(partial(summarize_tiles, width=self.days + 1, **kwargs), schema)
        )
