"""Health checks for daily feeds: missing deliveries, incomplete rows, volume anomalies and late-arriving data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerbook.functions.money import safe_divide
from brokerbook.operators.keyed import has_null
from brokerbook.sources.store import Store, publish
from brokerbook.sources.workspace import materialize
from brokerbook.tables import FEED_BY_TABLE, Table

LATE_AFTER_DAYS = 7
BASELINE_DAYS = 5
# A delivery is flagged above these thresholds, given as percentages of its row count (or of the baseline, for size).
INCOMPLETE_PERCENT = 5
SIZE_DEVIATION_PERCENT = 25
LATE_PERCENT = 10

_COUNTS = ("n_rows", "n_incomplete", "n_late")
_SATURDAY = 5


def delivery_health(feeds: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per feed and day with its row counts, baseline (`usual_rows`) and severity `level`.

    Every feed is expected on each day that any feed was delivered, and on each weekday in between. The baseline is the
    mean row count of the feed's previous `BASELINE_DAYS` non-empty days. The level is `fatal` for a missing delivery,
    `error` for too many incomplete rows, `warn` for a volume anomaly, `alert` for too many late rows, and otherwise `ok`.
    """
    counts = materialize(
        reduce(
            DataFrame.union,
            (_daily_counts(table, feed) for table, feed in feeds.items()),
        )
    )
    date_range = counts.agg(
        F.sequence(F.min("delivered_on"), F.max("delivered_on")).alias("days")
    )
    weekdays = date_range.select(F.explode("days").alias("delivered_on")).filter(
        F.weekday("delivered_on") < _SATURDAY
    )
    date_spine = weekdays.union(counts.select("delivered_on")).distinct()
    expected_deliveries = date_spine.withColumn(
        "feed", F.explode(F.lit([FEED_BY_TABLE[table].name for table in feeds]))
    )

    # Index each day by the number of earlier non-empty days, so the range frame skips days with no rows.
    feed_window = Window.partitionBy("feed")
    row_count = F.nullif("n_rows", F.lit(0))
    day_index = F.count(row_count).over(
        feed_window.orderBy("delivered_on").rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline_window = feed_window.orderBy("place").rangeBetween(-BASELINE_DAYS, -1)
    return (
        expected_deliveries.join(counts, ["feed", "delivered_on"], "left")
        .fillna(0, list(_COUNTS))
        .withColumn("place", day_index)
        .withColumns(
            {
                "recent_rows": F.sum(row_count).over(baseline_window),
                "recent_days": F.count(row_count).over(baseline_window),
            }
        )
        .withColumns(
            {
                "usual_rows": safe_divide(F.col("recent_rows"), F.col("recent_days")),
                "level": _severity_level(),
            }
        )
        .select("feed", "delivered_on", *_COUNTS, "usual_rows", "level")
    )


def _daily_counts(table: Table, feed: DataFrame) -> DataFrame:
    is_late = (
        F.datediff("delivered_on", table.day()) > LATE_AFTER_DAYS
        if table.day
        else F.lit(False)
    )
    return feed.groupBy(
        F.lit(FEED_BY_TABLE[table].name).alias("feed"), "delivered_on"
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(has_null(table.required)).alias("n_incomplete"),
        F.count_if(is_late).alias("n_late"),
    )


def _severity_level() -> Column:
    """Return a delivery's severity. Uses integer arithmetic so rounding never flags a value exactly at a threshold."""
    row_count = F.col("n_rows")
    recent_rows = F.col("recent_rows")
    return (
        F.when(row_count == 0, "fatal")
        .when(100 * F.col("n_incomplete") > INCOMPLETE_PERCENT * row_count, "error")
        .when(
            100 * F.abs(row_count * F.col("recent_days") - recent_rows)
            > SIZE_DEVIATION_PERCENT * recent_rows,
            "warn",
        )
        .when(100 * F.col("n_late") > LATE_PERCENT * row_count, "alert")
        .otherwise("ok")
    )


def run_delivery_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each feed's daily delivery metrics and severity level for monitoring."""
    store = Store.at(spark, data_dir)
    health = delivery_health(
        {table: store.read(feed) for table, feed in FEED_BY_TABLE.items()}
    )
    return publish(health, output, "delivery-health")
