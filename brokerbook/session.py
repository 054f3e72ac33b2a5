"""SparkSession setup and the configuration settings used by the jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Groups with more rows than this are split into slices before ordered processing.
SLICE_ROWS = "spark.brokerbook.sliceRows"
# Many-to-many joins are partitioned into tiles with approximately this many rows per side.
TILE_ROWS = "spark.brokerbook.tileRows"
# Broadcast threshold for a lookup table's measured size; larger tables use a shuffle join.
BROADCAST_BYTES = "spark.brokerbook.broadcastBytes"
# Approximate per-task memory budget for instrument time series during daily holdings valuation.
BLOCK_BYTES = "spark.brokerbook.blockBytes"
# Target maximum file size for compaction.
FILE_BYTES = "spark.brokerbook.fileBytes"

_DEFAULTS = {
    SLICE_ROWS: 100_000,
    TILE_ROWS: 500,
    BROADCAST_BYTES: 128 * 1024 * 1024,
    BLOCK_BYTES: 256 * 1024 * 1024,
    FILE_BYTES: 64 * 1024 * 1024,
}

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Loads and streams run the same few plans repeatedly: cache the generated code and reduce plan-building overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The jobs also run on any other session, regardless of its time zone."""
    builder = SparkSession.builder.appName("brokerbook").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a brokerbook setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
