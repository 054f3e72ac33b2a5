"""Working space in the folder that all executors share, named by `spark.checkpoint.dir`."""

import logging
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from brokerbook.sources.location import Location, TemporaryFolder

log = logging.getLogger(__name__)

_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> Location:
    """Return the shared checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if path is None:
        if not is_single_process(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="brokerbook-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


def output_folder(spark: SparkSession, output: str | None, label: str) -> Location:
    """Return a job's output directory: `output` if given, otherwise a unique path under the shared directory."""
    folder = (
        Location(spark, output)
        if output
        else shared_folder(spark) / f"{label}-{uuid4().hex}"
    )
    log.info("%s is kept in %s", label, folder.path)
    return folder


def scratch_folder(spark: SparkSession) -> Location:
    """Return a new shared directory for intermediate files, deleted when its `scratch_scope` or the application ends."""
    folder = TemporaryFolder(shared_folder(spark))
    _scope.get([]).append(folder)
    return folder.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in a long-running application."""
    folders: list[TemporaryFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute `df` once by writing it to temporary Parquet files and reading it back.

    This truncates the lineage in a way that survives executor loss. Downstream reads benefit from column pruning, and
    the planner gets accurate size statistics for broadcast decisions. The partition column, if any, is moved last.
    """
    path = scratch_folder(df.sparkSession).path
    df.write.mode("append").parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
