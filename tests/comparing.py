"""Order-insensitive DataFrame assertions. Doubles are compared with a tolerance, all other values exactly."""

import math
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from uuid import uuid4

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB, with each Parquet file in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(sql)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. After `df` is collected, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def track_shuffle_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle records written per stage in a `with` block. The yielded list is populated on exit."""
    return _track_stage_metric(spark, "shuffleWriteRecords")


def track_shuffle_bytes(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle bytes written per stage in a `with` block. The yielded list is populated on exit."""
    return _track_stage_metric(spark, "shuffleWriteBytes")


@contextmanager
def _track_stage_metric(spark: SparkSession, metric: str) -> Iterator[list[int]]:
    context = spark.sparkContext._jsc.sc()
    tag = uuid4().hex
    counts = []
    context.addJobTag(tag)
    try:
        yield counts
    finally:
        context.removeJobTag(tag)
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        context.statusTracker().getJobIdsForTag(tag),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    counts += [
        getattr(context.statusStore().lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, converting timestamps to naive UTC datetimes."""
    utc_columns = {
        field.name: F.timestamp_add(
            "MICROSECOND",
            F.unix_micros(field.name),
            F.lit("1970-01-01").cast("timestamp_ntz"),
        )
        for field in df.schema
        if field.dataType == TimestampType()
    }
    return sort_rows(df.withColumns(utc_columns).collect())


def sort_rows(rows: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        exact_key = [
            (False, 0) if value is None or isinstance(value, float) else (True, value)
            for value in row
        ]
        return [exact_key, [value for value in row if isinstance(value, float)]]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(actual_df: DataFrame, expected: Iterable | DataFrame) -> None:
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame)
        else sort_rows(expected)
    )
    actual_rows = collect_sorted_rows(actual_df)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"found {row}, expected {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert actual_df.columns == expected.columns
    assert_rows(actual_df, expected.fetchall())


def _values_match(value, other) -> bool:
    if isinstance(value, float) and other is not None:
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-11)
    return value == other
