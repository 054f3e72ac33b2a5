"""Helpers for building small test inputs."""

import shutil
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brokerbook.session import BROADCAST_BYTES, SLICE_ROWS, TILE_ROWS
from brokerbook.sources.location import Location
from brokerbook.tables import Table

# Low thresholds make small inputs exercise the large-group code paths. The time zone is deliberately far from UTC.
LOW_LIMITS_CONF = {
    SLICE_ROWS: 25,
    TILE_ROWS: 4,
    BROADCAST_BYTES: 0,
    "spark.sql.session.timeZone": "+05:45",
}


def create_dataframe(
    spark: SparkSession, table_or_ddl: Table | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame using a table definition or DDL schema. Decimal values may be numbers or strings."""
    schema = (
        table_or_ddl.schema
        if isinstance(table_or_ddl, Table)
        else StructType.fromDDL(table_or_ddl)
    )
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_dataset(output_dir: Path, tables: Mapping[Table, Iterable[tuple]]) -> str:
    """Write each table as a single Parquet file so the directory can be read as a store."""
    output_dir.mkdir(exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(
            _to_arrow_table(table.schema, rows), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def write_files(output_dir: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(text.encode())
    return str(output_dir)


def copy_without_history(source: Location, target: Location) -> Location:
    """Copy a directory without its history or uncommitted files to simulate retention cleanup."""
    shutil.copytree(
        source.path, target.path, ignore=shutil.ignore_patterns("_history", "_draft-*")
    )
    return target


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    fields = to_arrow_schema(schema)

    def convert(field: pa.Field, value):
        return (
            Decimal(str(value))
            if value is not None and pa.types.is_decimal(field.type)
            else value
        )

    records = [
        {
            field.name: convert(field, value)
            for field, value in zip(fields, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, fields)
