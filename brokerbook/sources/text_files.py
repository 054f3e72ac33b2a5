"""Read and write text files as (file_name, line_no, line_text) rows. No file has to fit in a single task."""

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brokerbook.operators.joins import join_lookup
from brokerbook.operators.ordered import OrderedGroups, running_agg
from brokerbook.session import run_concurrently, get_shuffle_partitions
from brokerbook.sources.location import Location
from brokerbook.sources.workspace import materialize

_PARTS_FOLDER_COLUMN = "file"
_NAMES_MANIFEST = "_manifest/names"
_IRREGULAR_LINES_MANIFEST = "_manifest/irregular_lines"
_BYTE_ORDER_MARK = "\ufeff"
_COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2)"
_SPLIT_KEY = ("path", "split_start")
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


@dataclass(frozen=True)
class TextFiles:
    """The lines of a set of text files. `lines` rescans the files on every action; `first_lines` is materialized."""

    lines: DataFrame
    first_lines: DataFrame


@contextmanager
def steady_splits(spark: SparkSession) -> Iterator[None]:
    """Keep input splits consistent across scans in the block. By default they depend on the current core count."""
    if spark.conf.get(_MIN_PARTITIONS_CONF, None):
        yield
        return
    spark.conf.set(_MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_MIN_PARTITIONS_CONF)


def list_files(folder: Location) -> DataFrame:
    """Return a recursive text scan of `folder`. Reuse it across `open_files` calls to list the files only once."""
    return folder.spark.read.text(folder.path, lineSep="\n", recursiveFileLookup=True)


def open_files(
    folder: Location, file_names: Iterable[str], raw_df: DataFrame | None = None
) -> TextFiles:
    """Open the files under `folder` ending in one of `file_names`. Call it and consume its lines in `steady_splits`.

    `file_name` is the path relative to `folder`, without any compression suffix. Lines may end in LF or CRLF.
    Spark may split large files, so a line number is the line's position in its split plus the line counts of earlier
    splits. A first pass computes those counts and the first lines; the full text is never copied.
    """
    path = F.col("_metadata.file_path")
    text = F.col("value")
    path_pattern = rf"({'|'.join(map(re.escape, file_names))})({_COMPRESSED_SUFFIX_PATTERN}|/part-[^/]+)?\z"
    scan = (list_files(folder) if raw_df is None else raw_df).filter(
        path.rlike(path_pattern)
    )
    lines = scan.select(
        path.alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("_metadata.file_block_length").alias("split_bytes"),
        F.monotonically_increasing_id().alias("place"),
        F.when(text.endswith("\r"), F.left(text, F.length(text) - 1))
        .otherwise(text)
        .alias("line_text"),
    )
    split_stats = lines.groupBy(*_SPLIT_KEY).agg(
        F.min("split_bytes").alias("measured_bytes"),
        F.min("place").alias("first_place"),
        F.count("*").alias("n_lines"),
        F.min_by("line_text", "place").alias("line_text"),
    )
    file_window = Window.partitionBy("file_name").orderBy(F.length("path"), *_SPLIT_KEY)
    first_line_no = F.sum("n_lines").over(file_window) - F.col("n_lines") + 1
    splits = materialize(
        _with_file_names(split_stats, folder).withColumn("line_no", first_line_no)
    )

    offset = F.col("place") - F.col("first_place")
    split_error = F.raise_error(
        F.concat("path", F.lit(" changed, or was split differently, while it was read"))
    )
    is_split_unchanged = (
        F.col("split_bytes") == F.col("measured_bytes")
    ) & offset.between(0, F.col("n_lines") - 1)
    line_no = F.when(is_split_unchanged, F.col("line_no") + offset).otherwise(
        split_error
    )
    numbered = lines.join(splits.drop("line_text"), list(_SPLIT_KEY)).withColumn(
        "line_no", line_no
    )
    return TextFiles(
        _restore_archived_lines(numbered, folder),
        _restore_archived_lines(splits.filter(F.col("line_no") == 1), folder),
    )


def read_lines(folder: Location, file_names: Iterable[str]) -> DataFrame:
    """Materialize the lines from `open_files` so they can be used outside `steady_splits`."""
    with steady_splits(folder.spark):
        return materialize(open_files(folder, file_names).lines)


def write_lines(lines: DataFrame, folder: Location) -> Location:
    """Write archived lines to a new directory as text files that round-trip exactly through `open_files`.

    Each file becomes a hash-named directory of ordered part files. This lets many tasks write one large file and
    prevents overlong names and path traversal. A manifest preserves what the text files cannot: the original file
    names, line numbers that are not consecutive from 1, and byte-order marks, which a reader would strip.
    """
    newline_error = F.raise_error(
        F.format_string(
            "%s, line %d: a line cannot contain a line end", "file_name", "line_no"
        )
    )
    text = F.when(F.col("line_text").contains("\n"), newline_error).otherwise(
        F.col("line_text")
    )
    keyed_lines = lines.select(_parts_folder(), "line_no", text.alias("line_text"))
    partitioned = keyed_lines.repartitionByRange(
        get_shuffle_partitions(folder.spark), _PARTS_FOLDER_COLUMN, "line_no"
    )
    sorted_lines = partitioned.sortWithinPartitions(_PARTS_FOLDER_COLUMN, "line_no")
    writer = sorted_lines.select(_PARTS_FOLDER_COLUMN, "line_text").write.partitionBy(
        _PARTS_FOLDER_COLUMN
    )
    run_concurrently(
        folder.spark,
        lambda: writer.text((folder / "parts").path, lineSep="\r\n"),
        lambda: _write_manifest(lines, folder),
    )
    return folder


def _parts_folder() -> Column:
    """Build a directory name from the file name's hash and suffix. The suffix lets readers filter files by name."""
    suffix = F.regexp_extract(F.right("file_name", F.lit(40)), r"[\w.]*\z", 0)
    return F.concat_ws("-", F.md5("file_name"), suffix).alias(_PARTS_FOLDER_COLUMN)


def _write_manifest(lines: DataFrame, folder: Location) -> None:
    has_bom = F.col("line_text").startswith(_BYTE_ORDER_MARK)
    is_irregular = (
        (F.min("line_no") != 1)
        | (F.max("line_no") != F.count("*"))
        | F.bool_or(has_bom)
    )
    files = lines.groupBy("file_name").agg(
        _parts_folder(), is_irregular.alias("is_irregular")
    )
    files.write.parquet((folder / _NAMES_MANIFEST).path)
    irregular_files = (
        _read_names_manifest(folder).filter("is_irregular").select("file_name")
    )
    if not irregular_files.isEmpty():
        by_file = OrderedGroups(
            join_lookup(lines, irregular_files, "file_name", "left_semi"),
            ["file_name"],
            ["line_no"],
        )
        numbered = by_file.scan(position=running_agg(F.sum, F.lit(1))).rows()
        irregular_lines = numbered.filter(
            has_bom | (F.col("position") != F.col("line_no"))
        )
        originals = irregular_lines.withColumn(
            "line_text", F.when(has_bom, F.col("line_text"))
        )
        originals.write.parquet((folder / _IRREGULAR_LINES_MANIFEST).path)


def _read_names_manifest(folder: Location) -> DataFrame:
    schema = f"file_name string, {_PARTS_FOLDER_COLUMN} string, is_irregular boolean"
    return folder.spark.read.schema(schema).parquet((folder / _NAMES_MANIFEST).path)


def _with_file_names(splits: DataFrame, folder: Location) -> DataFrame:
    if (folder / _NAMES_MANIFEST).exists():
        parts_folder = F.regexp_extract(
            "path", rf"/{_PARTS_FOLDER_COLUMN}=([^/]+)/part-[^/]+\z", 1
        )
        return splits.withColumn(_PARTS_FOLDER_COLUMN, parts_folder).join(
            _read_names_manifest(folder), _PARTS_FOLDER_COLUMN
        )
    encoded_path = F.regexp_replace(
        "path", rf"^[^:/]+:(//[^/]*)?|{_COMPRESSED_SUFFIX_PATTERN}\z", ""
    )
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    rel_path = F.substr(path, F.lit(len(folder.absolute_path().rstrip("/")) + 2))
    return splits.withColumn(
        "file_name",
        F.when(rel_path != "", rel_path).otherwise(F.substring_index(path, "/", -1)),
    )


def _restore_archived_lines(lines: DataFrame, folder: Location) -> DataFrame:
    if (folder / _IRREGULAR_LINES_MANIFEST).exists():
        archived = folder.spark.read.parquet(
            (folder / _IRREGULAR_LINES_MANIFEST).path
        ).select(
            "file_name",
            F.col("position").alias("line_no"),
            F.struct("line_no", "line_text").alias("archived"),
        )
        restored_cols = {
            name: F.coalesce(f"archived.{name}", name)
            for name in ("line_no", "line_text")
        }
        lines = lines.join(archived, ["file_name", "line_no"], "left").withColumns(
            restored_cols
        )
    return lines.select("file_name", "line_no", "line_text")
