import csv
import gzip
from itertools import product

import pytest
from brokerbook.sources.text_files import read_lines, write_lines
from brokerbook.tables import CSV_LINES
from tests.building import create_dataframe, settings, write_files
from tests.comparing import assert_rows


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, folder):
    lines = ["" if n % 7 == 0 else f"line {n} ü" for n in range(400)] + ["last"]
    write_files(
        tmp_path,
        {
            "a b+c%/prices.csv": "\n".join(lines),
            "z/prices.csv": "\r\n".join(lines) + "\r\n",
        },
    )
    write_files(
        tmp_path,
        {"prices.csv": "﻿only\rline", "notes.txt": "ignored", "empty/prices.csv": ""},
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        result_df = read_lines(folder, ["prices.csv"])

    expected = [
        (path, *line)
        for path in ("a b+c%/prices.csv", "z/prices.csv")
        for line in enumerate(lines, start=1)
    ]
    assert_rows(result_df, [*expected, ("prices.csv", 1, "only\rline")])


def test_gzip_file_is_read_under_uncompressed_filename(tmp_path, folder):
    (tmp_path / "prices.csv.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    assert_rows(
        read_lines(folder, ["prices.csv"]),
        [("prices.csv", 1, "one"), ("prices.csv", 2, "two")],
    )


def test_archived_lines_round_trip_through_files(spark, folder):
    lines = [
        ("long/trades.csv", line_no, f"record {line_no}") for line_no in range(1, 200)
    ]
    lines += [
        (path, 1, text)
        for path, text in {"../ü %2F=+/trades.csv": "", "_a/trades.csv": "b\r"}.items()
    ]

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        export_dir = write_lines(
            create_dataframe(spark, CSV_LINES, lines), folder / "export"
        )

    assert (
        len(export_dir.names("parts/*/part-*"))
        > len(export_dir.names("parts/file=*"))
        == 3
    )
    assert_rows(read_lines(export_dir, ["trades.csv"]), lines)


def test_write_lines_rejects_embedded_newline(spark, folder):
    with pytest.raises(Exception, match="trades.csv, line 4"):
        write_lines(
            create_dataframe(spark, CSV_LINES, [("trades.csv", 4, "a\nb")]),
            folder / "export",
        )


def parse_csv_line_strict(line: str) -> list[str] | None:
    """Return the parsed CSV fields, or None if no valid quoting of them reproduces the line exactly."""
    fields = next(csv.reader([line]))
    quoted_fields = ['"' + field.replace('"', '""') + '"' for field in fields]
    quoting_variants = [
        [quoted] if set(field) & set('",') else [quoted, field]
        for field, quoted in zip(fields, quoted_fields)
    ]
    return fields if line in map(",".join, product(*quoting_variants)) else None
