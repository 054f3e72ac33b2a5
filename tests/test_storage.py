from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from brokerbook.plans.performance.statements import run_monthly_statements
from brokerbook.session import run_concurrently
from brokerbook.sources.keyed_table import MergedTable, SummedTable
from brokerbook.sources.parquet_table import ParquetTable
from brokerbook.sources.store import STORE_ENV_VAR, Store
from brokerbook.sources.workspace import (
    materialize,
    scratch_folder,
    scratch_scope,
    shared_folder,
)
from brokerbook.tables import PRICES, TEXT, TRADES, Table
from tests.building import copy_without_history, create_dataframe
from tests.comparing import assert_rows, collect_sorted_rows
from tests.crashing import Crash, crash_before_commit


def test_named_batch_append_is_idempotent_even_after_replace(spark, folder):
    table = ParquetTable(folder / "table")
    table.append(spark.range(2), "first")
    assert_rows(table.append(spark.range(9), "first"), [(0,), (1,)])

    table.replace(spark.range(5, 6))
    table.append(spark.range(2), "first")
    table.append(spark.range(6, 7))
    assert_rows(table.read(), [(5,), (6,)])


def test_readers_are_isolated_from_uncommitted_writes_and_later_appends(spark, folder):
    table = ParquetTable(folder / "table")
    first_batch_df = table.append(spark.range(2), "first")
    for write, crash_point in (
        (table.append, "table/batch="),
        (table.replace, "table/_incoming"),
    ):
        with crash_before_commit(crash_point), pytest.raises(Crash):
            write(spark.range(9))
    assert_rows(spark.read.parquet(table.location.path), [(0, "first"), (1, "first")])

    table.append(spark.range(3))
    assert_rows(first_batch_df, [(0,), (1,)])
    table.replace(spark.range(0))
    assert_rows(table.read(), [])
    assert_rows(table.read_batch("first", first_batch_df.schema), [(0,), (1,)])


@pytest.mark.parametrize(
    "point",
    ["_replaced/batch=a", "_replaced/batch=b", "table/batch=version", "_history/0"],
)
def test_committed_replace_is_recovered_on_next_read(spark, folder, point):
    table = ParquetTable(folder / "table")
    for batch in "ab":
        table.append(spark.range(2), batch)
    with crash_before_commit(point), pytest.raises(Crash):
        table.replace(spark.range(7, 8))

    assert_rows(table.read(), [(7,)])
    assert_rows(spark.read.parquet(table.location.path).select("id"), [(7,)])


def test_replace_with_same_rows_flag_rejects_changed_data(spark, folder):
    table = ParquetTable(folder)
    table.append(spark.range(2))
    with pytest.raises(OSError, match="differ"):
        table.replace(spark.range(1, 3), same_rows=True)
    assert_rows(table.read(), [(0,), (1,)])


def test_summed_table_add_is_idempotent_after_history_purge(spark, folder, tmp_path):
    amounts_df = create_dataframe(spark, "key int, amount long", [(1, 100)])
    for step in range(3):
        SummedTable(folder / "whole", ["key"], compact_after=2).add(step, amounts_df)
    purged_table = SummedTable(
        copy_without_history(folder / "whole", folder / "purged"), ["key"]
    )

    replayed_df = purged_table.add(0, amounts_df)

    assert not list(tmp_path.glob("purged/**/batch=step-000000"))
    assert_rows(purged_table.read(), [(1, 300)])
    with pytest.raises(Exception, match="no longer kept"):
        replayed_df.collect()


def test_key_lookup_reads_only_matching_buckets(spark, folder):
    table = SummedTable(folder / "state", ["key", "part"], compact_after=2, buckets=8)
    for step in range(3):
        table.add(
            step,
            spark.range(100, numPartitions=1).selectExpr(
                "id AS key", "0 AS part", "id AS amount"
            ),
        )

    matched_df = table.matching(create_dataframe(spark, "key long", [(42,)]))

    assert_rows(matched_df, [(42, 0, 126)])
    assert len({file.split("/")[-2] for file in matched_df.inputFiles()}) == 1


def test_merge_inserts_updates_and_deletes_across_compactions(spark, folder):
    table = MergedTable(folder, ["key"], compact_after=2)
    batches = [
        [("a", 1), ("b", 1), (None, 1)],
        [("a", 2), ("b", 0)],
        [(None, 3)],
        [("c", 4), ("a", 0)],
    ]
    for step, rows in [*enumerate(batches), (0, batches[0])]:
        table.merge(
            step,
            create_dataframe(spark, "key string, value int", rows),
            delete=F.col("value") == 0,
        )

    assert_rows(table.read(), [(None, 3), ("c", 4)])
    assert_rows(
        table.matching(create_dataframe(spark, "key string", [(None,), ("a",)])),
        [(None, 3)],
    )
    assert len(ParquetTable(folder).parts()) <= 2


def test_summed_table_add_is_idempotent_across_compactions(spark, folder):
    table = SummedTable(folder, ["key"], compact_after=2)
    for step in (0, 1, 2, 1, 2):
        table.add(
            step,
            create_dataframe(
                spark, "key int, amount decimal(28,6)", [(1, 10**step), (step, 1)]
            ),
        )
    assert_rows(table.read(), [(0, 1), (1, 112), (2, 1)])


def test_create_on_existing_table_preserves_rows_and_validates_schema(spark, folder):
    store = Store(folder).create(PRICES)
    assert_rows(store.read(PRICES), [])
    store.table(PRICES).append(create_dataframe(spark, PRICES, [("", 1, 2)]))

    assert_rows(store.create(PRICES).read(PRICES), [("", 1, 2)])
    with pytest.raises(ValueError, match="another schema"):
        store.create(Table("prices", {"date": TEXT}))


def test_store_rejects_copy_or_overlay_onto_itself(spark, folder):
    store = Store(folder).create(PRICES)
    store.table(PRICES).append(create_dataframe(spark, PRICES, [("", 1, 2)]))
    with pytest.raises(ValueError, match="already holds other rows"):
        store.copy_to(folder, PRICES)
    with pytest.raises(ValueError, match="another folder"):
        store.overlay(folder / ".")


def test_missing_store_or_table_raises(spark, folder, monkeypatch):
    monkeypatch.delenv(STORE_ENV_VAR, raising=False)
    with pytest.raises(ValueError, match=STORE_ENV_VAR):
        Store.at(spark)
    with pytest.raises(AnalysisException):
        Store(folder).read(TRADES)


def test_rerunning_one_month_overwrites_only_its_partition(
    spark, awkward_book, empty_book, folder
):
    march = date(2020, 3, 1)
    full_year_rows = collect_sorted_rows(
        run_monthly_statements(spark, awkward_book, folder.path)
    )
    assert len(folder.names("month_start=*")) == 12

    without_march_df = run_monthly_statements(
        spark, empty_book, folder.path, march, march
    )
    assert_rows(without_march_df, [row for row in full_year_rows if row[1] != march])
    assert_rows(
        run_monthly_statements(spark, awkward_book, folder.path, march, march),
        full_year_rows,
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(shared_folder(spark).absolute_path() in file for file in files)


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    outer_folder = scratch_folder(spark)
    with scratch_scope():
        scoped_folders = [
            scratch_folder(spark),
            *run_concurrently(spark, lambda: scratch_folder(spark)),
        ]
        assert all(folder.exists() for folder in scoped_folders)
    assert outer_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
