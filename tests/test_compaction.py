"""Test compaction of monthly partitions that exceed the target file size."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from brokerbook.sources.store import Store
from brokerbook.tables import PRICES
from tests.building import settings
from tests.comparing import assert_rows


@pytest.mark.parametrize("filed", [True, False])
def test_large_partition_is_split_into_files_within_size_limit(spark, folder, filed):
    price_date = F.when(F.col("id") % 100 == 0, "20200401").otherwise("20200301")
    ids_df = spark.range(8000, numPartitions=20)
    prices_df = (
        ids_df.select(price_date, F.abs(F.hash("id")), "id")
        .toDF(*PRICES.columns)
        .to(PRICES.schema)
    )
    store = Store(folder).create(PRICES)
    if filed:
        store.table(PRICES).append(prices_df)
    else:
        prices_df.write.mode("append").parquet(store.table(PRICES).location.path)

    with settings(spark, {"spark.brokerbook.fileBytes": 40_000}):
        store.compact(PRICES)
        version = store.table(PRICES).version()
        store.compact(PRICES)

    files = (
        store.read(PRICES)
        .select("date", "_metadata.file_path", "_metadata.file_size")
        .distinct()
        .collect()
    )
    files_per_month = Counter(file.date for file in files)
    assert files_per_month["20200401"] == 1 and 2 <= files_per_month["20200301"] <= 4
    assert (
        max(file.file_size for file in files) <= 40_000
        and store.table(PRICES).version() == version
    )
    assert_rows(store.read(PRICES), prices_df)
