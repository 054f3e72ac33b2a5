import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from brokerbook.llm.queries import document_shards, read_table
from brokerbook.llm.sharding import assign_shards, hash_prefix, write_shards
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text

DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(60)),
    *[(77, generate_text(77, 40))] * 35,
]


def compute_expected_shards(rows, max_bytes, prefix=""):
    """Map (hash_bits, doc_id, n_bytes) rows to (doc_id, n_bytes, shard_prefix, shard_bytes)."""
    shard_bytes = sum(n_bytes for _, _, n_bytes in rows)
    if shard_bytes <= max_bytes or len(rows) == 1:
        return [(doc_id, n_bytes, prefix, shard_bytes) for _, doc_id, n_bytes in rows]
    buckets = {
        child_prefix: [row for row in rows if row[0].startswith(child_prefix)]
        for child_prefix in (f"{prefix}0", f"{prefix}1")
    }
    return [
        assignment
        for child_prefix, bucket_rows in buckets.items()
        for assignment in compute_expected_shards(bucket_rows, max_bytes, child_prefix)
    ]


@pytest.mark.parametrize("limit", [700, 20_000, 10**9])
def test_only_oversized_buckets_are_split(spark, limit):
    documents_df = create_documents_df(spark, DOCUMENTS)
    text = F.coalesce("text", F.lit(""))
    duplicate_window = Window.partitionBy("doc_id", text)
    needs_salt = (F.sum(F.octet_length(text)).over(duplicate_window) > limit) & (
        F.count("*").over(duplicate_window) > 1
    )
    row_hash = F.xxhash64(
        "doc_id",
        text,
        F.when(needs_salt, F.row_number().over(duplicate_window.orderBy(text))).cast(
            "bigint"
        ),
    )
    hashed_df = documents_df.select(
        F.lpad(F.bin(row_hash), 64, "0"), "doc_id", F.octet_length(text)
    )

    sharded_df = assign_shards(documents_df, limit)

    result_df = sharded_df.select(
        "doc_id", F.octet_length(text), hash_prefix(F.col("shard_id")), "shard_bytes"
    )
    assert_rows(result_df, compute_expected_shards(hashed_df.collect(), limit))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded_df))


def test_heavily_duplicated_row_is_spread_across_shards_within_size_limit(
    spark, tight_limits
):
    unique_rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(50)]
    documents_df = create_documents_df(
        spark, unique_rows + [(None, "ten bytes.")] * 900
    )

    sharded_df = assign_shards(documents_df, 1000)

    assert_rows(
        sharded_df.drop("shard_id", "shard_bytes"), documents_df.drop("shard_id")
    )
    shards = (
        sharded_df.groupBy("shard_id", "shard_bytes")
        .agg(F.sum(F.octet_length("text")))
        .collect()
    )
    assert all(
        reported_bytes == actual_bytes <= 1000
        for _, reported_bytes, actual_bytes in shards
    )


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, folder, tmp_path):
    documents_df = create_documents_df(spark, DOCUMENTS)

    written_df = write_shards(documents_df, folder / "shards", 8000)

    assert_rows(written_df.drop("shard_id"), documents_df.drop("shard_id"))
    assert (
        len(list(tmp_path.glob("shards/shard_id=*/*.parquet")))
        == written_df.select("shard_id").distinct().count()
        > 3
    )


def test_empty_input_produces_no_shards(spark, folder):
    assert (
        write_shards(create_documents_df(spark, []), folder / "shards").collect() == []
    )


def test_document_shards_includes_every_document(spark, small_book):
    expected_df = read_table(spark, small_book, "documents").select(
        "doc_id", F.octet_length("text")
    )

    assert_rows(
        document_shards(spark, small_book).select("doc_id", "n_bytes"), expected_df
    )
