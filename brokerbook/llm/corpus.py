"""Build document keys and join findings back to documents without shuffling the text of unmatched documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brokerbook.operators.joins import (
    broadcast_if_small,
    join_lookup,
    bloom_semi_join,
    bloom_anti_join,
)

DOC = "doc"
DOC_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"

_HASH_BUCKETS = 2**40


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Return text that Python can decode, with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(text_or_empty(column))


def document_key() -> Column:
    """Build a key that identifies a document by its ID and text hash. Keys sort by ID, nulls last."""
    doc_id = F.col("doc_id").cast("bigint")
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    return F.struct(*fields).cast(DOC_TYPE).alias(DOC)


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is deterministic across runs and retries."""
    return F.pmod(F.xxhash64(*columns), _HASH_BUCKETS) / _HASH_BUCKETS


def inner_join_findings(df: DataFrame, findings: DataFrame) -> DataFrame:
    """Inner join on `DOC` with a materialized findings table that covers a subset of the documents."""
    return join_lookup(
        bloom_semi_join(df, findings.select(DOC)), findings, DOC, "inner"
    )


def left_join_findings(df: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join on `DOC` with a materialized findings table that covers a subset of the documents."""
    keys = findings.select(DOC)
    joined_df = join_lookup(bloom_semi_join(df, keys), findings, DOC)
    return joined_df.unionByName(bloom_anti_join(df, keys), allowMissingColumns=True)


def filter_by_verdicts(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Keep documents that have no verdict, plus one row per document marked `kept`. All columns are preserved."""
    keyed_df = documents.select(document_key(), F.struct("*").alias("row"))
    keys = verdicts.select(DOC)
    rejected_keys = broadcast_if_small(verdicts.filter(~F.col("kept")).select(DOC))
    retained_df = join_lookup(
        bloom_semi_join(keyed_df, keys), rejected_keys, DOC, "left_anti"
    )
    return (
        retained_df.dropDuplicates([DOC])
        .union(bloom_anti_join(keyed_df, keys))
        .select("row.*")
    )
