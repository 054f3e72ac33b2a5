"""Exact deduplication, with heavy hitters handled by a broadcast join so that they are never shuffled.

Texts are duplicates if they are identical after removing ASCII whitespace, so null, empty and blank texts form one
group. Each group keeps its longest text, breaking ties by lowest `doc_id` (nulls last). If rows still tie, exactly one
is kept. Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerbook.llm.corpus import DOC, filter_by_verdicts, document_key, text_or_empty
from brokerbook.operators.joins import join_lookup
from brokerbook.session import get_shuffle_partitions
from brokerbook.sources.workspace import materialize

HEAVY_HITTER_COUNTERS = 1000

_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def find_duplicates(
    documents: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return `doc_id`, `keep_id` (the retained row's ID), `group_size`, `kept` and `text_sha256` for every row.

    A text is a heavy hitter if it accounts for more than 1 / `counters` of the rows, so at most `counters` of them are
    broadcast. `counters` can range from 1 to 10,000 and does not affect the result.
    """
    text_sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    return _mark_duplicates(documents, counters).select(
        f"{DOC}.doc_id", "keep_id", "group_size", "kept", text_sha256
    )


def drop_duplicates(
    documents: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Keep one row from each group of exact duplicates, preserving all columns."""
    duplicates = _mark_duplicates(documents, counters).filter(F.col("group_size") > 1)
    return filter_by_verdicts(
        documents,
        materialize(duplicates.groupBy(DOC).agg(F.bool_or("kept").alias("kept"))),
    )


def compute_digests(documents: DataFrame) -> DataFrame:
    """Compute each row's `digest` and sort key (`claim`). The row with the lowest key in a group is retained.

    The result is materialized so that the nondeterministic tiebreaker is evaluated only once.
    """
    text = text_or_empty()
    sort_key = F.struct(
        (-F.length(text)).alias("shortness"),
        document_key(),
        F.monotonically_increasing_id().alias("tie"),
    )
    digest = F.unhex(F.sha2(F.regexp_replace(text, _WHITE_SPACE, ""), 256))
    return materialize(
        documents.select(digest.alias("digest"), sort_key.alias("claim"))
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the exact size and lowest sort key (`winner`) of each group with more than 1 / `counters` of the rows.

    `freqItems` builds a Misra-Gries summary with that many counters in each task, then merges the summaries. It has no
    false negatives, and its false positives are removed by counting the candidates exactly.
    """
    summary = digests.coalesce(get_shuffle_partitions(digests.sparkSession)).freqItems(
        ["digest"], 1 / counters
    )
    candidates = summary.select(F.explode("digest_freqItems").alias("digest"))
    exact_counts = _aggregate_by_digest(
        digests.join(F.broadcast(candidates), "digest", "left_semi")
    )
    return materialize(
        exact_counts.filter(F.col("group_size") * counters > digests.count())
    )


def _mark_duplicates(documents: DataFrame, counters: int) -> DataFrame:
    digests = compute_digests(documents)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, counters))
    infrequent_digests = digests.join(heavy_hitters, "digest", "left_anti")
    duplicate_groups = _aggregate_by_digest(infrequent_digests).filter(
        F.col("group_size") > 1
    )
    retained_key = F.coalesce("winner", "claim")
    return (
        digests.join(heavy_hitters, "digest")
        .unionByName(join_lookup(infrequent_digests, duplicate_groups, "digest"))
        .select(
            F.col("claim")[DOC].alias(DOC),
            retained_key[DOC].doc_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (F.col("claim").tie == retained_key.tie).alias("kept"),
            "digest",
        )
    )


def _aggregate_by_digest(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.count("*").alias("group_size"), F.min("claim").alias("winner")
    )
