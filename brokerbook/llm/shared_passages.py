"""Detection of documents that share a passage (a word n-gram), regardless of its length in bytes.

A passage's anchor (minimizer) is the minimum rolling hash over its fixed-width word windows. Identical passages have
the same anchor and adjacent passages usually do, so each document emits one row per anchor, with the fingerprint of one
representative passage. Anchors found in only one document are pruned, and a fingerprint found in several documents
confirms them as matches. Anchors of unresolved documents are retried with a wider window, and finally the full passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brokerbook.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    rebatch_rows,
    run_starts,
    rolling_hashes,
    rolling_min,
)
from brokerbook.llm.corpus import (
    DOC,
    DOC_TYPE,
    document_key,
    inner_join_findings,
    valid_utf8_text,
)
from brokerbook.llm.words import Words, non_whitespace_mask
from brokerbook.operators.joins import join_lookup
from brokerbook.sources.workspace import materialize

# The long anchor is shorter than a passage by 1/_LONG_ANCHOR_SLACK of the passage's word count.
_LONG_ANCHOR_SLACK = 8
_ANCHOR_SCHEMA = f"{DOC} {DOC_TYPE}, anchor long, fingerprint long"


def find_documents_sharing_passages(documents: DataFrame, n_words: int) -> DataFrame:
    """Return the distinct `DOC` keys of rows that share `n_words` consecutive words with another row.

    Words are split on any whitespace, lowercased and compared by 64-bit fingerprints. Duplicate rows count as sharing
    their passages. A passage repeated only within one row does not count.
    """
    texts = documents.select(document_key(), "text")
    candidates = texts
    previous_width = None
    matched_docs = texts.select(DOC).limit(0)
    for width in sorted(
        {max(n_words // 3, 1), n_words - n_words // _LONG_ANCHOR_SLACK, n_words}
    ):
        shared_anchors = materialize(
            _keep_duplicate_keys(
                materialize(
                    _extract_anchors(candidates, n_words, width, previous_width)
                ),
                "anchor",
            )
        )
        matched_docs = materialize(
            matched_docs.union(
                _keep_duplicate_keys(shared_anchors, "fingerprint").select(DOC)
            ).distinct()
        )
        if width < n_words:
            candidates = inner_join_findings(
                texts, _find_unresolved_anchors(shared_anchors, matched_docs)
            )
            previous_width = width
    return matched_docs


def _keep_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return join_lookup(
        df, df.groupBy(key).count().filter(F.col("count") > 1).select(key), key, "inner"
    )


def _find_unresolved_anchors(
    shared_anchors: DataFrame, matched_docs: DataFrame
) -> DataFrame:
    """Collect each document's `anchors` that occur in at least one unmatched document.

    Matched documents are included because they may contain the only other copy of a passage.
    """
    unresolved_anchors = (
        join_lookup(shared_anchors, matched_docs, DOC, "left_anti")
        .select("anchor")
        .distinct()
    )
    candidates = join_lookup(shared_anchors, unresolved_anchors, "anchor", "inner")
    return materialize(
        candidates.groupBy(DOC).agg(F.collect_set("anchor").alias("anchors"))
    )


def _extract_anchors(
    texts: DataFrame, n_words: int, width: int, previous_width: int | None
) -> DataFrame:
    """Extract each row's distinct anchors of `width` words.

    If `previous_width` is set, only passages whose anchor at that width appears in the `anchors` column are considered.
    """

    def extract_distinct_anchors(
        batch: pa.RecordBatch, word_char_mask: np.ndarray
    ) -> pa.RecordBatch:
        words = Words.of(batch["text"], word_char_mask)
        starts, ends, counts = words.spans()
        hashes = words.hashes(starts, ends)
        n_passages = np.maximum(counts - n_words + 1, 0)
        positions = concat_ranges(lengths_to_offsets(counts)[:-1], n_passages)
        doc_indices = lengths_to_parent_indices(n_passages)

        def compute_anchors(anchor_width: int) -> np.ndarray:
            return rolling_min(
                rolling_hashes(hashes, anchor_width), n_words - anchor_width + 1
            ).view(np.int64)

        if previous_width:
            is_unresolved = np.isin(
                compute_anchors(previous_width)[positions],
                batch["anchors"].flatten().to_numpy(),
            )
            positions = positions[is_unresolved]
            doc_indices = doc_indices[is_unresolved]
        anchors = compute_anchors(width)[positions]
        runs = run_starts(doc_indices, anchors)
        runs = runs[np.lexsort((anchors[runs], doc_indices[runs]))]
        first_indices = runs[run_starts(doc_indices[runs], anchors[runs])]
        columns = [
            batch[DOC].take(doc_indices[first_indices]),
            anchors[first_indices],
            compute_anchors(n_words)[positions[first_indices]],
        ]
        return pa.record_batch(columns, [DOC, "anchor", "fingerprint"])

    def extract_partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        word_char_mask = non_whitespace_mask()
        return (
            extract_distinct_anchors(batch, word_char_mask)
            for batch in rebatch_rows(batches, "text")
        )

    return texts.withColumn("text", valid_utf8_text()).mapInArrow(
        extract_partition_anchors, _ANCHOR_SCHEMA
    )
