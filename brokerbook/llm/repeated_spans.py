"""Exact substring deduplication: remove long repeated substrings by comparing adjacent suffixes in sorted order.

A window is `min_bytes` consecutive bytes of one document. Suffixes are sorted in buckets that co-locate identical
windows. The bucket key is the window's anchor (minimizer): the minimum rolling hash over its substrings of one third
the window length. Adjacent windows usually share an anchor and are shuffled together as one segment.

Windows whose anchor occurs only once are pruned, and exact duplicate documents are detected by digest. The remaining
text is highly repetitive, so prefix-free parsing sorts it cheaply. Windows are compared byte for byte, except across
the salted partitions of a skewed anchor, where they are matched by fingerprint. In that case a second anchor, nearly as
long as a window, first prunes most candidates in whole runs of windows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerbook.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    rebatch_rows,
    run_lengths,
    run_starts,
    rebatch_by_group,
    rolling_hashes,
    rolling_min,
)
from brokerbook.llm.corpus import (
    DOC,
    DOC_TYPE,
    document_key,
    inner_join_findings,
    text_or_empty,
    left_join_findings,
)
from brokerbook.llm.prefix_free import PrefixFreeParse
from brokerbook.llm.shared_passages import find_documents_sharing_passages
from brokerbook.operators.joins import join_lookup
from brokerbook.sources.workspace import materialize

MIN_BYTES = 400
BUCKET_WINDOWS = 2**19

_WINDOWS_PER_SEGMENT = 2**12
_SORT_BATCH_BYTES = 2**19
# The long anchor is shorter than a window by 1/_LONG_ANCHOR_SLACK of the window length.
_LONG_ANCHOR_SLACK = 12
_SEGMENT_SCHEMA = (
    f"start long, bucket long, is_split boolean, {DOC} {DOC_TYPE}, content binary"
)
_MATCH_SCHEMA = f"{DOC} {DOC_TYPE}, start long, end long, anchor long, content binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary, shares_passage boolean"


def remove_repeated_spans(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_windows: int = BUCKET_WINDOWS,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove repeated spans, returning `doc_id`, UTF-8 size `n_bytes`, removed `spans` and `kept` bytes for each row.

    Every occurrence of a `min_bytes` substring is removed if it appears more than once, within or across documents.
    Duplicate rows of at least that length are therefore emptied, and shorter texts are unchanged. Spans are maximal
    half-open byte ranges [`start`, `end`) and may split a multi-byte character. `bucket_windows` is the approximate
    maximum number of windows per anchor that one task sorts; it does not affect the result.

    A copied passage of many short words can be shorter than `min_bytes`. If `passage_words` is set, a final
    `shares_passage` column flags rows that share that many consecutive words with another row. This check does not
    remove any text.
    """
    texts = documents.select(
        document_key(), text_or_empty().cast("binary").alias("content")
    )
    eligible_df = texts.filter(F.length("content") >= min_bytes)
    duplicates = _find_exact_duplicates(eligible_df)
    deduplicated_df = left_join_findings(
        eligible_df, duplicates.filter("is_spare")
    ).filter(F.col("is_spare").isNull())
    candidates = _find_shared_segments(
        deduplicated_df.select(DOC, "content"), min_bytes, bucket_windows
    )
    ranges = _find_repeated_ranges(
        inner_join_findings(eligible_df, candidates), min_bytes
    ).union(duplicates.select(DOC, "start", "end"))
    spans = materialize(
        ranges.groupBy(DOC).agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
        )
    )
    findings = spans.withColumn("shares_passage", F.lit(False))
    if passage_words:
        passage_matches = find_documents_sharing_passages(
            documents, passage_words
        ).withColumn("shares_passage", F.lit(True))
        findings = materialize(spans.join(passage_matches, DOC, "full"))
    annotated_df = left_join_findings(texts, findings).fillna({"shares_passage": False})
    annotated_df = annotated_df.select(
        F.col(DOC).doc_id.alias("doc_id"), "content", "spans", "shares_passage"
    )
    result = annotated_df.mapInArrow(
        lambda batches: map(_merge_and_remove_spans, rebatch_rows(batches, "content")),
        _RESULT_SCHEMA,
    )
    return result if passage_words else result.drop("shares_passage")


def _find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return a full-length span for each document with duplicate text. `is_spare` flags all but one per text."""
    n_bytes = F.length("content").cast("bigint")
    digests = materialize(
        texts.select(
            DOC, n_bytes.alias("end"), F.unhex(F.sha2("content", 256)).alias("digest")
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min(DOC).alias("first"), F.count("*").alias("rows")
    )
    duplicates = join_lookup(
        digests, groups.filter(F.col("rows") > 1), "digest", "inner"
    )
    is_redundant = F.col(DOC) != F.col("first")
    return materialize(
        duplicates.select(
            DOC,
            F.lit(0).cast("bigint").alias("start"),
            "end",
            is_redundant.alias("is_spare"),
        ).distinct()
    )


def _find_shared_segments(
    texts: DataFrame, min_bytes: int, bucket_windows: int
) -> DataFrame:
    """Collect each document's `segments` whose anchor occurs more than once, assigning each a salted sort bucket."""
    segments = materialize(
        texts.mapInArrow(
            lambda batches: (
                _split_into_segments(batch, min_bytes)
                for batch in rebatch_rows(batches, "content")
            ),
            f"{DOC} {DOC_TYPE}, anchor long, start long, windows long, occurrences long",
        )
    )
    anchor_stats = segments.groupBy("anchor").agg(
        F.sum("occurrences").alias("total"),
        F.ceil(F.sum("windows") / bucket_windows).alias("parts"),
    )
    shared_segments = join_lookup(
        segments.drop("occurrences"),
        anchor_stats.filter(F.col("total") > 1).drop("total"),
        "anchor",
        "inner",
    )
    bucket = F.xxhash64("anchor", F.pmod(F.xxhash64(DOC, "start"), "parts"))
    segment = F.struct(
        "start",
        "windows",
        bucket.alias("bucket"),
        (F.col("parts") > 1).alias("is_split"),
    )
    return materialize(
        shared_segments.groupBy(DOC).agg(F.collect_set(segment).alias("segments"))
    )


def _split_into_segments(batch: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Split documents into runs of windows with the same anchor. In periodic text, the anchor can recur within a run."""
    data, lengths = flatten_bytes(batch["content"])
    doc_offsets = lengths_to_offsets(lengths)
    anchor_bytes = max(min_bytes // 3, 1)
    hashes = rolling_hashes(data, anchor_bytes)
    anchors = rolling_min(hashes, min_bytes - anchor_bytes + 1)
    window_start_limits = doc_offsets[1:] - min_bytes + 1
    boundaries = [
        run_starts(anchors),
        doc_offsets[:-1],
        window_start_limits,
        np.arange(0, len(anchors), _WINDOWS_PER_SEGMENT),
    ]
    boundaries = np.unique(np.concatenate(boundaries))
    doc_indices = np.searchsorted(doc_offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_start_limits[doc_indices]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    doc_indices = doc_indices[in_bounds]
    anchor_hits = np.flatnonzero(hashes[min_bytes - anchor_bytes :] == anchors)
    occurrences = (
        1
        + np.searchsorted(anchor_hits, ends)
        - np.searchsorted(anchor_hits, starts + 1)
    )
    columns = [
        anchors[starts].view(np.int64),
        starts - doc_offsets[doc_indices],
        ends - starts,
        occurrences,
    ]
    return pa.record_batch(
        [batch[DOC].take(doc_indices), *columns],
        [DOC, "anchor", "start", "windows", "occurrences"],
    )


def _find_repeated_ranges(candidates: DataFrame, min_bytes: int) -> DataFrame:
    """Return the byte ranges of repeated windows, given documents joined with their candidate segments."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_rows(batches, "content"):
            contents, doc_indices = (
                batch["content"].to_pylist(),
                batch["segments"].value_parent_indices(),
            )
            segments = pa.RecordBatch.from_struct_array(batch["segments"].flatten())
            locations = zip(
                *(
                    column.to_numpy().tolist()
                    for column in (doc_indices, segments["start"], segments["windows"])
                )
            )
            segment_contents = [
                contents[doc_index][start : start + n_windows + min_bytes - 1]
                for doc_index, start, n_windows in locations
            ]
            segments = segments.drop_columns("windows").append_column(
                DOC, batch[DOC].take(doc_indices)
            )
            yield segments.append_column(
                "content", pa.array(segment_contents, pa.binary())
            )

    def find_bucket_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segments in rebatch_by_group(
            rebatch_rows(batches, "content", _SORT_BATCH_BYTES), "bucket"
        ):
            yield from _find_repeats_by_sorting(segments, min_bytes)

    bucketed_df = (
        candidates.mapInArrow(extract_segments, _SEGMENT_SCHEMA)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    matches = materialize(bucketed_df.mapInArrow(find_bucket_repeats, _MATCH_SCHEMA))
    local_repeats = matches.filter(F.isnull("anchor")).select(DOC, "start", "end")
    return local_repeats.union(
        _find_cross_part_repeats(matches.filter(F.isnotnull("anchor")), min_bytes)
    )


def _find_cross_part_repeats(runs: DataFrame, min_bytes: int) -> DataFrame:
    """Find windows repeated across a skewed anchor's salted partitions. Only runs sharing a long anchor are exploded."""
    shared_anchors = (
        runs.groupBy("anchor").count().filter(F.col("count") > 1).select("anchor")
    )
    offsets = F.explode(F.sequence(F.lit(0), F.length("content") - min_bytes))
    start = F.col("start") + F.col("offset")
    window = F.substring("content", F.col("offset") + 1, min_bytes)
    return (
        join_lookup(runs, shared_anchors, "anchor", "inner")
        .withColumn("offset", offsets)
        .select(
            DOC, start.alias("start"), F.unhex(F.sha2(window, 256)).alias("fingerprint")
        )
        .withColumn("parts", F.count("*").over(Window.partitionBy("fingerprint")))
        .filter(F.col("parts") > 1)
        .select(DOC, "start", (F.col("start") + min_bytes).alias("end"))
    )


def _find_repeats_by_sorting(
    segments: pa.RecordBatch, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows, then the distinct windows of split buckets grouped into runs by long anchor."""
    parse = PrefixFreeParse(segments["content"], min_bytes)
    positions, adjacent_matches = parse.sort(
        concat_ranges(parse.bounds[:-1], np.diff(parse.bounds) - min_bytes + 1)
    )
    matches_previous = np.append(False, adjacent_matches)
    matches_next = np.append(adjacent_matches, False)

    def get_segment_indices(offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(parse.bounds, offsets, "right") - 1

    def build_match_batch(
        offsets: np.ndarray,
        window_counts: np.ndarray,
        anchors: pa.Array,
        contents: pa.Array,
    ) -> pa.RecordBatch:
        segment_indices = get_segment_indices(offsets)
        starts = (
            segments["start"].to_numpy()[segment_indices]
            + offsets
            - parse.bounds[segment_indices]
        )
        columns = [starts, starts + window_counts + min_bytes - 1, anchors, contents]
        return pa.record_batch(
            [segments[DOC].take(segment_indices), *columns],
            [DOC, "start", "end", "anchor", "content"],
        )

    repeat_positions = np.sort(positions[matches_previous | matches_next])
    runs = run_starts(
        repeat_positions - np.arange(len(repeat_positions)),
        get_segment_indices(repeat_positions),
    )
    null_columns = pa.nulls(len(runs), pa.int64()), pa.nulls(len(runs), pa.binary())
    yield build_match_batch(
        repeat_positions[runs], run_lengths(runs, len(repeat_positions)), *null_columns
    )

    is_split = segments["is_split"].to_numpy(zero_copy_only=False)
    if is_split.any():
        distinct_positions = np.sort(
            positions[~matches_previous & is_split[get_segment_indices(positions)]]
        )
        data = parse.data.tobytes()
        slack = min_bytes // _LONG_ANCHOR_SLACK
        anchors = rolling_min(rolling_hashes(parse.data, min_bytes - slack), slack + 1)[
            distinct_positions
        ].view(np.int64)
        runs = run_starts(
            distinct_positions - np.arange(len(distinct_positions)),
            get_segment_indices(distinct_positions),
            anchors,
        )
        offsets = distinct_positions[runs]
        window_counts = run_lengths(runs, len(distinct_positions))
        contents = [
            data[start : start + count + min_bytes - 1]
            for start, count in zip(offsets.tolist(), window_counts.tolist())
        ]
        yield build_match_batch(
            offsets,
            window_counts,
            pa.array(anchors[runs]),
            pa.array(contents, pa.binary()),
        )


def _merge_and_remove_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each document's sorted spans where they overlap or touch, and remove them from its content."""
    contents = batch["content"].to_pylist()
    merged_by_doc = []
    n_bytes = pa.array(map(len, contents), pa.int64())
    for doc_index, spans in enumerate(batch["spans"].to_pylist()):
        merged = []
        for span in spans or ():
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        gaps = zip(
            [0, *(interval["end"] for interval in merged)],
            [*(interval["start"] for interval in merged), None],
        )
        contents[doc_index] = b"".join(
            [contents[doc_index][start:end] for start, end in gaps]
        )
        merged_by_doc.append(merged)
    columns = [
        batch["doc_id"],
        n_bytes,
        pa.array(merged_by_doc, batch["spans"].type),
        pa.array(contents, pa.binary()),
    ]
    return pa.record_batch(
        [*columns, batch["shares_passage"]],
        ["doc_id", "n_bytes", "spans", "kept", "shares_passage"],
    )
