"""Format conversations as ChatML training text, assembled column by column in a single Arrow buffer.

A turn is serialized as `<|im_start|>`, its role, a newline, its text, `<|im_end|>` and a newline. In roles and text,
backslashes are doubled and a backslash is inserted inside `<|`. This prevents marker injection and is reversible.

Turns are ordered by `turn` (nulls last), then role, then text. A null role or text is treated as empty, duplicate rows
are separate turns, and rows with a null `conv_id` form one conversation. Other columns are not read.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brokerbook.llm.arrays import (
    flatten_bytes,
    group_starts,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_rows,
    run_lengths,
    rebatch_by_group,
)
from brokerbook.llm.corpus import valid_utf8_text
from brokerbook.operators.joins import join_null_safe
from brokerbook.operators.ordered import OrderedGroups, preceding_agg
from brokerbook.sources.workspace import materialize

PART_BYTES = 4 * 2**20
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")
_PART_KEY = ("unnamed", "id", "part")
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_FORMATTED_SCHEMA = f"conv_id long, part long, whole boolean, formatted string, loss_spans {_SPANS_TYPE}"
_AUDIT_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_AUDITS_PER_BATCH = 4096


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant", part_bytes: int = PART_BYTES
) -> DataFrame:
    """Return each conversation's `conv_id`, `formatted` text and `loss_spans` (character spans of `trained_role` text).

    Conversations larger than `part_bytes` are split at turn boundaries into rows of about that size, which have `whole`
    set to false and are formatted by different tasks. Concatenating them in `part` order gives the full text.
    """
    normalized_turns = turns.select(
        F.col("conv_id").cast("bigint"),
        "turn",
        valid_utf8_text("role").alias("role"),
        valid_utf8_text().alias("text"),
    )
    header = F.concat(
        F.lit(TURN_START),
        F.replace(_escape("role"), F.lit("\n"), F.lit(r"\n")),
        F.lit("\n"),
    )
    segments = (
        _split_into_parts(normalized_turns, part_bytes)
        .withColumns(
            {
                "unnamed": F.col("conv_id").isNull(),
                "id": F.coalesce("conv_id", F.lit(0)),
            }
        )
        .repartition(*_PART_KEY)
        .sortWithinPartitions("id", "unnamed", "part", *_turn_order())
        .select(
            *_PART_KEY,
            "conv_id",
            "whole",
            header.alias("header"),
            _escape("text").alias("content"),
            (F.col("role") == trained_role).alias("trained"),
        )
    )
    return segments.mapInArrow(
        lambda batches: map(
            _assemble_parts,
            rebatch_by_group(rebatch_rows(batches, "content"), *_PART_KEY),
        ),
        _FORMATTED_SCHEMA,
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text back into the original role and text of each turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and return counts and SHA-256 digests of their turns and loss span text.

    Digests must be computed sequentially, so all parts of a split conversation stream through a single task.
    """
    schema = to_arrow_schema(StructType.fromDDL(_AUDIT_SCHEMA))

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in rebatch_rows(batches, "formatted")
            for part in batch.to_pylist()
        )
        audits = (
            (conv_id, *_audit_conversation(group))
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        for rows in batched(audits, _AUDITS_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema)

    split_df = (
        formatted.filter(~F.col("whole"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        formatted.filter("whole")
        .mapInArrow(audit, _AUDIT_SCHEMA)
        .union(split_df.mapInArrow(audit, _AUDIT_SCHEMA))
    )


def _turn_order() -> list[Column]:
    return [F.asc_nulls_last("turn"), F.col("role"), F.col("text")]


def _escape(column: str) -> Column:
    return F.replace(
        F.replace(column, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def _split_into_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    size = (
        F.octet_length("role").cast("bigint")
        + F.octet_length("text")
        + len(TURN_START + TURN_END)
    )
    conv_sizes = turns.groupBy("conv_id").agg(F.sum(size).alias("size"))
    oversized_ids = materialize(
        conv_sizes.filter(F.col("size") > part_bytes).select("conv_id")
    )
    unsplit_cols = {"whole": F.lit(True), "part": F.lit(0).cast("bigint")}
    if oversized_ids.isEmpty():
        return turns.withColumns(unsplit_cols)
    groups = OrderedGroups(
        join_null_safe(turns, oversized_ids, ["conv_id"], "left_semi"),
        ["conv_id"],
        _turn_order(),
    )
    part = F.floor(F.coalesce("earlier", F.lit(0)) / part_bytes)
    split_df = (
        groups.scan(earlier=preceding_agg(F.sum, size))
        .rows()
        .withColumns({"whole": F.lit(False), "part": part})
    )
    return (
        join_null_safe(turns, oversized_ids, ["conv_id"], "left_anti")
        .withColumns(unsplit_cols)
        .unionByName(split_df.drop("earlier"))
    )


def _assemble_parts(turns: pa.RecordBatch) -> pa.RecordBatch:
    """Scatter the headers, contents and end markers of complete parts into one buffer without looping over turns."""
    columns = turns["header"], turns["content"], pa.repeat(TURN_END, len(turns))
    part_starts = group_starts(turns, *_PART_KEY)
    segments = [flatten_bytes(column) for column in columns]
    byte_offsets = _interleaved_offsets([lengths for _, lengths in segments])
    buffer = pa.allocate_buffer(byte_offsets[-1])
    buffer_view = np.frombuffer(buffer, np.uint8)
    for segment_index, (data, lengths) in enumerate(segments):
        buffer_view[concat_ranges(byte_offsets[segment_index:-1:3], lengths)] = data
    part_offsets = np.append(byte_offsets[3 * part_starts], byte_offsets[-1])
    formatted = pa.LargeStringArray.from_buffers(
        len(part_starts), pa.py_buffer(part_offsets), buffer
    ).cast(pa.string())

    char_offsets = _interleaved_offsets(
        [pc.utf8_length(column).to_numpy() for column in columns]
    )
    base_offsets = np.repeat(
        char_offsets[3 * part_starts], run_lengths(part_starts, len(turns))
    )
    loss_mask = turns["trained"].to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays(
        [(char_offsets[i::3] - base_offsets)[loss_mask] for i in (1, 2)],
        ["start", "end"],
    )
    loss_spans = to_list_array(
        spans, np.add.reduceat(loss_mask, part_starts, dtype=int)
    )
    parts = turns.select(["conv_id", "part", "whole"]).take(part_starts)
    return parts.append_column("formatted", formatted).append_column(
        "loss_spans", loss_spans
    )


def _interleaved_offsets(lengths: Sequence[np.ndarray]) -> np.ndarray:
    """Return the start offsets of each turn's header, content and end marker in order, then the final end offset."""
    return lengths_to_offsets(np.column_stack(lengths).ravel())


def _audit_conversation(parts: Iterator[dict]) -> tuple[int, str, int, str, int]:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"]
        turns = parse_turns(formatted)
        loss_text = "".join(
            unescape(formatted[span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_digest.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )
