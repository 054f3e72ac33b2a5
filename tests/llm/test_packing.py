import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brokerbook.llm.packing import (
    assemble_sequences,
    fit_repeats,
    pack_pieces,
    plan_layouts,
)
from brokerbook.llm.queries import TOKENIZER, packing_manifest
from brokerbook.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from tests.building import create_dataframe
from tests.building import settings as session_settings
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df, generate_text

DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *((doc_id, generate_text(doc_id, 7 * doc_id)) for doc_id in range(40)),
    (50, "it's  e\u0301 \u0301e ΟΔΟΣ a\u00a0b\x1cc\x85d <|endoftext|>x 'll\v!?"),
    (51, "a " * 4095),
    (53, "control \x01 characters x\x01 \x01\x01 \x01y"),
    (52, "a " * 4096),
]


def compute_expected_chunks(max_tokens):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(TOKENIZER)))
    for doc_id, text in DOCUMENTS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_idx, start in enumerate(range(0, len(ids), max_tokens)):
            yield doc_id, chunk_idx, start, min(max_tokens, len(ids) - start), ids[
                start : start + max_tokens
            ].tobytes()


def count_tokens_per_sequence(packed_rows):
    token_counts = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert sorted(token_counts) == list(range(len(token_counts)))
    return token_counts


@pytest.mark.parametrize("by_word", [False, True])
def test_chunks_match_full_text_tokenization(spark, by_word):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        chunks_df = tokenize_into_pieces(
            create_documents_df(spark, DOCUMENTS),
            resolve_tokenizer_path(TOKENIZER),
            1,
            500,
            by_word,
        )
        assert_rows(chunks_df, compute_expected_chunks(500))


def test_each_chunk_is_packed_once_without_gaps(spark):
    manifest_df = packing_manifest(create_documents_df(spark, DOCUMENTS))

    assert_rows(
        manifest_df.drop("sequence_id", "offset"),
        [(*row[:4], zlib.crc32(row[4])) for row in compute_expected_chunks(4096)],
    )
    token_counts = count_tokens_per_sequence(manifest_df.collect())
    assert (
        max(token_counts.values()) <= 4096
        and len(token_counts) <= math.ceil(token_counts.total() / 4096) + 1
    )


def test_chunks_round_trip_through_assembled_sequences(spark):
    chunks = list(compute_expected_chunks(700))
    packed_df = pack_pieces(
        create_dataframe(
            spark, "doc_id long, piece int, start long, length long, ids binary", chunks
        ),
        700,
    )

    unpacked = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 700])
    ]

    assert Counter(unpacked) == Counter((chunk[0], chunk[4]) for chunk in chunks)


def test_packing_handles_duplicates_invalid_lengths_and_column_name_collisions(spark):
    extra_columns = dict.fromkeys(
        ("row", "tag", "lane", "rank", "count", "offset"),
        F.create_map(F.lit("extra"), F.lit(1)),
    )
    rows = [*[(1, 0, 3)] * 30, *[(None, None, 4)] * 15, (2, 0, None), (3, 0, 0)]
    chunks_df = create_dataframe(
        spark, "doc_id long, piece int, length int", rows
    ).withColumns(extra_columns)

    packed_rows = pack_pieces(chunks_df, 10).collect()

    assert {row.length for row in packed_rows if row.sequence_id is None} == {None, 0}
    assert count_tokens_per_sequence(
        row for row in packed_rows if row.length
    ) == dict.fromkeys(range(15), 10)
    with pytest.raises(ValueError, match="15 pieces are longer"):
        pack_pieces(chunks_df, 3)


def test_empty_input_returns_empty_manifest(spark):
    assert packing_manifest(create_documents_df(spark, [])).collect() == []


@settings(deadline=None, max_examples=40)
@given(st.sampled_from([1, 7, 64, 300]), st.data())
def test_layouts_match_length_histogram(capacity, data):
    histogram = data.draw(
        st.dictionaries(st.integers(1, capacity), st.integers(1, 10**10))
    )
    planned_counts = Counter()

    for layout in plan_layouts(histogram, capacity):
        assert (
            0 < sum(length * n_chunks for length, n_chunks in layout.runs) <= capacity
        )
        for length, n_chunks in layout.runs:
            planned_counts[length] += n_chunks * layout.count

    assert planned_counts == histogram


def test_pattern_packing_outperforms_greedy_longest_first():
    """Greedy longest-first packing pairs the length-4 chunks and needs 1167 sequences."""
    assert sum(layout.count for layout in plan_layouts({4: 1000, 3: 2000}, 10)) == 1000


def test_padding_is_negligible_for_realistic_length_distribution():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 200_000).astype(int) % 4096 + 1

    layouts = plan_layouts(Counter(lengths.tolist()), 4096)

    assert sum(layout.count for layout in layouts) < 1.002 * lengths.sum() / 4096


def test_fit_repeats_satisfies_nonnegative_least_squares_optimality_conditions():
    rng = np.random.default_rng(3)
    length_indices = rng.integers(20, size=(30, 3))
    counts = rng.integers(1, 4, (30, 3))
    demand = rng.random(20) * 100
    matrix = np.array(
        [np.bincount(*pattern, 20) for pattern in zip(length_indices, counts)]
    )

    fitted = fit_repeats(length_indices, counts, demand)

    neg_gradient = matrix @ (
        demand - sum(repeats * matrix[pattern] for pattern, repeats in fitted.items())
    )
    assert (
        min(fitted.values()) > 0
        and neg_gradient.max() < 1e-6
        and neg_gradient[list(fitted)].min() > -1e-6
    )
