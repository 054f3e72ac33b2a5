"""Tests for benchmark decontamination. The benchmark items and the typos in their copies are synthetic."""

import random

import pyarrow as pa
import pytest

from brokerbook.llm import decontamination
from brokerbook.llm.decontamination import (
    BLOCK_CHARS,
    MatchSettings,
    QGramIndex,
    drop_contaminated,
    find_leaks,
)
from brokerbook.llm.queries import benchmark_leaks, read_table
from tests.building import create_dataframe
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    add_extra_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"
FIRST = generate_text(501, 50)
SECOND = generate_text(502, 50)
BENCHMARK = [
    (1, FIRST),
    (1, FIRST),
    (2, SECOND),
    (None, "just enough for one edit"),
    (3, "too short for any edits"),
    (4, None),
    (5, ""),
    (6, "lowest"),
]
CONTAMINATED_DOCUMENTS = {
    (1, f"{generate_text(1, 20_000)} {FIRST}"): [(1, 0)],
    (2, SECOND.upper().replace(" ", ",\n") + f" {FIRST[100:200]}"): [(1, 0), (2, 0)],
    (3, "".join("x" if i % 24 == 0 else char for i, char in enumerate(FIRST))): [
        (1, 3)
    ],
    (None, "Is this just enough far one edit?"): [(None, 1)],
}
CLEAN_DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    (1, "a leak's id"),
    (4, FIRST[:45]),
    (5, FIRST[45:90]),
    (6, "too short far any edits"),
]


def compute_substring_edit_distance(passage, text):
    costs = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (passage_char != text_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def find_contamination_brute_force(texts, items, settings):
    for item_idx, item in enumerate(items):
        size = min(len(item), settings.passage_chars)
        starts = {*range(0, len(item) - size, settings.stride), len(item) - size}
        for text_idx, text in enumerate(texts):
            edits = min(
                compute_substring_edit_distance(item[start : start + size], text)
                for start in starts
            )
            if edits <= settings.budget(size):
                yield [text_idx, item_idx, edits]


@pytest.mark.parametrize(
    ("hits_at_once", "passages_per_section"), [(40, 2), (10**6, 32)]
)
def test_qgram_search_matches_brute_force(
    monkeypatch, hits_at_once, passages_per_section
):
    monkeypatch.setattr(decontamination, "_PASSAGES_PER_SECTION", passages_per_section)
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(hits_at_once)
    settings = MatchSettings(passage_chars=20, stride=3, error_rate=0.15, q=4)

    def generate_string(max_length):
        return "".join(rng.choices("abc", k=rng.randint(0, max_length)))

    def add_typos(text):
        return "".join(
            generate_string(2) if rng.random() < 0.15 else char for char in text
        )

    items = [*(generate_string(32) for _ in range(12)), "a" * 25]
    texts = [
        generate_string(12) + add_typos(rng.choice(items)) + generate_string(12)
        for _ in range(70)
    ]

    expected = sorted(find_contamination_brute_force(texts, items, settings))

    assert {edits for _, _, edits in expected} == {0, 1, 2, 3}
    assert (
        QGramIndex(pa.array(items), settings).search(pa.array(texts)).tolist()
        == expected
    )


def test_search_handles_long_repetitive_item_and_text():
    index = QGramIndex(
        pa.array(["la " * 50_000, generate_text(1, 50_000)]), MatchSettings()
    )

    assert index.search(
        pa.array(["la " * 50_000, generate_text(1, 50_000)[-100:]])
    ).tolist() == [[0, 0, 0], [1, 1, 0]]


@pytest.mark.parametrize("block_chars", [BLOCK_CHARS, 400])
def test_finds_full_partial_and_fuzzy_matches(spark, block_chars):
    result_df = find_leaks(
        create_documents_df(spark, [*CONTAMINATED_DOCUMENTS, *CLEAN_DOCUMENTS]),
        create_dataframe(spark, BENCHMARK_SCHEMA, BENCHMARK),
        block_chars=block_chars,
    )

    expected_leaks = [
        (doc_id, True, items) for (doc_id, _), items in CONTAMINATED_DOCUMENTS.items()
    ]
    assert_rows(
        result_df,
        [*expected_leaks, *((doc_id, False, []) for doc_id, _ in CLEAN_DOCUMENTS)],
    )


def test_keeps_clean_rows_and_preserves_columns(spark):
    clean_df = drop_contaminated(
        create_documents_df(spark, [*CONTAMINATED_DOCUMENTS, *CLEAN_DOCUMENTS]),
        create_dataframe(spark, BENCHMARK_SCHEMA, BENCHMARK),
    )

    assert_rows(clean_df, add_extra_columns(CLEAN_DOCUMENTS))


def test_handles_empty_inputs(spark):
    assert_rows(
        find_leaks(
            create_documents_df(spark, [(1, FIRST)]),
            create_dataframe(spark, BENCHMARK_SCHEMA, []),
        ),
        [(1, False, [])],
    )
    assert (
        find_leaks(
            create_documents_df(spark, []),
            create_dataframe(spark, BENCHMARK_SCHEMA, BENCHMARK),
        ).collect()
        == []
    )


def test_query_finds_all_exact_matches(spark, medium_book):
    documents, items = (
        read_table(spark, medium_book, name).collect()
        for name in ("documents", "benchmark")
    )
    exact_matches = {
        (row.doc_id, item.item_id)
        for row in documents
        for item in items
        if item.text in row.text
    }

    actual = {
        (row.doc_id, leak.item_id)
        for row in benchmark_leaks(spark, medium_book).collect()
        for leak in row.leaks
    }

    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) < 1.5 * len(exact_matches)
    )
