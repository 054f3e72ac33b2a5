import pytest

from brokerbook.llm import jaccard_join
from brokerbook.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    similarity_classes,
)
from brokerbook.llm.queries import near_duplicate_classes, read_table
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    add_extra_columns,
)

CHAIN_WORDS = [f"word{i}" for i in range(220)]
DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    *((i, replace_random_words(generate_text(700, 150), i, i % 5)) for i in range(40)),
    # A chain with non-monotonic IDs, in which each document is similar only to its neighbours.
    *(
        (100 + step * 5 % 12, " ".join(CHAIN_WORDS[10 * step : 10 * step + 104]))
        for step in range(12)
    ),
    (200, replace_random_words(generate_text(9006, 30_000), 1, 300)),
    (201, "Two  WORDS"),
    (202, "two\nwords"),
    (203, "words two"),
    (204, "la " * 9),
    (205, "la " * 90),
]
HIGH_SIMILARITY_DOCUMENTS = [
    (1000 + i, f"{generate_text(800, 200)} ending{i}") for i in range(600)
]
# Ranges from near-identical to just below the similarity threshold, with exact duplicates, repeated IDs and null IDs.
MIXED_SIMILARITY_DOCUMENTS = [
    (i % 350 or None, replace_random_words(generate_text(800, 200), i, i % 8))
    for i in range(400)
]


def cluster_brute_force(rows):
    """Yield (doc ID, row index of the cluster representative, neighbour count) for each row."""
    tokenized = [(text or "").lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]

    def is_similar(left, right):
        return 9 * len(left & right) >= 4 * (len(left) + len(right))

    adjacency = [
        {i for i, right in enumerate(shingle_sets) if is_similar(left, right)}
        for left in shingle_sets
    ]
    for (doc_id, _), neighbours in zip(rows, adjacency):
        members = neighbours
        while members != (
            reachable := set().union(*(adjacency[member] for member in members))
        ):
            members = reachable
        yield doc_id, min(
            members, key=lambda member: (rows[member][0] is None, rows[member][0])
        ), len(neighbours) - 1


def compute_expected_clusters(rows):
    return [
        (doc_id, rows[representative][0], n_links)
        for doc_id, representative, n_links in cluster_brute_force(rows)
    ]


@pytest.mark.parametrize("block_places", [1024, 6])
def test_edges_and_clusters_are_independent_of_block_size(spark, block_places):
    result_df = similarity_classes(
        create_documents_df(spark, DOCUMENTS), JoinSettings(block_places=block_places)
    )

    assert_rows(result_df, compute_expected_clusters(DOCUMENTS))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    expected_rows = {
        DOCUMENTS[representative]
        for _, representative, _ in cluster_brute_force(DOCUMENTS)
    }

    assert_rows(
        drop_near_duplicates(create_documents_df(spark, DOCUMENTS)),
        add_extra_columns(expected_rows),
    )


def test_large_group_with_borderline_documents_matches_brute_force(spark):
    rows = HIGH_SIMILARITY_DOCUMENTS[:100] + MIXED_SIMILARITY_DOCUMENTS
    settings = JoinSettings(block_places=24)
    documents_df = create_documents_df(spark, rows)
    reference = list(cluster_brute_force(rows))

    assert_rows(
        similarity_classes(documents_df, settings), compute_expected_clusters(rows)
    )
    expected_ids = [
        (rows[i][0],) for i in {representative for _, representative, _ in reference}
    ]
    assert_rows(
        drop_near_duplicates(documents_df, settings).select("doc_id"), expected_ids
    )


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (
            similarity_classes,
            [
                (doc_id, 1000, len(HIGH_SIMILARITY_DOCUMENTS) - 1)
                for doc_id, _ in HIGH_SIMILARITY_DOCUMENTS
            ],
        ),
        (drop_near_duplicates, add_extra_columns(HIGH_SIMILARITY_DOCUMENTS[:1])),
    ],
)
def test_large_group_texts_are_shuffled_at_most_twice(
    spark, monkeypatch, operator, expected
):
    shuffle_counts = []
    original_verify = jaccard_join._verified

    def verify_spy(texts_df, assignments_df, settings):
        shuffle_counts.append(assignments_df.count())
        return original_verify(texts_df, assignments_df, settings)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)

    assert_rows(
        operator(
            create_documents_df(spark, HIGH_SIMILARITY_DOCUMENTS),
            JoinSettings(block_places=20),
        ),
        expected,
    )
    assert sum(shuffle_counts) <= 2 * len(HIGH_SIMILARITY_DOCUMENTS)


def test_matches_pairs_at_threshold_but_not_below(spark):
    def build_text(pair_id, start, end):
        return " ".join(f"{pair_id}-{i}" for i in range(start, end))

    at_threshold = [
        (pair_id, build_text(pair_id, *span))
        for pair_id in range(300)
        for span in ((0, 94), (10, 104))
    ]
    below_threshold = [
        (pair_id, build_text(pair_id, *span))
        for pair_id in range(300, 400)
        for span in ((0, 94), (10, 105))
    ]

    result_df = similarity_classes(
        create_documents_df(spark, at_threshold + below_threshold)
    )

    assert_rows(
        result_df,
        [
            (pair_id, pair_id, int(pair_id < 300))
            for pair_id, _ in at_threshold + below_threshold
        ],
    )


def test_lsh_banding_is_derived_from_target_recall():
    assert JoinSettings().banding() == (24, 5)
    assert JoinSettings(recall=0.9).banding() == (13, 8)
    with pytest.raises(ValueError, match="cannot reach"):
        JoinSettings(threshold=0.1, max_hashes=8).banding()


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_book):
    rows = read_table(spark, small_book, "documents").select("doc_id", "text").collect()

    assert_rows(
        near_duplicate_classes(spark, small_book), compute_expected_clusters(rows)
    )
