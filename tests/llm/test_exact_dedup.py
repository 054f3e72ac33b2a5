import hashlib
import re

import pytest
from pyspark.sql import functions as F

from brokerbook.llm.exact_dedup import (
    compute_digests,
    drop_duplicates,
    find_duplicates,
    find_heavy_hitters,
)
from brokerbook.llm.queries import exact_duplicates
from brokerbook.llm.sql import EXACT_DUPLICATES_SQL
from tests.comparing import assert_matches_sql, assert_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    add_extra_columns,
)

DOCUMENTS = [
    *EDGE_CASE_DOCUMENTS,
    (1, "a b"),
    (2, "a \x0b b"),
    (3, "\fa\tb "),
    (4, "a\u00a0b"),
    (5, "A b"),
    *((100 + i, "a third of all rows" + " " * (i % 3)) for i in range(10)),
]


def compute_expected_duplicates(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[ \t-\r]", "", text or ""), []).append((doc_id, text))
    for normalized_text, group in groups.items():
        group.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        for rank, row in enumerate(group):
            yield row, (
                row[0],
                group[0][0],
                len(group),
                rank == 0,
                hashlib.sha256(normalized_text.encode()).hexdigest(),
            )


@pytest.mark.parametrize("counters", [1, 4, 1000])
def test_result_is_independent_of_heavy_hitter_threshold(spark, counters):
    result_df = find_duplicates(create_documents_df(spark, DOCUMENTS), counters)

    assert_rows(
        result_df, [expected for _, expected in compute_expected_duplicates(DOCUMENTS)]
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    expected_rows = [
        row
        for row, dedup_result in compute_expected_duplicates(DOCUMENTS)
        if dedup_result[3]
    ]

    assert (2, "a \x0b b") in expected_rows and (
        102,
        "a third of all rows  ",
    ) in expected_rows
    assert_rows(
        drop_duplicates(create_documents_df(spark, DOCUMENTS), counters=4),
        add_extra_columns(expected_rows),
    )


def test_heavy_hitters_are_exactly_the_groups_above_frequency_threshold(spark):
    text = (
        F.when(F.col("id") % 3 == 0, "third")
        .when(F.col("id") > 5500, "late")
        .otherwise(F.col("id").cast("string"))
    )
    documents_df = spark.range(6000, numPartitions=7).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )

    heavy_hitters_df = find_heavy_hitters(compute_digests(documents_df), counters=20)

    assert_rows(
        heavy_hitters_df.select("group_size", "winner.doc.doc_id"),
        [(2000, 0), (333, 5501)],
    )


def test_handles_empty_input(spark):
    assert drop_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_book):
    assert_matches_sql(
        exact_duplicates(spark, small_book), small_book, EXACT_DUPLICATES_SQL
    )
