from collections import Counter
from datetime import date
from itertools import accumulate
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brokerbook.operators.batches import id_ranges
from brokerbook.operators.components import find_connected_components
from brokerbook.operators.joins import filter_by_keys, bloom_semi_join
from brokerbook.operators.keyed import absent_rows
from brokerbook.operators.ordered import (
    OrderedGroups,
    preceding_agg,
    group_agg,
    running_agg,
)
from brokerbook.operators.series import fill_forward, join_as_of
from brokerbook.operators.tiles import (
    LEFT_BLOCK,
    RIGHT_BLOCK,
    partition_into_tiles,
    tiled_join,
)
from tests.building import create_dataframe
from tests.comparing import assert_rows

KEYS = st.lists(
    st.tuples(st.sampled_from([1, 2, None]), st.sampled_from(["a", "", None])),
    max_size=12,
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(incoming=KEYS, stored=KEYS, nulls_conflict=st.booleans())
def test_absent_rows_match_sequential_insert_if_not_exists(
    spark, incoming, stored, nulls_conflict
):
    indexed_rows = [(*key, index) for index, key in enumerate(incoming)]
    expected = [
        (*key, index)
        for index, key in enumerate(incoming)
        if key not in stored + incoming[:index] or (None in key and not nulls_conflict)
    ]
    result = absent_rows(
        create_dataframe(
            spark, "id bigint, time string, number int", reversed(indexed_rows)
        ),
        create_dataframe(spark, "id bigint, time string", stored),
        ["id", "time"],
        ["number"],
        nulls_conflict,
    )
    assert_rows(result, expected)


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 10).select(F.col("id").cast("int"))

    assert 20_000 <= bloom_semi_join(df, keys_df).count() < 20_200
    assert filter_by_keys(df, keys_df).count() == 20_000


def test_running_aggregates_are_exact_when_large_groups_span_partitions(
    spark, tight_limits
):
    rng = Random(1)
    groups = {
        "large": [(step, rng.choice([-5, 1, 3])) for step in range(300)],
        None: [(0, 2)] * 200,
        "small": [(1, 4), (2, -9)],
    }
    rows = [(key, *row) for key, group_rows in groups.items() for row in group_rows]
    rng.shuffle(rows)
    expected = []
    for key, group_rows in groups.items():
        totals = list(accumulate(value for _, value in group_rows))
        preceding_mins = [None, *accumulate(totals, min)]
        expected += [
            (key, *row, total, low, max(totals))
            for row, total, low in zip(group_rows, totals, preceding_mins)
        ]

    ordered = OrderedGroups(
        create_dataframe(spark, "key string, step int, value decimal(37,12)", rows),
        ["key"],
        ["step"],
    )
    scanned = ordered.scan(total=running_agg(F.sum, F.col("value")))
    scanned = scanned.scan(
        low=preceding_agg(F.min, F.col("total")), peak=group_agg(F.max, F.col("total"))
    )
    result = scanned.rows()

    assert_rows(result, expected)
    partition_sizes = Counter(
        row.task for row in result.withColumn("task", F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) <= 50


def test_tiled_join_matches_inner_join_and_bounds_tile_size(spark, tight_limits):
    left = [("large", a) for a in range(40)] + [
        ("small", 1),
        ("left only", 1),
        (None, 1),
    ]
    right = (
        [("large", b) for b in range(25)]
        + [("small", 2), (None, 2)]
        + [("right only", b) for b in range(9)]
    )
    input_dfs = create_dataframe(spark, "key string, a int", left), create_dataframe(
        spark, "key string, b int", right
    )

    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key and key == right_key and a < b
    ]
    assert_rows(tiled_join(*input_dfs, "key", F.col("a") < F.col("b")), expected)
    for tiled_df in partition_into_tiles(*input_dfs, "key"):
        assert (
            max(
                row["count"]
                for row in tiled_df.groupBy("key", LEFT_BLOCK, RIGHT_BLOCK)
                .count()
                .collect()
            )
            <= 12
        )


def test_connected_components_handle_long_paths_and_star_graphs(spark):
    chain = Random(2).sample(range(-30, 30), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 120)),
        (300, 300),
        (401, 400),
        (400, 401),
    ]

    expected = [(node, -30) for node in range(-29, 30)] + [
        (node, 100) for node in [*range(101, 120), 200]
    ]
    assert_rows(
        find_connected_components(create_dataframe(spark, "a bigint, b bigint", edges)),
        [*expected, (401, 400)],
    )


def test_as_of_join_never_matches_future_rows(spark):
    dates = {day: date(2020, 1, day) for day in range(1, 10)}
    series_df = create_dataframe(
        spark,
        "key string, since date, value int",
        [("a", dates[2], 20), ("a", dates[5], 50)],
    )
    expected = [
        ("a", dates[1], None, None),
        ("a", dates[4], dates[2], 20),
        ("a", dates[4], dates[2], 20),
        ("a", dates[5], dates[5], 50),
        ("a", dates[9], dates[5], 50),
        ("b", dates[9], None, None),
        (None, dates[9], None, None),
        ("a", None, None, None),
    ]
    events_df = create_dataframe(
        spark, "key string, day date", [row[:2] for row in expected]
    )

    assert_rows(join_as_of(events_df, series_df, "key", "day", "since"), expected)


def test_fill_forward_stays_within_bounds(spark):
    series_df = create_dataframe(
        spark,
        "key int, step int, value string",
        [(1, 0, "a"), (1, 1, "b"), (1, 4, "c"), (2, 9, "d")],
    )
    filled_df = fill_forward(series_df, ["key"], "step", F.lit(3), F.lit(5))
    assert_rows(filled_df, [(1, 3, "b"), (1, 4, "c"), (1, 5, "c")])


@pytest.mark.parametrize(
    "ids",
    [[], [5], [-9, 0, 1, 2, 3, 10**15], [2**63 - offset for offset in range(1, 7)]],
)
def test_id_ranges_cover_every_row_once_in_order(spark, ids):
    ranges = id_ranges(
        create_dataframe(spark, "row_id bigint", [(row_id,) for row_id in ids]), 3
    )
    assert [
        row_id
        for id_range in ranges
        for row_id in sorted(ids)
        if id_range.first <= row_id <= id_range.last
    ] == sorted(ids)
