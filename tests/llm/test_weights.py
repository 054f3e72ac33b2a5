import random

import pytest

from brokerbook.llm.weights import LOOKUPS_PER_LANE, KEYS_PER_PART, map_and_sum_weights
from tests.building import create_dataframe
from tests.comparing import assert_rows


def run_map_and_weigh(spark, rows, weights, *limits):
    keys_df = create_dataframe(spark, "owner long, keys array<long>", rows).coalesce(3)
    return map_and_sum_weights(
        keys_df,
        iter,
        keys_df.schema,
        create_dataframe(spark, "key long, weight double", weights),
        *limits
    )


@pytest.mark.parametrize(
    ("part_keys", "lane_uses"), [(KEYS_PER_PART, LOOKUPS_PER_LANE), (7, 40), (1, 40)]
)
def test_sums_every_key_occurrence_regardless_of_partitioning(
    spark, part_keys, lane_uses
):
    rng = random.Random(0)
    weights = {
        key: rng.uniform(-1, 1) for key in (*range(-60, 60, 3), -(2**63), 2**63 - 1)
    }
    rows = [(n, rng.choices(range(-70, 70), k=n)) for n in range(60)]
    rows += [
        (None, [3] * 500),
        (None, [3] * 500),
        (1, None),
        (2, [1]),
        (3, [2**63 - 1, -(2**63)]),
    ]

    result_df = run_map_and_weigh(spark, rows, weights.items(), part_keys, lane_uses)

    assert_rows(
        result_df,
        [
            (owner, sum((weights.get(key, 0) for key in keys or ()), 0.0))
            for owner, keys in rows
        ],
    )


@pytest.mark.parametrize(
    ("rows", "weights"), [([], [(1, 1.0)]), ([(1, [])], [(1, 1.0)]), ([(1, [1])], [])]
)
def test_handles_empty_rows_keys_or_weights(spark, rows, weights):
    assert_rows(
        run_map_and_weigh(spark, rows, weights), [(owner, 0.0) for owner, _ in rows]
    )
