import numpy as np
import pyarrow as pa
import pytest

from brokerbook.functions.numeric import correlate, min_connected_ids, solve_growth

SERIES_SCHEMA = pa.schema(
    {"days": pa.list_(pa.int32()), "returns": pa.list_(pa.float64())}
)


def block(*series: dict[int, float]) -> pa.Table:
    return pa.Table.from_pylist(
        [{"days": list(s), "returns": list(s.values())} for s in series], SERIES_SCHEMA
    )


def test_correlation_uses_only_overlapping_days():
    sine_series = {day: 1e-7 * np.sin(day) for day in range(30)}
    disjoint = dict.fromkeys(range(100, 200), 99.0)
    right_block = block(
        sine_series | disjoint,
        dict.fromkeys(sine_series, 0.1) | disjoint,
        {0: 1.0, 1: 2.0},
        disjoint,
    )

    n_days, correlation = correlate(
        block({day: -value for day, value in sine_series.items()}),
        right_block,
        min_days=20,
    )

    assert n_days.tolist() == [[30, 30, 2, 0]]
    assert correlation[0, 0] == pytest.approx(-1, abs=1e-12)
    assert np.isnan(correlation[0, 1:]).all()


def test_tile_functions_handle_empty_block():
    n_days, correlation = correlate(block(), block({1: 0.5}), min_days=1)
    assert n_days.shape == correlation.shape == (0, 1)
    assert min_connected_ids(
        correlation > 0, np.array([], np.int64), np.array([7])
    ).tolist() == [7]


def test_min_connected_ids_propagate_across_both_sides_of_tile():
    adjacency = np.array([[1, 0, 0], [1, 1, 0], [0, 1, 0], [0, 0, 0]], bool)
    assert min_connected_ids(
        adjacency, np.array([9, 8, 1, 4]), np.array([7, 6, 5])
    ).tolist() == [1, 1, 1, 4, 1, 1, 5]


def test_solve_growth_returns_bisection_root_when_multiple_roots_exist():
    polynomials = [
        np.poly(roots).tolist() for roots in ([1, 2, 60], [1, 60, 70], [1, 2, 200])
    ]
    growth = solve_growth(
        pa.array([[3.0, 2.0, 1.0, 0.0]] * 3), pa.array(polynomials), 0.01, 100.0
    )
    assert growth.to_pylist() == [pytest.approx(60), pytest.approx(1), None]


def test_solve_growth_returns_null_for_nan_or_degenerate_cash_flows():
    years = pa.array([[2000.0, 1999.0, 0.0]] * 3 + [[0.0]])
    growth = solve_growth(
        years,
        pa.array([[-2.0, 3.0, 0.0], [-2.0, np.nan, 1.0], [0.0] * 3, [5.0]]),
        0.01,
        100.0,
    )
    assert growth.to_pylist() == [pytest.approx(1.5), None, None, None]
