"""Tests for gap filling and the underlying array helpers."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, struct

from packcast.functions import arrays, fill
from tests.support import evaluate_array_function

_ = None
SERIES_WITH_GAPS = [_, 10, _, _, 40, _, _, _, _, _, _, _]


@pytest.mark.parametrize(
    ("method", "expected"),
    [
        (fill.fill_zero, [0, 10, 0, 0, 40, 0, 0, 0, 0, 0, 0, 0]),
        (fill.fill_forward, [0, 10, 10, 10, 40, 40, 40, 40, 40, 40, 40, 40]),
        (fill.fill_backward, [10, 10, 40, 40, 40, _, _, _, _, _, _, _]),
        (fill.fill_linear, [_, 10, 20, 30, 40, _, _, _, _, _, _, _]),
        (fill.fill_neighbor_mean, [10, 10, 25, 25, 40, 25, 40, 40, 40, 36.25, 40, 40]),
    ],
)
def test_fill_methods_return_expected_values(spark, method, expected):
    assert evaluate_array_function(spark, method, [SERIES_WITH_GAPS, [3], None]) == [
        expected,
        [3],
        None,
    ]


def test_neighbor_fill_terminates_on_all_null_series(spark):
    filled = evaluate_array_function(
        spark, fill.fill_neighbor_mean, [[_, _, _], [_, 2, _]]
    )
    assert filled == [[_, _, _], [2, 2, 2]]


def test_neighbor_fill_handles_long_gaps(spark):
    (filled,) = evaluate_array_function(
        spark, fill.fill_neighbor_mean, [[_] * 3000 + [7]]
    )
    assert set(filled) == {7}


def test_native_fill_composes_with_numpy_udf(spark):
    def fill_linear_then_neighbor_mean(y):
        return fill.fill_neighbor_mean(fill.fill_linear(y))

    assert evaluate_array_function(
        spark, fill_linear_then_neighbor_mean, [[1, _, 3, _]]
    ) == [[1, 2, 3, 2]]


def test_neighborhood_bounds_rejects_window_without_lookahead():
    with pytest.raises(ValueError, match="at least 3"):
        fill.neighborhood_bounds(2)


def _reference_fill_gaps(values):
    while None in values:
        windows = [values[max(i - 4, 0) : i + 4] for i in range(len(values))]
        observed = [[v for v in window if v is not None] for window in windows]
        values = [
            np.mean(neighbors) if v is None and neighbors else v
            for v, neighbors in zip(values, observed)
        ]
    return values


_series_strategy = st.lists(
    st.none() | st.none() | st.integers(-50, 500), min_size=1, max_size=40
).filter(lambda values: any(value is not None for value in values))


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(_series_strategy, min_size=10, max_size=20))
def test_fills_preserve_observed_values_and_stay_within_observed_range(spark, series):
    methods = (fill.fill_neighbor_mean, fill.fill_backward, fill.fill_linear)
    results = evaluate_array_function(
        spark, lambda y: array(*(method(y) for method in methods)), series
    )
    for values, fills in zip(series, results):
        observed = [value for value in values if value is not None]
        assert fills[0] == pytest.approx(_reference_fill_gaps(values))
        for filled in fills:
            assert all(
                new == old for new, old in zip(filled, values) if old is not None
            )
            assert all(
                min(observed) <= new <= max(observed)
                for new in filled
                if new is not None
            )


def test_array_helpers_on_short_and_empty_series(spark):
    def apply_helpers(y):
        return struct(
            arrays.mean(y),
            arrays.rolling_sum(y, 3),
            arrays.last_n(y, 4),
            arrays.drop_first_n(y, 2),
            arrays.lagged(y, 2),
            arrays.difference(y),
            arrays.trailing_mean(y, 2),
        )

    assert [
        tuple(row)
        for row in evaluate_array_function(spark, apply_helpers, [[1, 9, 2], [], None])
    ] == [
        (4, [_, _, 12], [1, 9, 2], [2], [_, _, 1], [_, 8, -7], [_, 5, 5.5]),
        (_, [], [], [], [], [], []),
        (_,) * 7,
    ]
