"""Tests for quantiles and outlier fences against a sort-based reference implementation."""

import math
import random

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from creditgrove.execution import create_local_dataframe
from creditgrove.operators import outliers
from creditgrove.operators.outliers import (
    Fence,
    build_fence_funnel,
    independent_fences,
    filter_between,
    remove_outliers,
    sequential_fences,
    trim_until_stable,
)
from creditgrove.operators.quantiles import quantiles, refine
from tests.support import column, rank_error


def make_single_column_df(spark, values):
    return create_local_dataframe(spark, [(value,) for value in values], "x double")


def reference_quantile(values, numerator, denominator):
    sorted_values = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    return (
        sorted_values[-(-len(sorted_values) * numerator // denominator) - 1]
        if sorted_values
        else None
    )


def generate_correlated_rows(num_rows, num_columns):
    rng = random.Random(7)
    scales = (rng.expovariate(1) for _ in range(num_rows))
    return [
        [scale * rng.lognormvariate(0, 0.3) for _ in range(num_columns)]
        for scale in scales
    ]


@given(
    values=st.lists(
        st.none() | st.floats() | st.integers(-3, 3).map(float),
        min_size=40,
        max_size=200,
    )
)
@example(values=[1 + step * 2**-52 for step in range(100)])
@example(
    values=[
        -math.inf,
        -1.7e308,
        -1.6e308,
        5e-324,
        1e-323,
        1.6e308,
        1.7e308,
        math.inf,
        math.inf,
        math.inf,
    ]
)
def test_exact_deciles_match_reference(spark, values):
    actual = quantiles(
        make_single_column_df(spark, values),
        ["x"],
        [decile / 10 for decile in range(1, 11)],
    )["x"]
    assert (actual or [None] * 10) == [
        reference_quantile(values, decile, 10) for decile in range(1, 11)
    ]


def test_quantiles_are_none_for_column_without_valid_values(spark):
    df = create_local_dataframe(spark, [(None, 1), (math.nan, 2)], "x double, y int")
    assert quantiles(df, ["x", "y"], [0.5]) == {"x": None, "y": [1.0]}
    assert quantiles(df.limit(0), ["x"], [0.5]) == {"x": None}


def test_approximate_quantiles_meet_error_bound_regardless_of_partitioning(spark):
    values = [row[0] for row in generate_correlated_rows(20_000, 1)]
    results = [
        quantiles(
            make_single_column_df(spark, values).repartition(n),
            ["x"],
            [0.25, 0.75],
            0.001,
        )["x"]
        for n in (1, 5)
    ]

    assert results[0] == results[1]
    assert all(
        rank_error(values, value, p) <= 0.001 * len(values) + 1
        for value, p in zip(results[0], [0.25, 0.75])
    )


@pytest.mark.parametrize(("relative_error", "most_passes"), [(0.0, 11), (0.01, 11)])
def test_sequential_fences_use_rows_within_previous_fences(
    spark, monkeypatch, relative_error, most_passes
):
    rows, column_names = generate_correlated_rows(10_000, 12), [
        f"c{i}" for i in range(12)
    ]
    input_df = create_local_dataframe(
        spark, rows, ", ".join(f"{name} double" for name in column_names)
    )
    pass_row_counts = []

    def refine_spy(df, *args):
        pass_row_counts.append(df.count())
        refine(df, *args)

    monkeypatch.setattr(outliers, "refine", refine_spy)
    fences = sequential_fences(input_df, column_names, relative_error)

    assert 1 <= pass_row_counts.count(len(rows)) <= most_passes
    for i, fence in enumerate(fences):
        values = [row[i] for row in rows]
        assert rank_error(values, fence.q1, 0.25) < relative_error * len(values) + 1
        assert rank_error(values, fence.q3, 0.75) < relative_error * len(values) + 1
        if relative_error == 0:
            assert (fence.q1, fence.q3) == (
                reference_quantile(values, 1, 4),
                reference_quantile(values, 3, 4),
            )
        rows = [row for row in rows if fence.lower <= row[i] <= fence.upper]


@pytest.mark.parametrize(
    ("values", "kept"),
    [
        ([1, 2, 3, 4, 5, 6, 7, 12], [1, 2, 3, 4, 5, 6, 7, 12]),
        ([1, 2, 3, 4, 5, 6, 7, 13, None, math.nan], [1, 2, 3, 4, 5, 6, 7]),
        ([5, 5, 5, 5, 6], [5, 5, 5, 5]),
        ([math.inf, math.inf, math.nan], []),
        ([None, None], []),
    ],
)
def test_remove_outliers(spark, values, kept):
    assert (
        sorted(
            column(
                remove_outliers(make_single_column_df(spark, values), relative_error=0)
            )
        )
        == kept
    )


def test_column_order_only_affects_sequential_fences(spark):
    rows = zip([1, 2, 3, 4, 5, 6, 7, 100], [1, 2, 3, 4, 5, 6, -6, -9], "abcdefgh")
    df = create_local_dataframe(spark, rows, "x int, y int, z string")

    assert independent_fences(df, ["x"]) == [Fence("x", 2, 6, -4, 12)]
    assert remove_outliers(df, relative_error=0).count() == 6
    assert remove_outliers(df, relative_error=0, sequential=False).count() == 7


def test_range_filter_is_inclusive_and_drops_null_and_nan(spark):
    assert column(
        filter_between(
            make_single_column_df(spark, [0, 1, math.inf, math.nan, None]),
            "x",
            1,
            math.inf,
        )
    ) == [1, math.inf]


def test_fence_on_all_null_column_drops_all_rows(spark):
    df = create_local_dataframe(spark, [(None, 1), (None, 2)], "x double, y int")
    assert build_fence_funnel(df, sequential_fences(df, ["x", "y"])).collect() == [
        (1, "x", None, None, None, None, 2, 2, 0, 0, 0),
        (2, "y", None, None, None, None, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    ("values", "max_steps", "sizes"),
    [
        ([1, 2, 3, 4, 5, 6, 20, 100, 1000], 10, [(9, 7), (7, 6), (6, 6)]),
        ([1, 2, 3, 4, 5, 6, 20, 100, 1000], 1, [(9, 7)]),
        ([None], 10, [(1, 0), (0, 0)]),
    ],
)
def test_trimming_stops_at_convergence_or_max_steps(spark, values, max_steps, sizes):
    trimmed_df, steps = trim_until_stable(
        make_single_column_df(spark, values), ["x"], max_steps
    )

    assert [(step.rows_in, step.rows_out) for step in steps] == sizes
    assert trimmed_df.count() == sizes[-1][1]
