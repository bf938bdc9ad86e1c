"""Tests that approximate queries stay within their error bounds, compared with exact brute-force results."""

from collections import Counter

import pytest

from creditgrove.execution import create_local_dataframe
from creditgrove.operators.sketches import (
    approx_quartiles,
    cumulative_quartiles,
    estimate_distinct_counts,
)
from creditgrove.plans import common_sql, profiling, record_steps, stream_monitoring
from creditgrove.schema import CLASS_CODES, FEATURES, NUMERIC_FEATURES, RECORD_TYPES
from tests.support import collect_dicts, rank_error, run_sql

QUARTILE_PROBABILITIES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quartiles_match(estimate, rows):
    values = [
        row[estimate["column_name"]]
        for row in rows
        if row[estimate["column_name"]] is not None
    ]
    quartiles = {
        name: estimate[name] for name in QUARTILE_PROBABILITIES if name in estimate
    }
    assert estimate.get("value_count", len(values)) == len(values)
    if not values:
        assert set(quartiles.values()) == {None}
        return
    assert list(quartiles.values()) == sorted(quartiles.values())
    for name, value in quartiles.items():
        assert (
            rank_error(values, value, QUARTILE_PROBABILITIES[name])
            <= 0.01 * len(values) + 1
        )
    if "lower_fence" in estimate:
        margin = 1.5 * (estimate["q3"] - estimate["q1"])
        assert (estimate["lower_fence"], estimate["upper_fence"]) == (
            estimate["q1"] - margin,
            estimate["q3"] + margin,
        )


def assert_quartiles_per_group(result_df, group_col, rows_by_group):
    estimates = collect_dicts(result_df)
    assert Counter(
        (row[group_col], row["column_name"]) for row in estimates
    ) == Counter((key, name) for key in rows_by_group for name in NUMERIC_FEATURES)
    for estimate in estimates:
        assert_quartiles_match(estimate, rows_by_group[estimate[group_col]])


def test_quartile_fences(spark, data_dir):
    estimates = collect_dicts(profiling.approx_quartile_fences(spark, data_dir))
    records = run_sql(data_dir, common_sql.MEASURED_RECORDS)

    assert sorted(row["column_name"] for row in estimates) == sorted(NUMERIC_FEATURES)
    for estimate in estimates:
        assert_quartiles_match(estimate, records)


def test_training_feature_quartiles(spark, data_dir):
    estimates = collect_dicts(record_steps.approx_quartiles(spark, data_dir))
    rows = run_sql(data_dir, common_sql.nan_to_null("training_rows"))

    assert [row["column_name"] for row in estimates] == list(FEATURES)
    for estimate in estimates:
        assert_quartiles_match(estimate, rows)


def test_quartiles_by_class(spark, data_dir):
    by_class = {}
    for record in run_sql(data_dir, common_sql.MEASURED_RECORDS):
        by_class.setdefault(CLASS_CODES.get(record["credit_score"], 0), []).append(
            record
        )
    assert_quartiles_per_group(
        profiling.approx_quartiles_by_class(spark, data_dir),
        "credit_score_numeric",
        by_class,
    )


def test_cumulative_fences(spark, data_dir):
    dated_records = [
        record
        for record in run_sql(data_dir, common_sql.MEASURED_RECORDS)
        if record["report_month"]
    ]
    months = {record["report_month"] for record in dated_records}
    cumulative_rows = {
        month: [record for record in dated_records if record["report_month"] <= month]
        for month in months
    }
    assert_quartiles_per_group(
        profiling.monthly_cumulative_fences(spark, data_dir),
        "report_month",
        cumulative_rows,
    )


def test_stream_daily_quartiles(spark, data_dir):
    by_day = {}
    for message in run_sql(data_dir, common_sql.DECODED_MESSAGES):
        by_day.setdefault(message["sent_at"].date(), []).append(message)
    assert_quartiles_per_group(
        stream_monitoring.stream_daily_feature_quartiles(spark, data_dir),
        "sent_date",
        by_day,
    )


def test_distinct_values(spark, data_dir):
    estimates = profiling.approx_distinct_values(spark, data_dir).collect()
    records = run_sql(data_dir, common_sql.RECORDS)

    assert sorted(row.column_name for row in estimates) == sorted(RECORD_TYPES)
    for name, non_null_count, estimate in estimates:
        values = [record[name] for record in records if record[name] is not None]
        assert non_null_count == len(values)
        assert estimate == pytest.approx(len(set(values)), rel=0.05)


def test_frequent_values(spark, data_dir):
    records = run_sql(data_dir, "FROM credit_records")
    columns = [
        "customer_id",
        *(name for name, data_type in RECORD_TYPES.items() if data_type == "string"),
    ]
    counts = Counter(
        (name, str(record[name]))
        for record in records
        for name in columns
        if record[name] is not None
    )

    assert sorted(
        profiling.approx_frequent_values(spark, data_dir).collect()
    ) == sorted(
        (*key, count) for key, count in counts.items() if 100 * count >= len(records)
    )


def test_sketches_handle_empty_input_and_missing_values(spark):
    rows = [(1, None, ""), (2, -0.0, ""), (2, 0.0, None), (3, float("nan"), None)]
    df = create_local_dataframe(spark, rows, "t int, x double, s string")

    assert approx_quartiles(df.limit(0), ["x"]).collect() == [
        ("x", 0, None, None, None)
    ]
    assert sorted(estimate_distinct_counts(df.limit(1)).collect()) == [
        ("s", 1, 1),
        ("t", 1, 1),
        ("x", 0, 0),
    ]
    assert sorted(estimate_distinct_counts(df).collect()) == [
        ("s", 2, 1),
        ("t", 4, 3),
        ("x", 2, 1),
    ]
    assert sorted(cumulative_quartiles(df, ["x"], "t").collect()) == [
        (1, "x", 0, None, None, None),
        (2, "x", 2, 0, 0, 0),
        (3, "x", 2, 0, 0, 0),
    ]
