"""Tests for query plan properties that affect performance at scale but do not show up in query results."""

import re

import pytest

from creditgrove.models.metrics import per_class_metrics, score_with_forests
from creditgrove.operators.outliers import Fence, filter_within_fences
from creditgrove.operators.requests import (
    decode_messages,
    has_request_id,
    with_validation_status,
)
from creditgrove.plans import customers, evaluation, profiling, stream_monitoring
from creditgrove.plans.dataset import TrainingDataset
from creditgrove.schema import FEATURES, LABEL, NUMERIC_FEATURES
from creditgrove.streaming.scoring import score_messages
from tests.support import get_physical_plan


def get_scanned_columns(df):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", get_physical_plan(df))
    return {name for scan in scans for name in re.findall(r"(\w+)#", scan)}


@pytest.mark.parametrize(
    ("query", "needed"),
    [
        (
            stream_monitoring.lost_offset_ranges,
            {"partition_id", "msg_offset", "sent_at"},
        ),
        (
            customers.customer_class_migration,
            {"record_id", "customer_id", "report_month", "credit_score"},
        ),
        (profiling.monthly_cumulative_fences, {"report_month", *NUMERIC_FEATURES}),
        (evaluation.class_metrics, {*FEATURES, LABEL}),
    ],
)
def test_unused_columns_are_pruned(spark, odd_dir, query, needed):
    assert get_scanned_columns(query(spark, odd_dir)) == needed


def test_fence_predicates_are_pushed_down(data):
    filtered_df = filter_within_fences(
        data.scan("training_rows"), [Fence.around("age", [30, 40])]
    )
    assert "GreaterThanOrEqual(age,15.0)" in get_physical_plan(filtered_df)


def test_payload_is_parsed_once_regardless_of_filters(data, live):
    messages_df = data.scan("request_messages")
    for df in (
        score_messages(messages_df, live)
        .where(has_request_id())
        .where("prediction = 3"),
        with_validation_status(decode_messages(messages_df)).where(
            "status != 'scored'"
        ),
    ):
        assert get_physical_plan(df).count("from_json") == 1
        assert "Exchange" not in get_physical_plan(df)


def test_scoring_with_multiple_forests_uses_single_scan(data, live):
    scored_df = score_with_forests(
        data.usable_training_rows(), [live, data.forest("candidate")]
    )
    assert get_physical_plan(scored_df).count("FileScan") == 1


def test_training_rows_are_read_without_shuffle(spark, odd_dir):
    assert "Exchange" not in get_physical_plan(
        TrainingDataset(spark, odd_dir).usable_training_rows()
    )


def test_class_metrics_cover_every_model_and_class_in_single_scan(data, live):
    metrics_df = per_class_metrics(
        live.score(data.usable_training_rows().where("age > 1e9")), ["live", "other"]
    )

    assert get_physical_plan(metrics_df).count("FileScan") == 1
    expected = [
        (model_name, class_code, 0, 0, None, None, None, None)
        for model_name in ("live", "other")
        for class_code in (1, 2, 3)
    ]
    assert sorted(metrics_df.collect()) == expected
