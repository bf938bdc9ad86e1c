"""Queries that monitor the request topic, returning each table once its stream has processed all available data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from creditgrove.operators import offsets
from creditgrove.operators.requests import decode_messages
from creditgrove.plans.dataset import Dataset
from creditgrove.sources.scratch import new_scratch_path
from creditgrove.streaming import monitors
from creditgrove.streaming.bounded import (
    ALLOWED_LATENESS,
    WatermarkedClassChanges,
    WatermarkedOutcomeMatches,
)
from creditgrove.streaming.runner import await_all
from creditgrove.streaming.scoring import score_messages
from creditgrove.streaming.tracking import ClassChanges, OutcomeMatches


def message_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count and offset range consumed from each topic partition."""
    return _run_monitor_to_completion(
        monitors.PARTITION_COUNTS, Dataset(spark, data_dir).topic().stream()
    )


def stream_hourly_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per predicted class in hourly event-time windows."""
    return _run_monitor_to_completion(
        monitors.HOURLY_CLASS_COUNTS, _scored_stream(Dataset(spark, data_dir))
    )


def stream_sliding_fault_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of malformed and incomplete messages over a six-hour sliding window."""
    return _run_monitor_to_completion(
        monitors.SLIDING_FAULT_RATE, _decoded_stream(Dataset(spark, data_dir))
    )


def stream_daily_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quartiles of each incoming numeric feature, to detect data drift early."""
    return _run_monitor_to_completion(
        monitors.DAILY_QUARTILES, _decoded_stream(Dataset(spark, data_dir))
    )


def stream_upsert_latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest prediction for each request ID from the scored stream."""
    return _run_monitor_to_completion(
        monitors.LATEST_PREDICTIONS, _scored_stream(Dataset(spark, data_dir))
    )


def stream_class_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose predicted class differs from the previous prediction for the same request ID."""
    changes = ClassChanges(spark, new_scratch_path(spark, "changes"))
    await_all(
        changes.start(
            _scored_stream(Dataset(spark, data_dir)),
            new_scratch_path(spark, "checkpoint"),
        )
    )
    return changes.read()


def stream_join_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join live predictions with a stream of ground-truth labels reported within 30 days."""
    dataset = Dataset(spark, data_dir)
    matches = OutcomeMatches(spark, new_scratch_path(spark, "matches"))
    await_all(
        matches.start(
            _scored_stream(dataset),
            dataset.stream("request_outcomes"),
            new_scratch_path(spark, "checkpoint"),
        )
    )
    return matches.read()


def stream_class_changes_bounded(
    spark: SparkSession, data_dir: str, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return class changes finalized by the watermark, plus messages that arrived too early or too late."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "changes")
    changes = WatermarkedClassChanges(spark, output_dir, lateness)
    forest = dataset.forest()
    for (messages,) in dataset.arrivals("message_feed"):
        await_all(
            changes.start(score_messages(messages, forest), f"{output_dir}/checkpoint")
        )
    return changes.read()


def stream_join_outcomes_bounded(
    spark: SparkSession, data_dir: str, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Join predictions with ground-truth labels using a watermark, also returning unmatched, early and late rows."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "matches")
    matches = WatermarkedOutcomeMatches(spark, output_dir, lateness)
    forest = dataset.forest()
    for messages, outcomes in dataset.arrivals("message_feed", "outcome_feed"):
        await_all(
            matches.start(
                score_messages(messages, forest), outcomes, f"{output_dir}/checkpoint"
            )
        )
    return matches.read()


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset ranges missing from the topic, which the scoring stream silently skips."""
    return offsets.lost_offset_ranges(Dataset(spark, data_dir).scan("request_messages"))


def _run_monitor_to_completion(
    monitor: monitors.Monitor, stream_df: DataFrame
) -> DataFrame:
    """Run a monitor over all available data and return its table. Progress is checkpointed so it could resume."""
    output_dir = new_scratch_path(stream_df.sparkSession, "monitor")
    await_all(
        monitor.start(stream_df, f"{output_dir}/table", f"{output_dir}/checkpoint")
    )
    return monitor.read(stream_df.sparkSession, f"{output_dir}/table")


def _decoded_stream(dataset: Dataset) -> DataFrame:
    return decode_messages(dataset.stream("request_messages"))


def _scored_stream(dataset: Dataset) -> DataFrame:
    return score_messages(dataset.stream("request_messages"), dataset.forest())
