"""Streaming queries that score the request topic, including stop, restart and model swap scenarios."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.functions.numbers import missing_count
from creditgrove.functions.times import timestamp_literal
from creditgrove.jobs.serve import run_scoring_service, score_new_messages
from creditgrove.models.base import SCORE_COLUMNS, Forest
from creditgrove.models.store import load_forest
from creditgrove.operators.requests import decode_messages, zero_fill
from creditgrove.plans.dataset import CANDIDATE, LIVE, Dataset
from creditgrove.schema import FEATURES, OFFSET_COLUMNS
from creditgrove.sources.scratch import new_scratch_path
from creditgrove.sources.tables import read_table
from creditgrove.sources.topics import FolderTopic
from creditgrove.sources.versioned import VersionedTable
from creditgrove.streaming.progress import build_batch_report, recording_batches
from creditgrove.streaming.runner import await_all
from creditgrove.streaming.scoring import (
    score_messages,
    start_deduplicated_scoring,
    start_validated_scoring,
)
from creditgrove.streaming.sinks import start_table, start_table_and_console

# Default cutoff at which the replays below stop a job, swap its model or add a new subscriber.
SECOND_WEEK = datetime(2025, 2, 10)


def stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into a typed, zero-filled request table with a count of filled features per row."""
    output_dir = new_scratch_path(spark, "decoding")
    decoded_df = decode_messages(Dataset(spark, data_dir).stream("request_messages"))
    typed_df = decoded_df.select(
        *OFFSET_COLUMNS,
        "sent_at",
        "request_id",
        *FEATURES,
        missing_count(FEATURES).alias("filled_count"),
    )
    await_all(
        start_table(
            zero_fill(typed_df), f"{output_dir}/requests", f"{output_dir}/checkpoint"
        )
    )
    return read_table(spark, f"{output_dir}/requests")


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring service over the whole topic, printing each micro-batch, and return its prediction table."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "service")
    table_path = f"{output_dir}/predictions"
    run_scoring_service(
        dataset.topic(),
        dataset.path("forest_nodes"),
        table_path,
        f"{output_dir}/checkpoint",
        None,
        model_name=LIVE,
    )
    return read_table(spark, table_path).select(
        *OFFSET_COLUMNS, "request_id", *FEATURES, *SCORE_COLUMNS
    )


def stream_sink_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row count, throughput and lag per micro-batch as the console and table sinks consume the topic."""
    dataset = Dataset(spark, data_dir)
    return fan_out(dataset.topic(batches=3), dataset.forest())


def stream_score_restart(
    spark: SparkSession, data_dir: str, stopped_at: datetime = SECOND_WEEK
) -> DataFrame:
    """Score each message exactly once over three runs on one checkpoint: initial, restarted and with no new data."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "restart")
    topic = FolderTopic(spark, f"{output_dir}/topic")
    forest = dataset.forest()
    table_path = f"{output_dir}/predictions"
    for run_no, new_messages in enumerate(
        (*_split_messages_at(dataset, stopped_at), None), start=1
    ):
        if new_messages is not None:
            topic.replay(new_messages)
        score_new_messages(
            topic.stream(),
            forest,
            table_path,
            f"{output_dir}/checkpoint",
            {"run_no": run_no},
        )
    return read_table(spark, table_path).select(
        *OFFSET_COLUMNS, "run_no", "request_id", "probability_3", "prediction"
    )


def stream_model_swap(
    spark: SparkSession, data_dir: str, swapped_at: datetime = SECOND_WEEK
) -> DataFrame:
    """Roll out the candidate forest by overwriting the saved model and restarting the stream from its checkpoint."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "swap")
    topic = FolderTopic(spark, f"{output_dir}/topic")
    model_path = f"{output_dir}/model"
    table_path = f"{output_dir}/predictions"
    for model_name, new_messages in zip(
        (LIVE, CANDIDATE), _split_messages_at(dataset, swapped_at)
    ):
        dataset.forest(model_name).save(spark, model_path)
        topic.replay(new_messages)
        score_new_messages(
            topic.stream(),
            load_forest(spark, model_path),
            table_path,
            f"{output_dir}/checkpoint",
        )
    return read_table(spark, table_path).select(
        *OFFSET_COLUMNS, "request_id", "model_name", "probability_3", "prediction"
    )


def stream_score_from_latest(
    spark: SparkSession, data_dir: str, joined_at: datetime = SECOND_WEEK
) -> DataFrame:
    """Score the topic from the latest offsets as of ``joined_at``, skipping the backlog."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "subscriber")
    table_path = f"{output_dir}/predictions"
    checkpoint = f"{output_dir}/checkpoint"
    score_new_messages(
        dataset.topic().stream_from_latest(checkpoint, joined_at),
        dataset.forest(),
        table_path,
        checkpoint,
    )
    return read_table(spark, table_path).select(
        *OFFSET_COLUMNS, "sent_at", "request_id", "probability_3", "prediction"
    )


def stream_quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only complete requests, route the rest to a dead-letter table, and return the union of both tables."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "screening")
    messages = dataset.stream("request_messages")
    table_path = f"{output_dir}/predictions"
    dead_letter_path = f"{output_dir}/dead_letters"
    await_all(
        start_validated_scoring(
            messages,
            dataset.forest(),
            table_path,
            dead_letter_path,
            f"{output_dir}/checkpoint",
        )
    )
    scored, rejected = (
        VersionedTable(spark, path).read() for path in (table_path, dead_letter_path)
    )
    combined_df = scored.unionByName(rejected, allowMissingColumns=True)
    return combined_df.select(
        *OFFSET_COLUMNS, "request_id", "status", "first_missing", "prediction"
    )


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages by payload and score each distinct payload once."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "deduplication")
    table_path = f"{output_dir}/predictions"
    await_all(
        start_deduplicated_scoring(
            dataset.stream("request_messages"),
            dataset.forest(),
            table_path,
            f"{output_dir}/checkpoint",
        )
    )
    return read_table(spark, table_path).select(
        "payload", "request_id", "probability_3", "prediction"
    )


def fan_out(topic: FolderTopic, forest: Forest) -> DataFrame:
    """Write a scored stream to a table and its class counts to the console, and return micro-batch metrics for both."""
    output_dir = new_scratch_path(topic.spark, "fanout")
    scored = score_messages(topic.stream(), forest)
    table_path = f"{output_dir}/predictions"
    checkpoint = f"{output_dir}/checkpoint"
    with recording_batches(topic.spark, checkpoint):
        await_all(
            *start_table_and_console(
                scored, scored, _count_by_class, table_path, checkpoint
            ).values()
        )
    return build_batch_report(topic, checkpoint)


def _count_by_class(scored: DataFrame) -> DataFrame:
    return scored.groupBy("prediction").count().orderBy("prediction")


def _split_messages_at(
    dataset: Dataset, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    messages = dataset.table("request_messages")
    is_before_cutoff = F.col("sent_at") < timestamp_literal(cutoff)
    return messages.where(is_before_cutoff), messages.where(~is_before_cutoff)
