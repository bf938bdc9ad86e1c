"""Individual publishing and streaming steps, each run in isolation on a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.functions.payloads import decode_payload
from creditgrove.functions.times import sent_date
from creditgrove.operators.columns import flatten
from creditgrove.operators.requests import (
    parse_messages,
    cast_features,
    to_messages,
    with_payload_fields,
)
from creditgrove.plans.dataset import Dataset
from creditgrove.plans.prediction_tables import stream_to_prediction_table
from creditgrove.plans.stream_scoring import fan_out
from creditgrove.schema import FEATURE_TYPES, OFFSET_COLUMNS, PAYLOAD_FIELD_NAMES
from creditgrove.sources.scratch import new_scratch_path
from creditgrove.sources.tables import read_table
from creditgrove.sources.topics import FolderTopic
from creditgrove.sources.versioned import VersionedTable
from creditgrove.streaming.progress import build_batch_report, recording_batches
from creditgrove.streaming.runner import await_all
from creditgrove.streaming.scoring import score_messages
from creditgrove.streaming.sinks import start_foreach_batch, start_console, start_table


def lenient_int_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each request's integer features, truncating decimals and returning null for invalid values."""
    int_features = [name for name, dtype in FEATURE_TYPES.items() if dtype == "int"]
    return cast_features(Dataset(spark, data_dir).scan("score_requests")).select(
        "request_id", *int_features
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each request to its JSON message payload."""
    messages = to_messages(Dataset(spark, data_dir).scan("score_requests"))
    return messages.select(decode_payload(F.col("value")).alias("payload"))


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the request table directly to a topic and read back the message keys and values."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    topic.publish(to_messages(Dataset(spark, data_dir).scan("score_requests")))
    return topic.read().select("msg_key", "msg_value")


def decode_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each message's key and value to strings, returning null for invalid UTF-8."""
    decoded_columns = {
        name: decode_payload(F.col(name)) for name in ("msg_key", "msg_value")
    }
    return (
        Dataset(spark, data_dir)
        .scan("request_messages")
        .withColumns(decoded_columns)
        .drop("sent_at")
    )


def json_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON payload into a validity flag and its 21 fields as raw strings."""
    return parse_messages(Dataset(spark, data_dir).table("request_messages")).select(
        *OFFSET_COLUMNS, "sound", *PAYLOAD_FIELD_NAMES
    )


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each payload struct into columns, keeping the JSON field names."""
    parsed = with_payload_fields(
        Dataset(spark, data_dir).table("request_messages"), "fields"
    )
    return flatten(parsed, "fields").select(
        *OFFSET_COLUMNS, *PAYLOAD_FIELD_NAMES.values()
    )


def stream_console_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each micro-batch's daily message counts and return the input row count per batch."""
    topic = Dataset(spark, data_dir).topic(batches=2)
    checkpoint_dir = new_scratch_path(spark, "checkpoint")
    with recording_batches(spark, checkpoint_dir):
        await_all(
            start_console(
                topic.stream(),
                f"{checkpoint_dir}/console",
                None,
                _count_messages_per_day,
            )
        )
    return build_batch_report(topic, checkpoint_dir).select("batch_id", "input_rows")


def stream_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the scored stream to a table and return each stored prediction with its feature and vote vectors."""
    data = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "sink")
    scored = score_messages(data.stream("request_messages"), data.forest())
    await_all(
        start_table(scored, f"{output_dir}/predictions", f"{output_dir}/checkpoint")
    )
    return read_table(spark, f"{output_dir}/predictions").select(
        *OFFSET_COLUMNS, "features", "votes", "prediction"
    )


def prediction_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a streamed prediction table by path and count its rows per model and class."""
    snapshot = read_table(
        spark, stream_to_prediction_table(Dataset(spark, data_dir), commits=1)
    )
    return snapshot.groupBy("model_name", "prediction").agg(
        F.count("*").alias("row_count")
    )


def stream_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic in micro-batches on a processing-time trigger and return all consumed offsets."""
    table = VersionedTable(
        spark,
        new_scratch_path(spark, "positions"),
        "partition_id bigint, msg_offset bigint",
    )
    offsets = Dataset(spark, data_dir).topic(batches=2).stream().select(*OFFSET_COLUMNS)
    query = start_foreach_batch(
        offsets,
        table.write,
        new_scratch_path(spark, "checkpoint"),
        every="200 milliseconds",
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return table.read()


def stream_checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the topic's offsets to a table in two runs that share a checkpoint. The second run appends no rows."""
    topic = Dataset(spark, data_dir).topic()
    output_dir = new_scratch_path(spark, "resume")
    for run_no in (1, 2):
        offsets = topic.stream().select(*OFFSET_COLUMNS, F.lit(run_no).alias("run_no"))
        await_all(
            start_table(offsets, f"{output_dir}/positions", f"{output_dir}/checkpoint")
        )
    return read_table(spark, f"{output_dir}/positions")


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one scored stream to table and console sinks and return the message count per sink."""
    data = Dataset(spark, data_dir)
    return (
        fan_out(data.topic(), data.forest())
        .groupBy("sink")
        .agg(F.sum("input_rows").alias("message_count"))
    )


def _count_messages_per_day(batch: DataFrame) -> DataFrame:
    return batch.groupBy(sent_date()).count().orderBy(F.desc("sent_date"))
