"""Streaming inference on request messages and raw CSV records."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditgrove.functions.payloads import decode_payload
from creditgrove.models.base import Forest
from creditgrove.operators.columns import preview
from creditgrove.operators.deliveries import (
    LINE_KEY,
    select_valid_records,
    parse_lines,
    refused_lines,
)
from creditgrove.operators.encoding import CodeBook, encode_serving_features
from creditgrove.operators.requests import (
    decode_messages,
    decode_requests,
    has_request_id,
    with_validation_status,
)
from creditgrove.schema import (
    LABEL,
    MESSAGE_TYPES,
    PROBABILITY_COLUMNS,
    SEND_ORDER_COLUMNS,
    PAYLOAD_FIELD_NAMES,
)
from creditgrove.streaming.sinks import (
    CONSOLE_ROWS,
    StateStoreConfig,
    start_fan_out,
    start_table,
    start_table_and_console,
)


def score_messages(messages: DataFrame, forest: Forest) -> DataFrame:
    """Decode and score every message in a batch or stream. A malformed payload is scored as all zeros."""
    return forest.score(decode_requests(messages))


def start_scoring(
    messages: DataFrame,
    forest: Forest,
    table_path: str,
    checkpoint: str,
    every: str | None = None,
    *,
    table_format: str = "parquet",
) -> dict[str, StreamingQuery]:
    """Append all scores to the prediction table and print the latest of each batch. Return the queries by sink name.

    The schema of the decoded requests is printed first. The console sink only scores the messages that it prints, so
    the topic is not scored twice.
    """

    def score_latest_messages(batch: DataFrame) -> DataFrame:
        return score_messages(
            preview(batch, CONSOLE_ROWS, [F.desc(name) for name in SEND_ORDER_COLUMNS]),
            forest,
        )

    requests = decode_requests(messages)
    requests.printSchema()
    scored = forest.score(requests)
    return start_table_and_console(
        scored,
        messages,
        score_latest_messages,
        table_path,
        checkpoint,
        every,
        table_format,
    )


def start_spark_ml_scoring(
    messages: DataFrame,
    forest: Forest,
    table_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append all scores to a table with Spark ML's schema: payload fields, three vectors and a double prediction."""
    requests = decode_requests(messages)
    payload_columns = [
        F.col(name).alias(field_name)
        for name, field_name in PAYLOAD_FIELD_NAMES.items()
    ]
    requests.select(*payload_columns).printSchema()
    array_columns = {
        "features": F.col("features"),
        "rawPrediction": F.col("votes"),
        "probability": F.array(*PROBABILITY_COLUMNS),
    }
    vector_columns = (
        array_to_vector(column).alias(name) for name, column in array_columns.items()
    )
    predictions = forest.score(requests).select(
        *payload_columns, *vector_columns, F.col("prediction").cast("double")
    )
    return start_table(predictions, table_path, checkpoint, every)


def start_validated_scoring(
    messages: DataFrame,
    forest: Forest,
    table_path: str,
    dead_letter_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score valid requests only. Route all other messages to a dead-letter table with their raw bytes and a status."""
    is_valid = F.col("status") == "scored"

    def score_valid_requests(batch: DataFrame) -> DataFrame:
        return forest.score(batch.where(is_valid).drop("msg_key", "msg_value", "sound"))

    def select_dead_letters(batch: DataFrame) -> DataFrame:
        return batch.where(~is_valid).select(
            *MESSAGE_TYPES, "request_id", "status", "first_missing"
        )

    # Only dead letters need their raw bytes, which would otherwise make up most of the cached batch.
    validated = with_validation_status(decode_messages(messages)).withColumn(
        "msg_value", F.when(~is_valid, F.col("msg_value"))
    )
    return start_fan_out(
        validated,
        {table_path: score_valid_requests, dead_letter_path: select_dead_letters},
        checkpoint,
        every,
    )


def start_deduplicated_scoring(
    messages: DataFrame,
    forest: Forest,
    table_path: str,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate and score payloads that have a request id, however far apart the duplicates arrive.

    The state holds only one SHA-256 digest per distinct payload. ``dropDuplicates`` does no partial aggregation before
    its shuffle, so each Arrow batch is deduplicated first to keep a heavily repeated payload from overloading a task.
    """
    with_id = decode_requests(
        messages.withColumn("payload", decode_payload(F.col("msg_value")))
    ).where(has_request_id())
    with_digest = with_id.withColumn("digest", F.unhex(F.sha2("payload", 256)))

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))
            for batch in batches
        )

    deduplicated = (
        with_digest.mapInArrow(deduplicate_batches, with_digest.schema)
        .dropDuplicates(["digest"])
        .drop("digest")
    )
    return start_table(
        forest.score(deduplicated),
        table_path,
        checkpoint,
        every,
        state=StateStoreConfig(True, state_partitions),
    )


def start_csv_scoring(
    lines: DataFrame,
    forest: Forest,
    codebook: CodeBook,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Score a stream of raw CSV lines using the encoders fitted during training, and quarantine malformed lines."""

    def score_valid_records(batch: DataFrame) -> DataFrame:
        return forest.score(
            encode_serving_features(
                select_valid_records(batch), codebook, [*LINE_KEY, "record_id"]
            ).drop(LABEL)
        )

    return start_fan_out(
        parse_lines(lines),
        {table_path: score_valid_records, quarantine_path: refused_lines},
        checkpoint,
        every,
    )
