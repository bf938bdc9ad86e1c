"""Jobs that publish requests and score them as a streaming service, a daily run or a single batch."""

import logging
import time
from collections.abc import Mapping

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditgrove.models.base import Forest
from creditgrove.models.store import load_forest
from creditgrove.operators.customers import get_latest_records
from creditgrove.operators.encoding import CodeBook, encode_serving_features
from creditgrove.operators.requests import cast_features, to_messages, zero_fill
from creditgrove.schema import LABEL, MODEL_COLUMNS
from creditgrove.sources.csv_files import STANDARD_CSV, CsvReading, read_csv_by_name
from creditgrove.sources.tables import write_table
from creditgrove.sources.topics import Topic
from creditgrove.streaming.progress import recording_batches
from creditgrove.streaming.runner import await_all, await_any
from creditgrove.streaming.scoring import score_messages, start_scoring
from creditgrove.streaming.sinks import CONSOLE_INTERVAL, start_table

logger = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 300


def publish_request_file(
    source_path: str, topic: Topic, reading: CsvReading = STANDARD_CSV
) -> None:
    """Publish each request in a CSV file with a header. The id column may be named ``ID`` or ``request_id``."""
    topic.publish(
        to_messages(
            read_csv_by_name(
                topic.spark, source_path, {}, reading, id_column="request_id"
            )
        )
    )


def run_scoring_service(
    topic: Topic,
    model_path: str,
    table: str,
    checkpoint: str,
    every: str | None = CONSOLE_INTERVAL,
    *,
    model_name: str | None = None,
    skip_backlog: bool = False,
    table_format: str = "parquet",
) -> None:
    """Load the model once and stream scored messages to the console and prediction table until either query stops.

    With ``every=None``, both queries process all available messages and stop. See ``build_batch_report`` for progress.
    """
    forest = load_forest(topic.spark, model_path, model_name)
    messages = topic.stream_from_latest(checkpoint) if skip_backlog else topic.stream()
    await_queries = await_any if every else await_all
    with recording_batches(topic.spark, checkpoint):
        await_queries(
            *start_scoring(
                messages, forest, table, checkpoint, every, table_format=table_format
            ).values()
        )


def score_new_messages(
    messages: DataFrame,
    forest: Forest,
    table: str,
    checkpoint: str,
    tags: Mapping[str, int | str] | None = None,
    table_format: str = "parquet",
) -> None:
    """Append scores for all messages since the last checkpoint, with ``tags`` as extra columns, then stop.

    The checkpoint location matches the scoring service's table sink, so either job can resume from the other.
    """
    # Make tag columns nullable so that files written without them can still be read as part of the same table.
    tagged_df = messages.withColumns(
        {
            name: F.nullif(F.lit(value), F.lit(None))
            for name, value in (tags or {}).items()
        }
    )
    with recording_batches(messages.sparkSession, checkpoint):
        await_all(
            start_table(
                score_messages(tagged_df, forest),
                table,
                f"{checkpoint}/table",
                table_format=table_format,
            )
        )


def run_daily_scoring(
    source_path: str,
    topic: Topic,
    forest: Forest,
    table: str,
    checkpoint: str,
    launch_no: int,
    *,
    reading: CsvReading = STANDARD_CSV,
    table_format: str = "parquet",
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> None:
    """Publish the request file, score new messages on the topic, then stop. This is the scheduler entry point.

    Failed scoring is retried once from the checkpoint. Publishing is not retried, to avoid duplicate scores.
    """
    publish_request_file(source_path, topic, reading)

    def score() -> None:
        score_new_messages(
            topic.stream(),
            forest,
            table,
            checkpoint,
            {"launch_no": launch_no},
            table_format,
        )

    try:
        score()
    except StreamingQueryException:
        logger.exception("scoring failed and is retried in %s seconds", retry_delay)
        time.sleep(retry_delay)
        score()


def score_request_table(requests: DataFrame, forest: Forest, table: str) -> DataFrame:
    """Batch-score string-typed requests, overwrite the prediction table with inputs and scores, and return it."""
    return write_table(forest.score(zero_fill(cast_features(requests))), table)


def score_customers(
    records: DataFrame, codes: CodeBook, forest: Forest, table: str
) -> DataFrame:
    """Score each customer's latest raw record and overwrite ``table`` with the scores and recorded classes."""
    id_columns = ["customer_id", "record_id", "report_month"]
    latest_df = get_latest_records(records.select(*id_columns, *MODEL_COLUMNS))
    scored_df = forest.score(
        encode_serving_features(latest_df, codes, [*id_columns, "record_count"])
    )
    recorded_class = F.col(LABEL).alias("recorded_class")
    return write_table(
        scored_df.select(
            *id_columns, "record_count", recorded_class, "probability_3", "prediction"
        ),
        table,
    )
