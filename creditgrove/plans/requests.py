"""Queries that read, publish and score the request file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.functions.categories import class_name
from creditgrove.functions.numbers import null_count
from creditgrove.functions.payloads import decode_payload
from creditgrove.jobs.end_to_end import run_all_stages
from creditgrove.jobs.serve import (
    run_daily_scoring,
    publish_request_file,
    score_request_table,
    score_new_messages,
)
from creditgrove.models.base import SCORE_COLUMNS
from creditgrove.operators.requests import parse_messages, cast_features
from creditgrove.plans.dataset import Dataset, TrainingDataset
from creditgrove.schema import FEATURES, PAYLOAD_FIELD_NAMES
from creditgrove.sources.csv_files import LOSSLESS
from creditgrove.sources.scratch import new_scratch_path
from creditgrove.sources.tables import read_table
from creditgrove.sources.topics import FolderTopic


def lenient_number_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast request features from strings to floats and ints, and count the unparseable values in each row.

    This report distinguishes ``+NaN`` and ``-NaN`` from unparseable values. Elsewhere all are treated as missing.
    """
    requests = (
        Dataset(spark, data_dir)
        .table("score_requests")
        .withColumn("empty_cells", null_count(FEATURES))
    )
    unparseable_count = (null_count(FEATURES) - F.col("empty_cells")).alias(
        "unreadable_cells"
    )
    return cast_features(requests, signed_nan=True).select(
        "request_id", *FEATURES, unparseable_count
    )


def batch_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-score the request file with the live forest and add the predicted class name."""
    dataset = Dataset(spark, data_dir)
    scored = score_request_table(
        dataset.table("score_requests"),
        dataset.forest(),
        new_scratch_path(spark, "predictions"),
    )
    return scored.select(
        "request_id",
        "votes",
        *SCORE_COLUMNS,
        class_name(F.col("prediction")).alias("class_name"),
    )


def publish_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the request file as keyless JSON messages, then read them back and parse their fields."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    publish_request_file(
        Dataset(spark, data_dir).as_csv("score_requests"), topic, LOSSLESS
    )
    payload = decode_payload(F.col("msg_value")).alias("msg_value")
    return parse_messages(topic.read()).select("msg_key", payload, *PAYLOAD_FIELD_NAMES)


def daily_publish_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job twice on the same file, then retry the second run's scoring step, which is idempotent."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "daily")
    csv_path = dataset.as_csv("score_requests")
    topic = FolderTopic(spark, f"{output_dir}/topic")
    forest = dataset.forest()
    table_path = f"{output_dir}/predictions"
    checkpoint = f"{output_dir}/checkpoint"
    for launch_no in (1, 2):
        run_daily_scoring(
            csv_path,
            topic,
            forest,
            table_path,
            checkpoint,
            launch_no,
            reading=LOSSLESS,
            retry_delay=0,
        )
    score_new_messages(topic.stream(), forest, table_path, checkpoint, {"launch_no": 2})
    return read_table(spark, table_path).select(
        "launch_no", "request_id", *SCORE_COLUMNS
    )


def raw_records_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: prepare the raw export, train a forest, publish the requests and score the stream."""
    dataset = TrainingDataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "stages")
    records_path = dataset.as_csv("credit_records")
    requests_path = dataset.as_csv("score_requests")
    predictions = run_all_stages(
        spark,
        records_path,
        requests_path,
        output_dir,
        dataset.codes(),
        LOSSLESS,
        LOSSLESS,
    )
    return predictions.select("request_id", *SCORE_COLUMNS)
