"""Prediction table maintenance. Each query first builds the table from the message log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.jobs.predictions import (
    CurrentClassTable,
    compact_table,
    inspect_table,
    rescore_days,
    show_table,
    store_by_day,
)
from creditgrove.jobs.serve import score_new_messages
from creditgrove.operators.requests import zero_fill
from creditgrove.plans.dataset import CANDIDATE, Dataset
from creditgrove.schema import OFFSET_COLUMNS
from creditgrove.sources.scratch import new_scratch_path
from creditgrove.streaming.runner import await_all
from creditgrove.streaming.scoring import score_messages, start_spark_ml_scoring

BACKFILL_DAYS = (date(2025, 2, 8), date(2025, 2, 12))


def inspect_prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream predictions to a table in several commits, read it by path, and return the 20 latest rows."""
    return inspect_table(
        spark, stream_to_prediction_table(Dataset(spark, data_dir), commits=3)
    )


def inspect_plain_prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream only the request fields and Spark ML output columns to a table, then read all rows back by path."""
    data = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "plain")
    await_all(
        start_spark_ml_scoring(
            data.topic().stream(),
            data.forest(),
            f"{output_dir}/predictions",
            f"{output_dir}/checkpoint",
        )
    )
    snapshot = show_table(spark, f"{output_dir}/predictions")
    renamed = snapshot.withColumnsRenamed(
        {"ID": "request_id", "rawPrediction": "raw_prediction"}
    )
    return renamed.select(
        "request_id", "features", "raw_prediction", "probability", "prediction"
    )


def compact_prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a stream's small files into a few per day and aggregate the new table by date and class."""
    compacted = compact_table(
        spark,
        stream_to_prediction_table(Dataset(spark, data_dir), commits=6),
        new_scratch_path(spark, "by_day"),
    )
    return compacted.groupBy("sent_date", "prediction").agg(
        F.count("*").alias("message_count"),
        F.count_distinct("request_id").alias("distinct_ids"),
        F.avg("probability_3").alias("mean_probability_3"),
    )


def backfill_predictions(
    spark: SparkSession, data_dir: str, date_range: tuple[date, date] = BACKFILL_DAYS
) -> DataFrame:
    """Rescore a date range with the candidate model and return the updated prediction table."""
    data = Dataset(spark, data_dir)
    table_path = new_scratch_path(spark, "by_day")
    predictions = store_by_day(
        score_messages(data.table("request_messages"), data.forest()), table_path
    )
    rescored = rescore_days(
        predictions, table_path, data.forest(CANDIDATE), *date_range
    )
    return rescored.select(
        *OFFSET_COLUMNS,
        "sent_date",
        "request_id",
        "model_name",
        "probability_3",
        "prediction",
    )


def merge_batch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the request file's predictions into the current-class table and report the merge action per request ID."""
    data = Dataset(spark, data_dir)
    class_table = CurrentClassTable(spark, new_scratch_path(spark, "classes"))
    forest = data.forest()
    class_table.merge_messages(score_messages(data.table("request_messages"), forest))
    return class_table.describe_merge(
        class_table.merge_requests(forest.score(zero_fill(data.typed_requests())))
    )


def stream_to_prediction_table(data: Dataset, commits: int) -> str:
    """Stream the live model's scores for all messages into a new prediction table and return its path."""
    output_dir = new_scratch_path(data.spark, "stream")
    score_new_messages(
        data.topic(commits).stream(),
        data.forest(),
        f"{output_dir}/predictions",
        f"{output_dir}/checkpoint",
    )
    return f"{output_dir}/predictions"
