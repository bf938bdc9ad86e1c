"""End-to-end pipeline that runs all stages in sequence, persisting the intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from creditgrove.jobs.prepare import prepare_training_file
from creditgrove.jobs.serve import publish_request_file, score_new_messages
from creditgrove.jobs.train import train_model
from creditgrove.models.store import load_forest
from creditgrove.operators.encoding import STANDARD_CODES, CodeBook
from creditgrove.sources.csv_files import BACKSLASH_CSV, STANDARD_CSV, CsvReading
from creditgrove.sources.tables import read_table
from creditgrove.sources.topics import FolderTopic


def run_all_stages(
    spark: SparkSession,
    records: str,
    requests: str,
    folder: str,
    codes: CodeBook = STANDARD_CODES,
    record_reading: CsvReading = BACKSLASH_CSV,
    request_reading: CsvReading = STANDARD_CSV,
) -> DataFrame:
    """Prepare the raw CSV records, train and save a forest, publish the CSV requests and score them as a stream.

    All outputs are written under ``folder``. Returns the prediction table.
    """
    prepared_path, model_path, predictions_path = (
        f"{folder}/{name}" for name in ("prepared", "model", "predictions")
    )
    rules_path = f"{folder}/rules.json"
    topic = FolderTopic(spark, f"{folder}/topic")

    prepare_training_file(
        spark,
        records,
        prepared_path,
        codes=codes,
        reading=record_reading,
        rules_path=rules_path,
    )
    train_model(spark, prepared_path, model_path, unusable_table=f"{folder}/unusable")
    publish_request_file(requests, topic, request_reading)
    score_new_messages(
        topic.stream(),
        load_forest(spark, model_path),
        predictions_path,
        f"{folder}/checkpoint",
    )
    return read_table(spark, predictions_path)
