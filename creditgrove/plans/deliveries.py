"""Queries over incremental deliveries of raw records, which arrive as CSV lines."""

from pyspark.sql import DataFrame, SparkSession

from creditgrove.jobs.deliveries import RecordStore, ingest_lines, prepare_deliveries
from creditgrove.models.base import SCORE_COLUMNS
from creditgrove.operators.cleaning import EXACT_OPTIONS, clean_records
from creditgrove.operators.deliveries import LINE_KEY, infer_types
from creditgrove.plans.dataset import Dataset
from creditgrove.sources.scratch import new_scratch_path
from creditgrove.sources.versioned import VersionedTable
from creditgrove.streaming.runner import await_all
from creditgrove.streaming.scoring import start_csv_scoring


def csv_ingest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV lines with the declared schema, quarantining malformed lines."""
    output_dir = new_scratch_path(spark, "ingest")
    return ingest_lines(
        Dataset(spark, data_dir).table("record_lines"),
        f"{output_dir}/records",
        f"{output_dir}/quarantine",
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's type from the delivered CSV lines and count its non-numeric values."""
    return infer_types(Dataset(spark, data_dir).table("record_lines"))


def merge_delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw export, upsert each record's latest delivery, and report the merge action for every record."""
    data = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "merge")
    store = RecordStore(spark, f"{output_dir}/records")
    store.load_export(data.table("credit_records"))
    return store.describe_merge(
        store.merge_lines(data.table("record_lines"), f"{output_dir}/quarantine")
    )


def prepare_delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the deliveries with the modes, outlier fences and category replacements fitted on the main export."""
    data = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "deliveries")
    _, rules = clean_records(data.table("credit_records"), EXACT_OPTIONS, data.codes())
    rules.save(spark, f"{output_dir}/rules.json")
    return prepare_deliveries(
        data.table("record_lines"), f"{output_dir}/rules.json", f"{output_dir}/prepared"
    )


def stream_score_delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw deliveries as a stream, using the same encoders as training."""
    data = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "deliveries")
    lines = data.stream("record_lines")
    table_path = f"{output_dir}/scores"
    quarantine_path = f"{output_dir}/quarantine"
    await_all(
        start_csv_scoring(
            lines,
            data.forest(),
            data.codes(),
            table_path,
            quarantine_path,
            f"{output_dir}/checkpoint",
        )
    )
    return (
        VersionedTable(spark, table_path)
        .read()
        .select(*LINE_KEY, "record_id", *SCORE_COLUMNS)
    )
