"""Queries that turn the raw export into training data and exports for downstream teams."""

from pyspark.sql import DataFrame, SparkSession

from creditgrove.jobs.prepare import export_deidentified_records, prepare_training_file
from creditgrove.operators.cleaning import (
    CORRECTED_OPTIONS,
    DEFAULT_OPTIONS,
    EXACT_OPTIONS,
    CleaningOptions,
    clean_records,
)
from creditgrove.plans.dataset import Dataset
from creditgrove.sources.csv_files import LOSSLESS
from creditgrove.sources.scratch import new_scratch_path
from creditgrove.sources.tables import write_table


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training file from the raw CSV: impute, parse numbers, drop outliers, fix categories and encode."""
    return _prepare_from_csv(Dataset(spark, data_dir), DEFAULT_OPTIONS)


def prepare_training_table_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the training file with exact quartiles, so that an audit can reproduce every row."""
    return _prepare_from_csv(Dataset(spark, data_dir), EXACT_OPTIONS)


def prepare_training_table_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare a training table with all four ``CleaningOptions`` corrections enabled."""
    data = Dataset(spark, data_dir)
    prepared, _ = clean_records(
        data.table("credit_records"), CORRECTED_OPTIONS, data.codes()
    )
    return write_table(prepared, new_scratch_path(spark, "prepared"))


def export_deidentified_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw records as CSV without identifying or unused columns, and read the export back."""
    return export_deidentified_records(
        Dataset(spark, data_dir).table("credit_records"),
        new_scratch_path(spark, "export"),
    )


def _prepare_from_csv(data: Dataset, options: CleaningOptions) -> DataFrame:
    source_path = data.as_csv("credit_records")
    target_path = new_scratch_path(data.spark, "prepared")
    return prepare_training_file(
        data.spark, source_path, target_path, options, data.codes(), reading=LOSSLESS
    )
