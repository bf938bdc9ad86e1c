"""Profiling and validation queries for the raw export, before cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.functions.categories import class_code
from creditgrove.jobs.prepare import quarantine_invalid_records
from creditgrove.operators import modes, sketches
from creditgrove.operators.quality import profile_measures
from creditgrove.plans.dataset import Dataset
from creditgrove.schema import LABEL, NUMERIC_FEATURES, MODEL_COLUMNS, RECORD_TYPES
from creditgrove.sources.scratch import new_scratch_path


def validate_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and quarantined records separately, and return each invalid value with its error type."""
    dataset = Dataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "validation")
    records = dataset.table("credit_records")
    return quarantine_invalid_records(
        records, dataset.codes(), f"{output_dir}/faultless", f"{output_dir}/quarantine"
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric feature by month: null and unparseable counts, range, mean and standard deviation."""
    return profile_measures(
        Dataset(spark, data_dir).table("credit_records"), by="report_month"
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each raw value of each model column."""
    return modes.value_counts(
        Dataset(spark, data_dir).table("credit_records"), MODEL_COLUMNS
    )


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model column's raw mode and whether nulls outnumber it, which would prevent imputation."""
    return modes.column_modes(
        Dataset(spark, data_dir).table("credit_records"), MODEL_COLUMNS
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each raw column's cardinality, to distinguish ID, numeric and categorical columns."""
    return sketches.estimate_distinct_counts(
        Dataset(spark, data_dir).scan("credit_records")
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs and string values with at least 1% frequency: placeholders, modes and pooled accounts."""
    columns = [
        "customer_id",
        *(name for name, dtype in RECORD_TYPES.items() if dtype == "string"),
    ]
    return sketches.find_frequent_values(
        Dataset(spark, data_dir).table("credit_records"), columns, share=0.01
    )


def approx_quartile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and outlier fences for all numeric features in a single scan."""
    records = Dataset(spark, data_dir).measured_records()
    return sketches.quartiles_to_fences(
        sketches.approx_quartiles(records, NUMERIC_FEATURES)
    )


def approx_quartiles_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's quartiles per credit class, to show which features separate the classes."""
    records = (
        Dataset(spark, data_dir)
        .measured_records()
        .withColumn(LABEL, class_code(F.col("credit_score")))
    )
    return sketches.approx_quartiles(records, NUMERIC_FEATURES, by=[LABEL])


def monthly_cumulative_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outlier fences cumulatively, over all records up to and including each month."""
    records = Dataset(spark, data_dir).measured_records()
    return sketches.quartiles_to_fences(
        sketches.cumulative_quartiles(records, NUMERIC_FEATURES, period="report_month")
    )
