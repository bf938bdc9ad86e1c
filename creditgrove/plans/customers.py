"""Customer-level queries over the raw export."""

from pyspark.sql import DataFrame, SparkSession

from creditgrove.jobs.serve import score_customers
from creditgrove.operators.customers import (
    count_class_transitions,
    fill_from_neighbouring_months,
    impute_from_customer,
)
from creditgrove.plans.dataset import Dataset
from creditgrove.sources.scratch import new_scratch_path


def customer_mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric features with the customer's mode, falling back to the global mode."""
    return impute_from_customer(
        Dataset(spark, data_dir).stored_measures("record_id", "customer_id")
    )


def customer_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, invalid categories per customer instead of using a global replacement."""
    dataset = Dataset(spark, data_dir)
    return fill_from_neighbouring_months(
        dataset.scan("credit_records"), dataset.codes()
    )


def customer_class_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between Good, Standard and Poor from one reported month to the next."""
    return count_class_transitions(Dataset(spark, data_dir).scan("credit_records"))


def score_customer_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's latest raw record and return the prediction with the recorded class."""
    dataset = Dataset(spark, data_dir)
    return score_customers(
        dataset.table("credit_records"),
        dataset.codes(),
        dataset.forest(),
        new_scratch_path(spark, "portfolio"),
    )
