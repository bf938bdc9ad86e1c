"""Individual cleaning steps, each applied to the full raw export to show its effect in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.functions.durations import positional_months, worded_months
from creditgrove.operators.encoding import parse_measures
from creditgrove.operators.modes import impute_mode
from creditgrove.operators.repair import (
    build_replacement_report,
    find_replacement_values,
    build_category_repairs,
)
from creditgrove.plans.dataset import Dataset
from creditgrove.schema import CATEGORIES, MODEL_COLUMNS


def mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each model column with the mode of its raw values, unless the mode is null."""
    records_df = Dataset(spark, data_dir).table("credit_records")
    return impute_mode(records_df.select("record_id", *MODEL_COLUMNS), MODEL_COLUMNS)


def history_age_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's credit history age into months, both by token position (as in training) and by unit name."""
    history_age = F.col("credit_history_age")
    months = positional_months(history_age).alias("positional_months"), worded_months(
        history_age
    ).alias("worded_months")
    return (
        Dataset(spark, data_dir)
        .table("credit_records")
        .select("record_id", history_age, *months)
    )


def category_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the replacement category under each selection rule, and the number of affected rows."""
    dataset = Dataset(spark, data_dir)
    return build_replacement_report(
        parse_measures(dataset.scan("credit_records")), dataset.codes()
    )


def repair_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace placeholder occupations and invalid payment behaviours with one global value per column."""
    dataset = Dataset(spark, data_dir)
    records_df = dataset.scan("credit_records")
    codes = dataset.codes()
    repaired_columns = build_category_repairs(
        codes, find_replacement_values(parse_measures(records_df), codes)
    )
    return records_df.select(
        "record_id",
        *(value.alias(name) for name, value in repaired_columns.items()),
        (~repaired_columns["occupation"].eqNullSafe(F.col("occupation"))).alias(
            "occupation_changed"
        ),
        (
            ~repaired_columns["payment_behaviour"].eqNullSafe(
                F.col("payment_behaviour")
            )
        ).alias("behaviour_changed"),
    )


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the four categorical columns with their fixed codes, without imputation or repair."""
    dataset = Dataset(spark, data_dir)
    return dataset.scan("credit_records").select(
        "record_id", *map(dataset.codes().encode, CATEGORIES)
    )
