"""Queries that each apply a single general-purpose operator to a whole table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.execution import create_local_dataframe
from creditgrove.functions.categories import replace_where
from creditgrove.functions.durations import parse_duration_months
from creditgrove.operators import columns, outliers, repair, sketches
from creditgrove.operators.encoding import STANDARD_CODES, parse_measures
from creditgrove.operators.modes import column_modes
from creditgrove.plans.dataset import Dataset
from creditgrove.schema import (
    CATEGORIES,
    FEATURES,
    NUMERIC_FEATURES,
    OCCUPATION_PLACEHOLDER,
    STRING_NUMERIC_FEATURES,
    NON_MODEL_COLUMNS,
)
from creditgrove.sources.csv_files import CsvReading, read_csv, write_csv
from creditgrove.sources.scratch import new_scratch_path

PLAUSIBLE_AGES = (18, 100)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV with a header and schema inference. One malformed value makes a numeric column a string."""
    return read_csv(
        spark,
        Dataset(spark, data_dir).as_csv("credit_records"),
        reading=CsvReading(multi_line=True),
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training rows to CSV with a header and read them back."""
    training_df = Dataset(spark, data_dir).scan("training_rows")
    path = new_scratch_path(spark, "training_rows")
    write_csv(training_df, path)
    return read_csv(spark, path, dict(training_df.dtypes))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the identifying and unused columns from the raw export."""
    return columns.drop_columns(_scan_records(spark, data_dir), NON_MODEL_COLUMNS)


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns that are numeric in the raw export's schema."""
    records = _scan_records(spark, data_dir)
    return records.select(*columns.numeric_columns(records))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 records by record ID."""
    return columns.preview(
        _scan_records(spark, data_dir), order_by=[F.desc("record_id")]
    )


def lenient_float_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast string-typed numeric features to float, returning null for unparseable values."""
    return parse_measures(_scan_records(spark, data_dir)).select(
        "record_id", *STRING_NUMERIC_FEATURES
    )


def range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records whose age is parseable and within the plausible range for an applicant."""
    ages = parse_measures(_scan_records(spark, data_dir)).select("record_id", "age")
    return outliers.filter_between(ages, "age", *PLAUSIBLE_AGES)


def conditional_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace unknown ``payment_of_min_amount`` values with ``NM``, preserving nulls."""
    col_name = "payment_of_min_amount"
    replaced_col = replace_where(
        F.col(col_name), ~F.col(col_name).isin(*CATEGORIES[col_name]), "NM"
    )
    return _scan_records(spark, data_dir).select(
        "record_id", replaced_col.alias(col_name)
    )


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill every null and NaN in the training rows with 0."""
    return columns.fill_numeric(Dataset(spark, data_dir).scan("training_rows"))


def column_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode of each feature in the training rows."""
    modes = column_modes(Dataset(spark, data_dir).scan("training_rows"), FEATURES)
    return modes.select("column_name", "mode_number", "mode_rows")


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Q1 and Q3 of each training feature in a single scan, with a rank error of at most 1%."""
    quartiles = sketches.approx_quartiles(
        Dataset(spark, data_dir).scan("training_rows"), FEATURES
    )
    feature_position = F.array_position(F.lit(list(FEATURES)), F.col("column_name"))
    return quartiles.select("column_name", "q1", "q3").orderBy(feature_position)


def iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact IQR outlier fences for each numeric feature in the training rows."""
    fences = outliers.independent_fences(
        Dataset(spark, data_dir).scan("training_rows"), NUMERIC_FEATURES
    )
    rows = ((fence.column, fence.lower, fence.upper) for fence in fences)
    return create_local_dataframe(
        spark, rows, "column_name string, lower_fence double, upper_fence double"
    )


def iqr_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove outliers from the unimputed records, applying exact IQR fences one column at a time."""
    numeric_df = Dataset(spark, data_dir).stored_measures("record_id")
    return outliers.remove_outliers(numeric_df, NUMERIC_FEATURES, relative_error=0.0)


def last_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last non-null value of each categorical column, ordered by age and record ID."""
    return _get_last_categories(spark, data_dir, ignore_nulls=True)


def last_respect_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last value of each categorical column, even if null, ordered by age and record ID."""
    return _get_last_categories(spark, data_dir, ignore_nulls=False)


def repair_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the occupation placeholder with the table-wide donor value."""
    parsed_df = parse_measures(_scan_records(spark, data_dir))
    repaired_df = repair.repair_sentinel(
        parsed_df, "occupation", OCCUPATION_PLACEHOLDER, repair.donor_order()
    )
    return repaired_df.select("record_id", "occupation")


def repair_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace payment behaviours outside the six allowed categories with the table-wide donor value."""
    col_name = "payment_behaviour"
    parsed_df = parse_measures(_scan_records(spark, data_dir))
    return repair.repair_domain(
        parsed_df, col_name, CATEGORIES[col_name], repair.donor_order()
    ).select("record_id", col_name)


def duration_to_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct ``credit_history_age`` string with its row count and its months as parsed for training."""
    duration_counts = (
        _scan_records(spark, data_dir)
        .groupBy("credit_history_age")
        .agg(F.count("*").alias("row_count"))
    )
    return duration_counts.withColumn(
        "months", parse_duration_months(F.col("credit_history_age"))
    )


def encode_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's occupation and its built-in code (-1 for unknown categories)."""
    return _encode_category(spark, data_dir, "occupation")


def encode_min_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's ``payment_of_min_amount`` and its built-in code (0 for unknown categories)."""
    return _encode_category(spark, data_dir, "payment_of_min_amount")


def encode_payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's payment behaviour and its built-in code (0 for unknown categories)."""
    return _encode_category(spark, data_dir, "payment_behaviour")


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's credit score and its built-in class code (0 for unknown classes)."""
    return _encode_category(spark, data_dir, "credit_score")


def _scan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).scan("credit_records")


def _get_last_categories(
    spark: SparkSession, data_dir: str, ignore_nulls: bool
) -> DataFrame:
    order = repair.donor_order()
    agg_exprs = (
        repair.last_value(F.col(name), order, ignore_nulls).alias(name)
        for name in CATEGORIES
    )
    return parse_measures(_scan_records(spark, data_dir)).agg(*agg_exprs)


def _encode_category(spark: SparkSession, data_dir: str, col_name: str) -> DataFrame:
    return _scan_records(spark, data_dir).select(
        "record_id", col_name, STANDARD_CODES.encode(col_name)
    )
