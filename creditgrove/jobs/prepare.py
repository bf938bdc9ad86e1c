"""Jobs on the raw export: training data preparation, de-identified export, and quarantine of bad records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.execution import run_concurrently
from creditgrove.operators.cleaning import (
    DEFAULT_OPTIONS,
    CleaningOptions,
    clean_records,
)
from creditgrove.operators.columns import drop_columns, nan_as_null
from creditgrove.operators.encoding import STANDARD_CODES, CodeBook, parse_measures
from creditgrove.operators.modes import impute_mode
from creditgrove.operators.outliers import get_rejected_rows, sequential_fences
from creditgrove.operators.quality import split_by_validity
from creditgrove.schema import NUMERIC_FEATURES, RECORD_TYPES, NON_MODEL_COLUMNS
from creditgrove.sources.csv_files import (
    BACKSLASH_CSV,
    CsvReading,
    read_csv,
    read_csv_by_name,
    write_csv,
)
from creditgrove.sources.scratch import materialize
from creditgrove.sources.tables import write_table


def prepare_training_file(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    options: CleaningOptions = DEFAULT_OPTIONS,
    codes: CodeBook = STANDARD_CODES,
    *,
    reading: CsvReading = BACKSLASH_CSV,
    extra_types: Mapping[str, str] | None = None,
    rules_path: str | None = None,
) -> DataFrame:
    """Clean the raw CSV export at ``source_path``, overwrite ``target_path`` as CSV and return the written data.

    Identifying and unused columns are dropped, except for the record id, which is null if it is not an integer.
    Extra columns are cleaned after the standard ones, as strings unless typed in ``extra_types``. If ``rules_path``
    is set, the fitted cleaning rules are saved there for reuse on later exports.
    """
    raw_df = read_csv_by_name(
        spark,
        source_path,
        RECORD_TYPES | dict(extra_types or {}),
        reading,
        id_column="record_id",
    )
    ordered_columns = (
        name
        for name in dict.fromkeys([*RECORD_TYPES, *raw_df.columns])
        if name in raw_df.columns
    )
    cleaned_df, rules = clean_records(raw_df.select(*ordered_columns), options, codes)
    if rules_path:
        rules.save(spark, rules_path)
    write_csv(cleaned_df, target_path)
    return read_csv(spark, target_path, dict(cleaned_df.dtypes))


def export_deidentified_records(records: DataFrame, target_path: str) -> DataFrame:
    """Drop identifying and unused columns, overwrite ``target_path`` as CSV and return the written data."""
    deidentified_df = drop_columns(records, NON_MODEL_COLUMNS)
    write_csv(nan_as_null(deidentified_df), target_path)
    return read_csv(
        records.sparkSession,
        target_path,
        dict(deidentified_df.dtypes),
        CsvReading(multi_line=True),
    )


def quarantine_invalid_records(
    records: DataFrame, codes: CodeBook, valid_table: str, quarantine_table: str
) -> DataFrame:
    """Write valid and invalid records to separate tables and return the distinct validation errors."""
    valid_df, invalid_df = split_by_validity(records, codes)
    _, quarantined_df = run_concurrently(
        records.sparkSession,
        lambda: write_table(valid_df, valid_table),
        lambda: write_table(invalid_df, quarantine_table),
    )
    return quarantined_df.select("record_id", F.inline("faults")).distinct()


def quarantine_outliers(records: DataFrame, quarantine_table: str) -> DataFrame:
    """Write and return the outliers rejected by exact sequential fences, with their raw values and rejection reason."""
    parsed_df = parse_measures(
        impute_mode(records.withColumn("raw", F.struct("*")), NUMERIC_FEATURES)
    )
    fences = sequential_fences(
        materialize(parsed_df.select(*NUMERIC_FEATURES), "measures"), NUMERIC_FEATURES
    )
    rejected_df = get_rejected_rows(parsed_df, fences)
    return write_table(
        rejected_df.select("raw.*", "column_name", "measure_value", "reason"),
        quarantine_table,
    )
