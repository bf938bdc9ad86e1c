"""Queries that show the effect of outlier removal on the raw export. All use exact quartiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.execution import create_local_dataframe
from creditgrove.functions.categories import class_code
from creditgrove.jobs.prepare import quarantine_outliers
from creditgrove.operators.encoding import parse_measures
from creditgrove.operators.modes import impute_mode
from creditgrove.operators.outliers import (
    build_fence_funnel,
    is_within_fences,
    remove_outliers,
    sequential_fences,
    trim_until_stable,
)
from creditgrove.plans.dataset import Dataset
from creditgrove.schema import LABEL, NUMERIC_FEATURES
from creditgrove.sources.scratch import materialize, new_scratch_path
from creditgrove.sources.tables import write_table


def outlier_fence_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sequential filter step's fences and dropped row counts by reason, for the imputed records."""
    measures = _load_imputed_measures(Dataset(spark, data_dir))
    return build_fence_funnel(measures, sequential_fences(measures, NUMERIC_FEATURES))


def outlier_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each record rejected by the sequential filter and return the offending column, value and reason."""
    rejected = quarantine_outliers(
        Dataset(spark, data_dir).table("credit_records"),
        new_scratch_path(spark, "rejects"),
    )
    return rejected.select("record_id", "column_name", "measure_value", "reason")


def outlier_filter_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the unimputed records with all fences computed on the full table, so column order does not matter."""
    measures = Dataset(spark, data_dir).stored_measures("record_id")
    return remove_outliers(
        measures, NUMERIC_FEATURES, relative_error=0.0, sequential=False
    )


def outlier_filter_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat the one-pass filter until it converges to catch outliers masked by larger ones, and write the inliers."""
    inliers, steps = trim_until_stable(
        Dataset(spark, data_dir).stored_measures("record_id"),
        NUMERIC_FEATURES,
        max_steps=10,
    )
    write_table(inliers, new_scratch_path(spark, "survivors"))
    return create_local_dataframe(
        spark,
        (
            (
                iteration,
                fence.column,
                fence.lower,
                fence.upper,
                step.rows_in,
                step.rows_out,
            )
            for iteration, step in enumerate(steps, start=1)
            for fence in step.fences
        ),
        "round_no int, column_name string, lower_fence double, upper_fence double, rows_in bigint, rows_out bigint",
    )


def class_debt_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts before and after cleaning and the inliers' mean outstanding debt, per credit class."""
    measures = _load_imputed_measures(Dataset(spark, data_dir), "credit_score")
    clean_debt = F.when(
        is_within_fences(sequential_fences(measures, NUMERIC_FEATURES)),
        F.col("outstanding_debt"),
    ).alias("clean_debt")
    return (
        measures.select(class_code(F.col("credit_score")).alias(LABEL), clean_debt)
        .groupBy(LABEL)
        .agg(
            F.count("*").alias("raw_rows"),
            F.count("clean_debt").alias("clean_rows"),
            F.avg("clean_debt").alias("mean_debt"),
        )
    )


def _load_imputed_measures(data: Dataset, *extra_columns: str) -> DataFrame:
    return materialize(
        parse_measures(
            impute_mode(
                data.table("credit_records").select(*extra_columns, *NUMERIC_FEATURES)
            )
        ),
        "measures",
    )
