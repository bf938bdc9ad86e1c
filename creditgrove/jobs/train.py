"""Jobs that train a forest on the prepared data and evaluate it on a holdout set."""

import logging

from pyspark.sql import DataFrame, SparkSession

from creditgrove.execution import run_concurrently
from creditgrove.models.features import (
    split_train_test,
    filter_unusable_rows,
    filter_usable_rows,
)
from creditgrove.models.fitted_forest import (
    DEFAULT_FOREST_SETTINGS,
    FittedForest,
    ForestSettings,
    fit_forest,
)
from creditgrove.models.metrics import accuracy_by, confusion_counts
from creditgrove.schema import TRAINING_TYPES
from creditgrove.sources.csv_files import read_csv_by_name
from creditgrove.sources.scratch import materialize
from creditgrove.sources.tables import write_table

logger = logging.getLogger(__name__)


def read_training_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a prepared CSV with a header and materialize a columnar copy to avoid reparsing. Features are doubles."""
    return materialize(read_csv_by_name(spark, path, TRAINING_TYPES), "training")


def report_unusable(df: DataFrame, table: str | None = None) -> dict[str, int]:
    """Log and return counts of rows excluded from training, by problem. Also write those rows to ``table`` if set."""
    unusable_df = (
        write_table(filter_unusable_rows(df), table)
        if table
        else filter_unusable_rows(df)
    )
    problem_counts = dict(sorted(unusable_df.groupBy("problem").count().collect()))
    if problem_counts:
        logger.warning(
            "%d rows are not fitted: %s", sum(problem_counts.values()), problem_counts
        )
    return problem_counts


def train_model(
    spark: SparkSession,
    source_path: str,
    model_path: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    unusable_table: str | None = None,
) -> FittedForest:
    """Fit a forest on all usable rows of the prepared CSV file and save it, overwriting any model at ``model_path``."""
    return train_on_rows(
        read_training_file(spark, source_path), model_path, settings, unusable_table
    )


def train_on_rows(
    df: DataFrame,
    model_path: str,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    unusable_table: str | None = None,
) -> FittedForest:
    """Fit and save a forest like ``train_model``, using an already loaded DataFrame of prepared rows."""
    df.printSchema()
    report_unusable(df, unusable_table)
    forest = fit_forest(filter_usable_rows(df), settings)
    forest.save(df.sparkSession, model_path)
    return forest


def evaluate_on_holdout(
    df: DataFrame, report_dir: str, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Fit on 80% of the usable rows and return the scored 20% holdout.

    Writes the ``scores``, ``accuracy``, ``confusion`` and ``unusable`` tables under ``report_dir``.
    """
    train_df, test_df = split_train_test(filter_usable_rows(df))
    forest = fit_forest(train_df, settings)
    scored_df = write_table(forest.score(test_df), f"{report_dir}/scores")
    run_concurrently(
        df.sparkSession,
        lambda: write_table(
            accuracy_by(scored_df, "model_name"), f"{report_dir}/accuracy"
        ),
        lambda: write_table(
            confusion_counts(scored_df, [forest.name]), f"{report_dir}/confusion"
        ),
        lambda: report_unusable(df, f"{report_dir}/unusable"),
    )
    return scored_df
