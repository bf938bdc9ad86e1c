"""Queries for random forest training, evaluation and model selection."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.execution import cached, run_concurrently
from creditgrove.jobs.retrain import retrain_if_needed, retrain_with_outcomes
from creditgrove.jobs.train import (
    evaluate_on_holdout,
    read_training_file,
    train_on_rows,
)
from creditgrove.models import selection
from creditgrove.models.base import SCORE_COLUMNS
from creditgrove.models.features import assemble, split_train_test, is_usable
from creditgrove.models.fitted_forest import ForestSettings, fit_forest
from creditgrove.models.metrics import accuracy_by
from creditgrove.models.store import load_forest
from creditgrove.operators.cleaning import CORRECTED_OPTIONS, EXACT_OPTIONS
from creditgrove.operators.correlations import pairwise_correlations
from creditgrove.operators.requests import zero_fill
from creditgrove.plans.dataset import Dataset, TrainingDataset
from creditgrove.schema import FEATURES, KNOWN_CLASSES, LABEL
from creditgrove.sources.scratch import new_scratch_path
from creditgrove.sources.tables import write_table

FIRST_TEST_MONTH = date(2024, 10, 1)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble an ordered feature vector for each training row, or report its first missing feature."""
    assembled_df = assemble(Dataset(spark, data_dir).scan("training_rows"))
    return assembled_df.select(
        "row_id", _label(), "features", "missing_count", "first_missing"
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between features, to find redundant ones, and between each feature and the label."""
    return pairwise_correlations(
        Dataset(spark, data_dir).usable_training_rows(KNOWN_CLASSES), [*FEATURES, LABEL]
    )


def train_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the whole prepared CSV file, save the forest, and score the usable rows with the reloaded model."""
    csv_path = TrainingDataset(spark, data_dir).as_csv("training_rows")
    model_path = new_scratch_path(spark, "model")
    parsed_df = read_training_file(spark, csv_path)
    train_on_rows(parsed_df, model_path)
    flagged_df = parsed_df.withColumn("usable", is_usable())
    scored = load_forest(spark, model_path).score(flagged_df.where("usable"))
    combined_df = scored.unionByName(
        flagged_df.where("NOT usable"), allowMissingColumns=True
    )
    return combined_df.select("row_id", _label(), "usable", *SCORE_COLUMNS)


def forest_save_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a saved model with a new forest, then score the requests with its in-memory and reloaded copies."""
    dataset = TrainingDataset(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    with cached(dataset.usable_training_rows().select(*FEATURES, LABEL)) as train_df:
        _, forest = run_concurrently(
            spark,
            lambda: fit_forest(train_df, ForestSettings(num_trees=1, max_depth=1)).save(
                spark, model_path
            ),
            lambda: fit_forest(train_df),
        )
    forest.save(spark, model_path)
    reloaded = load_forest(spark, model_path)
    scored = reloaded.score(zero_fill(dataset.typed_requests())).withColumnRenamed(
        "prediction", "reloaded_prediction"
    )
    return forest.score(scored).select(
        "request_id",
        "prediction",
        "reloaded_prediction",
        F.lit(reloaded.num_trees).alias("num_trees"),
        F.lit(len(reloaded.features)).alias("num_features"),
        F.lit(reloaded.num_classes).alias("num_classes"),
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a 20% holdout set with a forest trained on the remaining rows, and write an evaluation report."""
    scored = evaluate_on_holdout(
        TrainingDataset(spark, data_dir).table("training_rows"),
        new_scratch_path(spark, "holdout"),
    )
    return scored.select("row_id", _label(), *SCORE_COLUMNS)


def cross_validate_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth with three-fold cross-validation, and save the best model refitted on all rows."""
    best_model, cv_results = selection.cross_validate_depth(
        TrainingDataset(spark, data_dir).usable_training_rows()
    )
    best_model.save(spark, new_scratch_path(spark, "model"))
    return cv_results


def class_weighted_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with a forest trained with balanced class weights to improve minority-class recall."""
    train_df, test_df = split_train_test(
        TrainingDataset(spark, data_dir).usable_training_rows(KNOWN_CLASSES)
    )
    weight_col = selection.balanced_class_weight(train_df).alias("class_weight")
    forest = fit_forest(train_df.select("*", weight_col), weight="class_weight")
    return forest.score(test_df).select("row_id", _label(), weight_col, *SCORE_COLUMNS)


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with logistic regression as a baseline for the forest."""
    scored = selection.fit_and_score_logistic(
        *split_train_test(
            TrainingDataset(spark, data_dir).usable_training_rows(KNOWN_CLASSES)
        )
    )
    return scored.select(
        "row_id",
        _label(),
        "probability_1",
        "probability_2",
        "probability_3",
        "prediction",
    )


def recursive_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the five least important features per iteration to determine how many the forest needs."""
    return selection.eliminate_features(
        *split_train_test(TrainingDataset(spark, data_dir).usable_training_rows())
    )


def out_of_time_validation(
    spark: SparkSession, data_dir: str, first_test_month: date = FIRST_TEST_MONTH
) -> DataFrame:
    """Clean and train on the earlier months, score the later months without cleaning, and write monthly accuracy."""
    dataset = TrainingDataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "validation")
    records = dataset.table("credit_records")
    is_test_month = F.col("report_month") >= first_test_month
    _, scored = selection.score_unseen_records(
        records.where(~is_test_month), records.where(is_test_month), dataset.codes()
    )
    scores = write_table(
        scored.select("record_id", "report_month", LABEL, "prediction"),
        f"{output_dir}/scores",
    )
    write_table(accuracy_by(scores, "report_month"), f"{output_dir}/accuracy")
    return scores.withColumnRenamed(LABEL, "label")


def compare_cleaning_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forests trained with the default and corrected cleaning options on the same uncleaned records."""
    dataset = TrainingDataset(spark, data_dir)
    variants = {"default": EXACT_OPTIONS, "corrected": CORRECTED_OPTIONS}
    return selection.compare_cleaning(
        dataset.table("credit_records"), dataset.codes(), variants
    )


def retrain_on_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add requests with ground-truth labels to the training set, retrain the forest and score the holdout set."""
    dataset = TrainingDataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "retraining")
    train_df, test_df = split_train_test(dataset.usable_training_rows())
    messages = dataset.table("request_messages")
    outcomes = dataset.scan("request_outcomes")
    forest, added_count = retrain_with_outcomes(
        train_df, messages, outcomes, f"{output_dir}/examples", f"{output_dir}/model"
    )
    added_rows_col = F.lit(added_count).cast("bigint").alias("added_rows")
    return forest.score(test_df).select(
        "row_id", _label(), added_rows_col, *SCORE_COLUMNS
    )


def drift_triggered_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a copy of the live forest for drift and degraded accuracy, retrain if needed, and report the decision."""
    dataset = TrainingDataset(spark, data_dir)
    output_dir = new_scratch_path(spark, "retraining")
    dataset.forest().save(spark, f"{output_dir}/model")
    messages = dataset.table("request_messages")
    outcomes = dataset.scan("request_outcomes")
    decision = retrain_if_needed(
        dataset.usable_training_rows(),
        messages,
        outcomes,
        f"{output_dir}/model",
        f"{output_dir}/archive",
    )
    return decision.to_frame(spark)


def _label() -> Column:
    return F.col(LABEL).alias("label")
