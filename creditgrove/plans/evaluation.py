"""Evaluation and explainability queries for the saved forest models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.functions.times import sent_date
from creditgrove.models import dependence, explain, metrics, monitoring
from creditgrove.operators.outcomes import label_requests
from creditgrove.operators.requests import decode_requests, zero_fill
from creditgrove.plans.dataset import CANDIDATE, LIVE, Dataset
from creditgrove.schema import CLASSES, KNOWN_CLASSES
from creditgrove.sources.scratch import new_scratch_path

# Inclusive lower bound of each age band after the first.
AGE_BANDS = (25, 35, 45, 55, 65)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrices of the live and candidate models on the labelled rows."""
    return metrics.confusion_counts(
        _score_with_both_models(Dataset(spark, data_dir)), [LIVE, CANDIDATE]
    )


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and ROC AUC for both models."""
    return metrics.per_class_metrics(
        _score_with_both_models(Dataset(spark, data_dir)), [LIVE, CANDIDATE]
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both models' predicted probabilities with the observed class frequencies."""
    return metrics.calibration(_score_with_both_models(Dataset(spark, data_dir)))


def risk_decile_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains for the Poor class by descending risk decile, to help choose a threshold."""
    data = Dataset(spark, data_dir)
    return metrics.decile_gains(data.forest().score(data.usable_training_rows())).drop(
        "model_name"
    )


def group_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prediction and error rates for the Poor class across age bands and occupations, for both models."""
    age_band = sum(
        (F.col("age") >= lower_bound).cast("int") for lower_bound in AGE_BANDS
    )
    groups = {"age": age_band, "occupation": F.col("occupation_numeric")}
    return metrics.group_fairness(
        _score_with_both_models(Dataset(spark, data_dir), KNOWN_CLASSES), groups
    )


def compare_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many requests would change class if the candidate model replaced the live model."""
    data = Dataset(spark, data_dir)
    return metrics.prediction_shifts(
        zero_fill(data.typed_requests()), data.forest(LIVE), data.forest(CANDIDATE)
    )


def daily_outcome_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both models' accuracy on production traffic, grouped by the date of each request's first message."""
    data = Dataset(spark, data_dir)
    requests = label_requests(
        data.table("request_messages"), data.scan("request_outcomes")
    )
    scored = metrics.score_with_forests(requests, map(data.forest, (LIVE, CANDIDATE)))
    return metrics.accuracy_by(scored, "model_name", sent_date()).withColumnRenamed(
        "row_count", "request_count"
    )


def prediction_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each Poor prediction, as reason codes for the applicant."""
    data = Dataset(spark, data_dir)
    reasons = explain.top_reasons(zero_fill(data.typed_requests()), data.forest())
    return reasons.select(
        "request_id", "probability_3", "reason_rank", "column_name", "contribution"
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the live model's accuracy drop when each feature is permuted across the labelled rows."""
    data = Dataset(spark, data_dir)
    return explain.shuffled_accuracy(data.usable_training_rows(), data.forest())


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's mean probabilities at each feature's deciles, holding the other features fixed."""
    data = Dataset(spark, data_dir)
    return dependence.partial_dependence(data.usable_training_rows(), data.forest())


def refresh_forest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the live model's node counts on the labelled rows, save a new model, and report class share shifts."""
    data = Dataset(spark, data_dir)
    refreshed_forest, report = explain.recompute_node_counts(
        data.usable_training_rows(), data.forest(), name="refreshed"
    )
    refreshed_forest.save(spark, new_scratch_path(spark, "model"))
    return report


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each served feature's daily population stability index (PSI) against the training data."""
    data = Dataset(spark, data_dir)
    requests = decode_requests(data.table("request_messages")).select("*", sent_date())
    return monitoring.population_stability_index(
        data.usable_training_rows(), requests, by=["sent_date"]
    )


def requests_outside_training_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request values outside the training range, which reach the model because serving does not drop outliers."""
    data = Dataset(spark, data_dir)
    return monitoring.find_out_of_range_features(
        data.usable_training_rows(), data.typed_requests()
    )


def zero_fill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scores for incomplete requests imputed with zeros (as in serving) and with training medians."""
    data = Dataset(spark, data_dir)
    return monitoring.compare_zero_and_median_imputation(
        data.usable_training_rows(), data.typed_requests(), data.forest()
    )


def _score_with_both_models(
    data: Dataset, classes: Sequence[int] = CLASSES
) -> DataFrame:
    return metrics.score_with_forests(
        data.usable_training_rows(classes), map(data.forest, (LIVE, CANDIDATE))
    )
