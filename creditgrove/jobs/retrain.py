"""Model retraining on labelled requests, and the drift and accuracy checks that trigger it."""

from dataclasses import astuple, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditgrove.execution import cached, create_local_dataframe
from creditgrove.functions.numbers import all_finite
from creditgrove.functions.times import sent_date
from creditgrove.models.base import Forest
from creditgrove.models.features import split_train_test
from creditgrove.models.fitted_forest import FittedForest, fit_forest
from creditgrove.models.metrics import accuracy
from creditgrove.models.monitoring import population_stability_index
from creditgrove.models.store import load_forest
from creditgrove.operators.columns import block_filter_pushdown
from creditgrove.operators.outcomes import label_requests, build_training_examples
from creditgrove.operators.requests import decode_messages, zero_fill
from creditgrove.schema import FEATURES, LABEL
from creditgrove.sources.scratch import materialize
from creditgrove.sources.tables import write_table

# Days below this fraction of typical traffic are attributed to producer clock skew.
LOW_TRAFFIC_RATIO = 0.1


def retrain_with_outcomes(
    training_df: DataFrame,
    messages: DataFrame,
    outcomes: DataFrame,
    examples_table: str,
    model_path: str,
) -> tuple[FittedForest, int]:
    """Write one example per labelled request, then fit and save a forest on these plus the usable training rows.

    ``model_path`` should differ from the live model's path. Returns the forest and the number of examples.
    """
    examples = write_table(
        build_training_examples(label_requests(messages, outcomes)), examples_table
    )
    forest = _fit_on_union(training_df, examples)
    forest.save(training_df.sparkSession, model_path)
    return forest, examples.count()


@dataclass(frozen=True)
class RetrainingPolicy:
    """Thresholds for retraining and promotion. Both lookback windows end on the evaluation date, inclusive.

    Attributes:
        drift_days: Lookback window for drift. Kept short so that older data does not dilute a growing shift.
        outcome_days: Lookback window for accuracy. Longer, because outcomes are sparse and arrive late.
        max_psi: Population stability index (PSI) threshold for feature or risk score drift; 0.1 by convention.
        min_drift_rows: Minimum sample size for a reliable PSI. Sampling noise alone gives a PSI of about 9 / rows.
        max_missing_share: Maximum fraction of messages missing a feature before it also counts as drift.
        max_accuracy_loss: Maximum drop in accuracy from the training data to recent traffic.
        min_test_rows: Minimum number of labelled requests for a reliable accuracy estimate.
    """

    drift_days: int = 3
    outcome_days: int = 7
    max_psi: float = 0.1
    min_drift_rows: int = 300
    max_missing_share: float = 0.25
    max_accuracy_loss: float = 0.05
    min_test_rows: int = 50


DEFAULT_RETRAINING_POLICY = RetrainingPolicy()


@dataclass(frozen=True)
class RetrainingDecision:
    """Evaluation metrics for the live model and the resulting retraining and promotion decisions."""

    as_of: date | None = None
    most_drifted: str | None = None
    psi: float | None = None
    most_missing: str | None = None
    missing_share: float | None = None
    training_accuracy: float | None = None
    recent_labelled: int = 0
    recent_accuracy: float | None = None
    drifted: bool = False
    degraded: bool = False
    retrained: bool = False
    test_rows: int = 0
    live_accuracy: float | None = None
    challenger_accuracy: float | None = None
    promoted: bool = False

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the decision as a single-row DataFrame."""
        schema = (
            "as_of date, most_drifted string, psi double, most_missing string, missing_share double, "
            "training_accuracy double, recent_labelled bigint, recent_accuracy double, "
            "drifted boolean, degraded boolean, retrained boolean, test_rows bigint, "
            "live_accuracy double, challenger_accuracy double, promoted boolean"
        )
        return create_local_dataframe(spark, [astuple(self)], schema)


def retrain_if_needed(
    training_df: DataFrame,
    messages: DataFrame,
    outcomes: DataFrame,
    model_path: str,
    archive_path: str,
    policy: RetrainingPolicy = DEFAULT_RETRAINING_POLICY,
    as_of: date | None = None,
) -> RetrainingDecision:
    """Evaluate the model at ``model_path`` on recent traffic and replace it if a retrained forest is more accurate.

    A challenger is fitted only if traffic has drifted or accuracy has degraded. Both models are evaluated on the same
    20% holdout of recent labelled requests. The live model is archived to ``archive_path`` before the challenger is
    promoted. Scoring streams load the new model on restart.

    The evaluation date ``as_of`` defaults to the result of ``find_last_active_day``. Later messages are ignored.
    """
    spark = training_df.sparkSession
    evaluation_date = as_of or find_last_active_day(messages)
    if evaluation_date is None:
        return RetrainingDecision()
    days_ago = F.date_diff(F.lit(evaluation_date), sent_date())
    messages = messages.where(days_ago >= 0)
    is_recent = days_ago < policy.outcome_days

    live_model = load_forest(spark, model_path)
    examples = materialize(
        build_training_examples(label_requests(messages, outcomes)), "examples"
    )
    evaluation = _evaluate_live_model(
        live_model,
        training_df,
        messages.where(days_ago < policy.drift_days),
        examples.where(is_recent),
        policy,
    )
    decision = replace(evaluation, as_of=evaluation_date)
    if not (decision.drifted or decision.degraded):
        return decision

    recent_train_df, test_df = split_train_test(
        examples.where(is_recent), F.xxhash64("request_id")
    )
    challenger = _fit_on_union(
        training_df, examples.where(~is_recent).unionByName(recent_train_df)
    )
    (test_rows, live_accuracy), (_, challenger_accuracy) = (
        accuracy(model.score(test_df)) for model in (live_model, challenger)
    )
    promoted = (
        test_rows >= max(policy.min_test_rows, 1)
        and challenger_accuracy > live_accuracy
    )
    if promoted:
        live_model.save(spark, archive_path)
        challenger.save(spark, model_path)
    return replace(
        decision,
        retrained=True,
        test_rows=test_rows,
        live_accuracy=live_accuracy,
        challenger_accuracy=challenger_accuracy,
        promoted=promoted,
    )


def find_last_active_day(messages: DataFrame) -> date | None:
    """Return the latest send date with at least ``LOW_TRAFFIC_RATIO`` of the message-weighted median daily count."""
    daily_counts = messages.groupBy(sent_date()).agg(F.count("*").alias("sent"))
    with cached(daily_counts):
        median_count = (
            daily_counts.agg(F.percentile("sent", 0.5, F.col("sent"))).first()[0] or 0
        )
        return (
            daily_counts.where(F.col("sent") >= LOW_TRAFFIC_RATIO * median_count)
            .agg(F.max("sent_date"))
            .first()[0]
        )


def _evaluate_live_model(
    live_model: Forest,
    training_df: DataFrame,
    messages: DataFrame,
    examples: DataFrame,
    policy: RetrainingPolicy,
) -> RetrainingDecision:
    # Also monitor the risk score, where many small feature shifts in the same direction accumulate.
    monitored_columns = [*FEATURES, "probability_3"]
    with cached(
        live_model.score(training_df).select(*monitored_columns, "prediction", LABEL)
    ) as baseline_df:
        _, training_accuracy = accuracy(baseline_df)
        psi_rows = population_stability_index(
            baseline_df,
            _build_drift_inputs(messages, live_model),
            names=monitored_columns,
        ).collect()
    present_counts = {row.column_name: row.message_count for row in psi_rows}
    total = messages.count()
    missing_shares = {
        name: 1 - present_counts.get(name, 0) / total
        for name in FEATURES
        if total >= max(policy.min_drift_rows, 1)
    }
    reliable_psi = {
        row.column_name: row.psi
        for row in psi_rows
        if row.message_count >= policy.min_drift_rows
    }
    (most_drifted, psi), (most_missing, missing_share) = _get_max_metric(
        reliable_psi
    ), _get_max_metric(missing_shares)

    labelled_count, recent_accuracy = accuracy(live_model.score(examples))
    is_comparable = training_accuracy is not None and labelled_count >= max(
        policy.min_test_rows, 1
    )
    return RetrainingDecision(
        most_drifted=most_drifted,
        psi=psi,
        most_missing=most_missing,
        missing_share=missing_share,
        training_accuracy=training_accuracy,
        recent_labelled=labelled_count,
        recent_accuracy=recent_accuracy,
        drifted=(psi or 0) > policy.max_psi
        or (missing_share or 0) > policy.max_missing_share,
        degraded=is_comparable
        and training_accuracy - recent_accuracy > policy.max_accuracy_loss,
    )


def _build_drift_inputs(messages: DataFrame, live_model: Forest) -> DataFrame:
    """Return unimputed features, plus the risk score for complete requests. Zero-filled values would look like drift."""
    decoded_df = block_filter_pushdown(decode_messages(messages), FEATURES)
    flagged_df = decoded_df.select(
        *FEATURES,
        F.struct(*FEATURES).alias("received"),
        all_finite(FEATURES).alias("complete")
    )
    risk_score = F.when(F.col("complete"), F.col("probability_3")).alias(
        "probability_3"
    )
    return live_model.score(zero_fill(flagged_df)).select("received.*", risk_score)


def _get_max_metric(
    metrics: dict[str, float | None],
) -> tuple[str | None, float | None]:
    non_null_metrics = sorted(
        (name, value) for name, value in metrics.items() if value is not None
    )
    return max(non_null_metrics, key=lambda item: item[1], default=(None, None))


def _fit_on_union(training_df: DataFrame, examples: DataFrame) -> FittedForest:
    return fit_forest(
        training_df.select(*FEATURES, LABEL).unionByName(
            examples.select(*FEATURES, LABEL)
        )
    )
