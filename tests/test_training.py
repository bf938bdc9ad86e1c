"""Test model training queries using holdout accuracy and invariants that must hold for any fitted model."""

from collections import Counter
from datetime import date
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditgrove.jobs.retrain import (
    RetrainingDecision,
    RetrainingPolicy,
    retrain_if_needed,
)
from creditgrove.jobs.train import evaluate_on_holdout
from creditgrove.models.node_forest import LEAF, Node, NodeForest
from creditgrove.models.store import load_forest
from creditgrove.operators.requests import to_messages
from creditgrove.plans import common_sql, model_steps, requests, training
from creditgrove.plans.dataset import Dataset
from creditgrove.plans.preparation_sql import (
    PREPARE_TRAINING_TABLE_CORRECTED,
    PREPARE_TRAINING_TABLE_EXACT,
)
from creditgrove.plans.requests_sql import BATCH_SCORE_REQUESTS
from creditgrove.plans.stream_scoring_sql import STREAM_SCORE_REQUESTS
from creditgrove.schema import FEATURES, LABEL
from tests.support import assert_same_rows, column, collect_dicts, run_sql


@pytest.fixture(scope="module")
def usable(medium_dir):
    return {row["row_id"]: row for row in run_sql(medium_dir, common_sql.USABLE_ROWS)}


@pytest.fixture(scope="module")
def live_classes(medium_dir):
    """Return the live model's prediction for each request ID that appears exactly once in the request file."""
    rows = run_sql(medium_dir, BATCH_SCORE_REQUESTS)
    id_counts = Counter(row["request_id"] for row in rows)
    return {
        row["request_id"]: row["prediction"]
        for row in rows
        if id_counts[row["request_id"]] == 1
    }


def majority_class_share(labels):
    counts = Counter(labels)
    return max(counts.values()) / counts.total()


def lift_over_baseline(rows):
    """Return the accuracy gain over a majority-class baseline."""
    return fmean(
        row["prediction"] == row["label"] for row in rows
    ) - majority_class_share(row["label"] for row in rows)


def agreement_rate(rows, live_classes):
    matched_rows = [row for row in rows if row["request_id"] in live_classes]
    return fmean(
        row["prediction"] == live_classes[row["request_id"]] for row in matched_rows
    )


def assert_valid_scores(rows, classes=(0, 1, 2, 3)):
    for row in rows:
        probabilities = [row[f"probability_{label}"] for label in classes]
        assert min(probabilities) >= 0
        assert sum(probabilities) == pytest.approx(1)
        assert row["prediction"] == classes[probabilities.index(max(probabilities))]


def assert_holdout_scores(rows, usable, classes=(0, 1, 2, 3)):
    expected = [
        (row_id, row[LABEL])
        for row_id, row in usable.items()
        if row_id % 5 == 0 and row[LABEL] in classes
    ]
    assert sorted((row["row_id"], row["label"]) for row in rows) == sorted(expected)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_training_scores_exactly_the_usable_rows(
    spark, request, tables, capsys, caplog
):
    data_dir = request.getfixturevalue(tables)
    rows = collect_dicts(training.train_forest_model(spark, data_dir))
    train_rows = [row for row in rows if row["usable"]]

    assert len(rows) == len(run_sql(data_dir, "FROM training_rows"))
    assert {row["row_id"] for row in train_rows} == {
        row["row_id"] for row in run_sql(data_dir, common_sql.USABLE_ROWS)
    }
    assert {
        (row["prediction"], row["probability_0"]) for row in rows if not row["usable"]
    } == {(None, None)}
    assert_valid_scores(train_rows)
    assert lift_over_baseline(train_rows) >= 0.15
    assert "|-- annual_income: double" in capsys.readouterr().out
    assert f"{len(rows) - len(train_rows)} rows are not fitted" in caplog.text


def test_holdout_evaluation(spark, medium_dir, usable):
    rows = collect_dicts(training.holdout_evaluation(spark, medium_dir))

    assert_holdout_scores(rows, usable)
    assert_valid_scores(rows)
    assert lift_over_baseline(rows) >= 0.15


def test_holdout_evaluation_avoids_label_leakage_and_writes_report(spark, data, out):
    df = data.scan("training_rows")
    is_test = (F.col("row_id") % 5 == 0) & F.col(LABEL).between(0, 3)
    scored_df = evaluate_on_holdout(df, f"{out}/true")
    relabelled_df = evaluate_on_holdout(
        df.withColumn(LABEL, F.when(is_test, 1).otherwise(F.col(LABEL))), f"{out}/false"
    )

    assert_same_rows(
        relabelled_df.select("row_id", "votes"), scored_df.select("row_id", "votes")
    )
    tables = ("accuracy", "confusion", "unusable")
    accuracy_df, confusion_df, unusable_df = (
        spark.read.parquet(f"{out}/true/{name}") for name in tables
    )
    assert accuracy_df.first().correct_count == sum(
        column(confusion_df.where("label = prediction"), "row_count")
    )
    assert unusable_df.count() == df.count() - data.usable_training_rows().count()


def test_class_weights_improve_minority_class_recall(spark, medium_dir, usable):
    rows = collect_dicts(training.class_weighted_forest(spark, medium_dir))
    class_counts = Counter(
        row[LABEL] for row_id, row in usable.items() if row_id % 5 and row[LABEL]
    )

    assert_holdout_scores(rows, usable, (1, 2, 3))
    assert_valid_scores(rows)
    assert {
        (row["label"], row["class_weight"], row["probability_0"]) for row in rows
    } == {
        (label, class_counts.total() / (3 * count), 0)
        for label, count in class_counts.items()
    }
    for label, min_recall in {1: 0.68, 2: 0.55, 3: 0.68}.items():
        assert (
            fmean(row["prediction"] == label for row in rows if row["label"] == label)
            >= min_recall
        )


def test_logistic_baseline_is_linear_and_beats_majority_class(
    spark, medium_dir, usable
):
    rows = collect_dicts(training.logistic_baseline(spark, medium_dir))
    design_matrix = np.array(
        [[1, *(usable[row["row_id"]][name] for name in FEATURES)] for row in rows]
    )
    log_odds = np.log([row["probability_3"] / row["probability_1"] for row in rows])

    assert_holdout_scores(rows, usable, (1, 2, 3))
    assert_valid_scores(rows, (1, 2, 3))
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[0] == pytest.approx(
        log_odds, abs=1e-8
    )
    assert lift_over_baseline(rows) >= 0.15


def test_cross_validation_selects_best_depth(spark, medium_dir, usable):
    trials = training.cross_validate_forest(spark, medium_dir).collect()
    best_depth = max(
        (3, 5, 8),
        key=lambda depth: fmean(
            trial.accuracy for trial in trials if trial.max_depth == depth
        ),
    )

    assert sorted(trial[:2] for trial in trials) == [
        (depth, fold) for depth in (3, 5, 8) for fold in range(3)
    ]
    for trial in trials:
        labels = [
            row[LABEL] for row_id, row in usable.items() if row_id % 3 == trial.fold
        ]
        assert (trial.train_rows, trial.test_rows) == (
            len(usable) - len(labels),
            len(labels),
        )
        assert trial.accuracy >= majority_class_share(labels) + 0.12
        assert trial.chosen == (trial.max_depth == best_depth)


def test_recursive_feature_elimination_drops_least_important_features(
    spark, medium_dir, usable
):
    results = training.recursive_feature_elimination(spark, medium_dir).collect()
    min_accuracy = (
        majority_class_share(
            row[LABEL] for row_id, row in usable.items() if row_id % 5 == 0
        )
        + 0.15
    )

    assert len(results) == 50
    remaining_features = set(FEATURES)
    for round_no in (1, 2, 3, 4):
        round_rows = sorted(
            (row for row in results if row.round_no == round_no),
            key=lambda row: row.importance,
        )
        assert {row.column_name for row in round_rows} == remaining_features
        assert sum(row.importance for row in round_rows) == pytest.approx(1)
        assert [row for row in round_rows if row.dropped] == (
            round_rows[:5] if round_no < 4 else []
        )
        assert round_rows[0].accuracy >= min_accuracy
        remaining_features = {row.column_name for row in round_rows if not row.dropped}


def test_out_of_time_validation_scores_uncleaned_records(spark, medium_dir):
    scored_df = training.out_of_time_validation(spark, medium_dir)
    expected_sql = f"""SELECT record_id, report_month, {common_sql.CLASS_CODE_EXPR} AS label FROM credit_records
        WHERE report_month >= '2024-10-01' AND label > 0"""

    assert_same_rows(scored_df.drop("prediction"), run_sql(medium_dir, expected_sql))
    assert lift_over_baseline(collect_dicts(scored_df)) >= 0.1


def test_cleaning_variants_use_same_holdout_set(spark, medium_dir):
    results = {
        row.variant: row
        for row in training.compare_cleaning_variants(spark, medium_dir).collect()
    }
    test_sql = f"SELECT {common_sql.CLASS_CODE_EXPR} AS label FROM credit_records WHERE record_id % 5 = 0 AND label > 0"
    labels = [row["label"] for row in run_sql(medium_dir, test_sql)]
    statements = {
        "default": PREPARE_TRAINING_TABLE_EXACT,
        "corrected": PREPARE_TRAINING_TABLE_CORRECTED,
    }

    assert results.keys() == statements.keys()
    for variant, statement in statements.items():
        train_sql = statement.replace(
            "credit_records", "(FROM credit_records WHERE record_id % 5 > 0)"
        )
        prepared_rows = run_sql(medium_dir, train_sql)
        assert results[variant].train_rows == sum(
            None not in row.values() for row in prepared_rows
        )
        assert results[variant].test_rows == len(labels)
        assert results[variant].accuracy >= majority_class_share(labels) + 0.1


def test_retraining_adds_one_example_per_labelled_request(spark, medium_dir, usable):
    rows = collect_dicts(training.retrain_on_outcomes(spark, medium_dir))
    labelled_sql = f"""SELECT request_id FROM {common_sql.VALID_OUTCOMES}
        INTERSECT SELECT request_id FROM {common_sql.PARSED_MESSAGES}"""

    assert {row["added_rows"] for row in rows} == {
        len(run_sql(medium_dir, labelled_sql))
    }
    assert_holdout_scores(rows, usable)
    assert_valid_scores(rows)
    assert lift_over_baseline(rows) >= 0.15


def test_save_and_reload_preserves_predictions(spark, medium_dir, live_classes):
    rows = collect_dicts(training.forest_save_and_reload(spark, medium_dir))

    assert len(rows) == len(run_sql(medium_dir, "FROM score_requests"))
    assert all(row["prediction"] == row["reloaded_prediction"] for row in rows)
    assert {
        (row["num_trees"], row["num_features"], row["num_classes"]) for row in rows
    } == {(20, 20, 4)}
    assert agreement_rate(rows, live_classes) >= 0.8


def test_end_to_end_pipeline_mostly_agrees_with_live_model(
    spark, medium_dir, live_classes
):
    scored_df = requests.raw_records_to_predictions(spark, medium_dir)
    expected_ids = run_sql(
        medium_dir, "SELECT coalesce(request_id, '') AS request_id FROM score_requests"
    )

    assert_same_rows(scored_df.select("request_id"), expected_ids)
    assert_valid_scores(collect_dicts(scored_df))
    assert agreement_rate(collect_dicts(scored_df), live_classes) >= 0.8


def test_scoring_service_runs_with_trained_model(spark, medium_dir):
    rows = collect_dicts(model_steps.stream_score_trained_model(spark, medium_dir))
    actual, expected = (
        {
            (row["partition_id"], row["msg_offset"]): row["prediction"]
            for row in scored_rows
        }
        for scored_rows in (rows, run_sql(medium_dir, STREAM_SCORE_REQUESTS))
    )

    assert len(rows) == len(expected)
    assert_valid_scores(rows)
    assert (
        fmean(
            actual[partition_offset] == expected[partition_offset]
            for partition_offset in expected
        )
        >= 0.8
    )


def test_trained_forest_exports_feature_importances_and_nodes(spark, odd_dir):
    importances = dict(model_steps.train_forest(spark, odd_dir).collect())
    saved_forest = NodeForest(
        "saved",
        (Node(*row) for row in model_steps.model_save(spark, odd_dir).collect()),
    )

    assert list(importances) == list(FEATURES)
    assert sum(importances.values()) == pytest.approx(1)
    assert saved_forest.num_trees == 20
    assert max(len(path) - 1 for paths in saved_forest.paths for path in paths) == 5


class TestRetrainingDecision:
    ALWAYS_GOOD = NodeForest(
        "always_good", [Node(1, 1, -1, -1, LEAF, 0.0, [0.0, 1.0, 0.0, 0.0])]
    )

    @pytest.fixture
    def decide(self, spark, medium_dir, out):
        data = Dataset(spark, medium_dir)

        def run(forest, policy, messages_df=data.scan("request_messages"), as_of=None):
            forest.save(spark, f"{out}/model")
            inputs = (
                data.usable_training_rows(),
                messages_df,
                data.scan("request_outcomes"),
            )
            decision = retrain_if_needed(
                *inputs, f"{out}/model", f"{out}/archive", policy, as_of
            )
            return decision, load_forest(spark, f"{out}/model")

        return run

    def test_stable_first_week_does_not_trigger_retraining(
        self, spark, medium_dir, decide, live
    ):
        first_week_df = (
            Dataset(spark, medium_dir)
            .scan("request_messages")
            .where("sent_at < '2025-02-10'")
        )
        decision, active_model = decide(live, RetrainingPolicy(), first_week_df)
        assert (decision.retrained, decision.promoted, active_model.name) == (
            False,
            False,
            "live",
        )

    @pytest.fixture
    def traffic(self, spark, medium_dir):
        """Return a factory that builds one day of messages from the training rows, with optional feature overrides."""

        def make_messages(**overrides):
            df = (
                Dataset(spark, medium_dir)
                .usable_training_rows()
                .withColumns(overrides | {"request_id": F.lit("a")})
            )
            metadata_exprs = (
                "0L AS partition_id",
                "0L AS msg_offset",
                "timestamp_ntz'2025-02-10' AS sent_at",
            )
            return to_messages(df).selectExpr(*metadata_exprs, "value AS msg_value")

        return make_messages

    def test_unshifted_traffic_has_no_drift_despite_outlier_timestamp(
        self, decide, live, traffic
    ):
        outlier_df = (
            traffic(age=F.lit(999))
            .limit(1)
            .withColumn("sent_at", F.expr("timestamp_ntz'2025-06-01'"))
        )
        decision, _ = decide(live, RetrainingPolicy(), traffic().union(outlier_df))

        assert (decision.as_of, decision.missing_share, decision.retrained) == (
            date(2025, 2, 10),
            0,
            False,
        )
        assert decision.psi < 0.01

    def test_detects_distribution_shift_with_expected_psi(
        self, decide, live, traffic, usable
    ):
        # Moving the bottom decile into the top one changes those bin proportions from 0.1 each to 0.0001 and 0.2.
        income = F.col("annual_income")
        p10 = np.quantile([row["annual_income"] for row in usable.values()], 0.1)
        shifted_df = traffic(annual_income=F.when(income > p10, income).otherwise(1e9))
        decision, _ = decide(live, RetrainingPolicy(), shifted_df)

        assert (decision.most_drifted, decision.drifted, decision.retrained) == (
            "annual_income",
            True,
            True,
        )
        assert decision.psi == pytest.approx(
            0.0999 * np.log(1000) + 0.1 * np.log(2), rel=0.15
        )

    def test_missing_feature_counts_as_drift(self, decide, live, traffic):
        decision, _ = decide(
            live, RetrainingPolicy(), traffic(outstanding_debt=F.lit(""))
        )

        assert (decision.most_missing, decision.missing_share, decision.drifted) == (
            "outstanding_debt",
            1,
            True,
        )
        assert decision.psi < 0.01

    def test_window_with_too_few_messages_reports_no_drift(self, decide, live, traffic):
        for df, as_of in (
            (traffic(), date(2025, 3, 1)),
            (traffic(age=F.lit(999)).limit(5), date(2025, 2, 10)),
        ):
            decision, _ = decide(live, RetrainingPolicy(), df, as_of)
            assert (
                decision.as_of,
                decision.psi,
                decision.drifted,
                decision.retrained,
            ) == (as_of, None, False, False)

    def test_promotes_better_challenger_and_archives_previous_model(
        self, spark, decide, out
    ):
        decision, active_model = decide(
            self.ALWAYS_GOOD, RetrainingPolicy(max_psi=0, max_accuracy_loss=1)
        )

        assert (decision.drifted, decision.degraded, decision.promoted) == (
            True,
            False,
            True,
        )
        assert active_model.num_trees == 20
        assert load_forest(spark, f"{out}/archive").name == "always_good"

    def test_does_not_promote_challenger_with_too_few_outcomes(self, decide):
        policy = RetrainingPolicy(max_psi=100, max_accuracy_loss=-1, min_test_rows=300)
        decision, active_model = decide(self.ALWAYS_GOOD, policy)

        assert (decision.degraded, decision.retrained, decision.promoted) == (
            True,
            True,
            False,
        )
        assert active_model.name == "always_good"

    def test_returns_default_decision_without_traffic(self, decide, live, data):
        assert (
            decide(live, RetrainingPolicy(), data.scan("request_messages").limit(0))[0]
            == RetrainingDecision()
        )

    def test_replaces_live_model_only_if_challenger_is_more_accurate(
        self, spark, medium_dir
    ):
        (decision,) = training.drift_triggered_retraining(spark, medium_dir).collect()

        assert decision.drifted and decision.retrained
        assert decision.promoted == (
            decision.challenger_accuracy > decision.live_accuracy
        )
