"""Tests for random forest scoring, persistence and explainability."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from creditgrove.execution import create_local_dataframe
from creditgrove.models import node_forest
from creditgrove.models.explain import (
    recompute_node_counts,
    shuffled_accuracy,
    top_reasons,
)
from creditgrove.models.features import assemble, filter_unusable_rows
from creditgrove.models.fitted_forest import ForestSettings, fit_forest
from creditgrove.models.monitoring import (
    find_out_of_range_features,
    population_stability_index,
    compare_zero_and_median_imputation,
)
from creditgrove.models.node_forest import LEAF, Node, NodeForest
from creditgrove.models.store import load_forest, load_nodes
from creditgrove.operators.correlations import pairwise_correlations
from creditgrove.plans.common_sql import USABLE_ROWS
from creditgrove.plans.evaluation import permutation_importance
from creditgrove.schema import FEATURES, LABEL, PAYLOAD_FEATURE_TYPES, to_ddl
from tests.support import (
    assert_same_rows,
    column,
    collect_dicts,
    get_physical_plan,
    run_sql,
)

# One tree that splits on age at 30, and one that is a single leaf.
NODES = [
    Node(10, 0, 11, 12, 0, 30.0, [0, 4, 0, 4]),
    Node(11, 0, 10, 10, LEAF, 0.0, [0, 3, 0, 1]),
    Node(12, 0, 10, 10, LEAF, 0.0, [0, 0, 0, 2]),
    Node(5, 1, -1, -1, LEAF, 0.0, [0, 0, 3, 1]),
]


@pytest.fixture
def tiny():
    return NodeForest("tiny", NODES)


@pytest.fixture(scope="module")
def fitted(data):
    return fit_forest(data.usable_training_rows())


def make_training_df(spark, ages, labels=None):
    rows = [
        (index, age, *[1.0] * 19, labels[index] if labels else 1)
        for index, age in enumerate(ages)
    ]
    return create_local_dataframe(
        spark,
        rows,
        to_ddl(
            {"row_id": "bigint"} | dict.fromkeys(FEATURES, "double") | {LABEL: "int"}
        ),
    )


def test_threshold_value_goes_left_and_ties_resolve_to_lowest_class(spark, tiny):
    scored = tiny.score(
        make_training_df(spark, [30.0, math.nextafter(30, 31), math.inf])
    )

    assert column(scored, "votes") == [
        [0, 0.75, 0.75, 0.5],
        [0, 0, 0.75, 1.25],
        [0, 0, 0.75, 1.25],
    ]
    assert column(scored, "probability_3") == [0.25, 0.625, 0.625]
    assert column(scored, "prediction") == [1, 3, 3]


def test_scoring_avoids_shuffle_and_is_not_duplicated_by_filter(data, live):
    scored = live.score(data.scan("training_rows").na.fill(0))
    base_plan = get_physical_plan(scored)
    filtered_plan = get_physical_plan(scored.where("prediction = 3"))

    assert "Exchange" not in filtered_plan
    assert filtered_plan.count("<=") == base_plan.count("<=")


@pytest.mark.parametrize("gap", [None, math.nan])
def test_missing_feature_raises_error_with_feature_name(spark, tiny, fitted, gap):
    df = make_training_df(spark, [1.0, gap])
    for transform in (
        lambda: assemble(df, strict=True),
        lambda: tiny.score(df),
        lambda: fitted.score(df),
    ):
        with pytest.raises(Exception, match="feature age is missing"):
            transform().collect()
    with pytest.raises(ValueError, match="lacks the columns annual_income"):
        tiny.score(df.drop("annual_income"))


def test_unusable_rows_include_rejection_reason(spark):
    df = make_training_df(spark, [1.0, None, math.inf, 1.0, 1.0], [0, 1, 1, 4, None])
    assert column(filter_unusable_rows(df), "problem") == [
        "missing age",
        "infinite feature",
        *["label is no class"] * 2,
    ]


def test_rejects_malformed_ambiguous_unknown_and_oversized_models(data, monkeypatch):
    with pytest.raises(ValueError, match="whole trees"):
        NodeForest("lopped", NODES[:2])
    with pytest.raises(ValueError, match="expected one model, but found"):
        NodeForest.from_table(data.scan("forest_nodes"))
    with pytest.raises(ValueError, match="named retired"):
        data.forest("retired")
    monkeypatch.setattr(node_forest, "MAX_NODES", 100)
    with pytest.raises(ValueError, match="more than 100 rows"):
        data.forest()


def test_model_formats_overwrite_each_other_and_preserve_scores(
    spark, data, live, fitted, out
):
    df = data.usable_training_rows()
    for forest in (live, fitted, live):
        forest.save(spark, out)
        expected = collect_dicts(forest.score(df))
        assert_same_rows(load_forest(spark, out).score(df), expected)
        assert_same_rows(load_nodes(spark, out).score(df), expected)


def test_serves_spark_ml_model_trained_on_payload_field_names(spark, data, out):
    df = data.usable_training_rows().select("row_id", *PAYLOAD_FEATURE_TYPES, LABEL)
    assembler = VectorAssembler(
        inputCols=list(reversed(PAYLOAD_FEATURE_TYPES)), outputCol="features"
    )
    model = Pipeline(
        stages=[assembler, RandomForestClassifier(labelCol=LABEL, numTrees=3)]
    ).fit(df)
    model.write().overwrite().save(out)
    expected = collect_dicts(
        model.transform(df).select("row_id", F.col("prediction").cast("int"))
    )

    for load in (load_forest, load_nodes):
        assert_same_rows(
            load(spark, out)
            .score(data.usable_training_rows())
            .select("row_id", "prediction"),
            expected,
        )


def test_default_hyperparameters_and_seed_reproducibility(data, fitted):
    classifier = fitted.classifier
    df = data.usable_training_rows()

    assert (fitted.num_trees, fitted.num_classes, fitted.features) == (20, 4, FEATURES)
    assert (
        classifier.getMaxDepth(),
        classifier.getMaxBins(),
        classifier.getImpurity(),
    ) == (5, 32, "gini")
    assert fit_forest(df).importances == pytest.approx(fitted.importances)
    assert fit_forest(df, ForestSettings(seed=1)).importances != pytest.approx(
        fitted.importances
    )


def test_unseen_classes_have_zero_probability(spark):
    df = make_training_df(spark, [20.0, 40.0])
    scored = (
        fit_forest(df)
        .score(df)
        .select("probability_0", "probability_1", "probability_2", "probability_3")
    )

    assert scored.collect() == [(0, 1, 0, 0)] * 2
    with pytest.raises(ValueError, match="no usable rows"):
        fit_forest(df.limit(0))


def test_base_rate_and_feature_contributions_sum_to_probability(data, live):
    reasons = top_reasons(data.usable_training_rows(), live, count=len(FEATURES))
    totals = reasons.groupBy("row_id", "probability_3").sum("contribution").collect()
    base_rate = np.mean([root.shares[3] for root in live.roots])

    assert totals
    assert [base_rate + total for *_, total in totals] == pytest.approx(
        [row.probability_3 for row in totals]
    )


def test_recompute_node_counts_preserves_unreached_nodes(spark, tiny, out):
    refreshed, report = recompute_node_counts(
        make_training_df(spark, [20.0, 25.0], [1, 2]), tiny, "refreshed"
    )
    refreshed.save(spark, out)

    assert dict(report.select("node_id", "share_shift").collect()) == {
        10: 0.5,
        11: 0.5,
        12: None,
        5: 0.5,
    }
    assert load_nodes(spark, out).nodes == {
        node.node_id: (
            node if node.node_id == 12 else replace(node, class_counts=[0, 1, 1, 0])
        )
        for node in NODES
    }


def test_only_split_features_have_permutation_importance(spark, tiny):
    result = shuffled_accuracy(
        make_training_df(spark, [20.0, 40.0] * 1500, [1, 3] * 1500), tiny
    )
    importance = dict(result.select("column_name", "importance").collect())

    assert importance == dict.fromkeys(FEATURES, 0) | {
        "age": pytest.approx(0.5, abs=0.04)
    }


def test_permutation_importance_matches_numpy_reference(spark, medium_dir, live):
    rows = run_sql(medium_dir, USABLE_ROWS)
    features = np.array([[row[name] for name in FEATURES] for row in rows])
    labels = [row[LABEL] for row in rows]

    def predict_proba(node, values):
        if node.is_leaf:
            return np.array(node.shares)
        left, right = (
            predict_proba(live.nodes[child], values)
            for child in (node.left_id, node.right_id)
        )
        return np.where(values[:, [node.feature_slot]] <= node.threshold, left, right)

    def compute_accuracy(values):
        return np.mean(
            sum(predict_proba(root, values) for root in live.roots).argmax(axis=1)
            == labels
        )

    def permute_feature(feature_index, seed):
        values = features.copy()
        np.random.default_rng(seed).shuffle(values[:, feature_index])
        return values

    result = permutation_importance(spark, medium_dir).collect()
    assert [row.column_name for row in result] == list(FEATURES)
    assert {row.base_accuracy for row in result} == {compute_accuracy(features)}
    for feature_index, row in enumerate(result):
        expected = np.mean(
            [
                compute_accuracy(permute_feature(feature_index, seed))
                for seed in range(2)
            ]
        )
        assert row.shuffled_accuracy == pytest.approx(expected, abs=0.015)


def test_reports_handle_empty_training_data(spark, tiny):
    empty_df = make_training_df(spark, [])
    requests = make_training_df(spark, [None, 50.0]).withColumn(
        "request_id", F.lit("a")
    )

    assert set(
        column(population_stability_index(empty_df, requests.na.fill(0)), "psi")
    ) == {None}
    assert find_out_of_range_features(empty_df, requests).collect() == []
    assert compare_zero_and_median_imputation(empty_df, requests, tiny).collect() == [
        ("a", 1, 1, 0.25, 1, 0.25)
    ]
    assert set(column(shuffled_accuracy(empty_df, tiny), "importance")) == {None}


def test_correlation_is_null_only_for_constant_columns(spark):
    df = create_local_dataframe(
        spark,
        [(1e-9 * step, 1e12 - step, 0.1) for step in range(5)],
        "a double, b double, c double",
    )

    assert column(pairwise_correlations(df, "abc"), "correlation") == [
        pytest.approx(-1),
        None,
        None,
    ]
    assert pairwise_correlations(df.limit(1), "ab").collect() == [("a", "b", 1, None)]
