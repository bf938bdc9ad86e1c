"""Model selection experiments: tree depth, feature elimination, class weights, cleaning and a linear baseline."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import chain
from statistics import fmean
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditgrove.execution import cached, create_local_dataframe, map_concurrently
from creditgrove.functions.categories import lookup
from creditgrove.models.features import (
    feature_vector,
    split_train_test,
    filter_usable_rows,
)
from creditgrove.models.fitted_forest import (
    DEFAULT_FOREST_SETTINGS,
    FittedForest,
    ForestSettings,
    fit_forest,
)
from creditgrove.models.metrics import accuracy
from creditgrove.operators.cleaning import (
    DEFAULT_OPTIONS,
    CleaningOptions,
    clean_records,
)
from creditgrove.operators.encoding import CodeBook, encode_serving_features
from creditgrove.schema import FEATURES, GOOD, KNOWN_CLASSES, LABEL


class _Trial(NamedTuple):
    max_depth: int
    fold: int
    train_rows: int
    test_rows: int
    accuracy: float | None


def cross_validate_depth(
    df: DataFrame,
    depths: Sequence[int] = (3, 5, 8),
    num_folds: int = 3,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> tuple[FittedForest, DataFrame]:
    """Cross-validate each depth, and return the best model refitted on all rows along with the trial results.

    Folds are assigned by ``row_id``. The depth with the highest mean accuracy is chosen; ties go to the smallest.
    """
    fold_id = F.pmod("row_id", F.lit(num_folds))

    def evaluate_fold(fold: int) -> list[_Trial]:
        test_df = df.where(fold_id == fold)
        with cached(df.where(fold_id != fold).select(*FEATURES, LABEL)) as train_df:
            train_count = train_df.count()
            forests = {
                depth: fit_forest(train_df, replace(settings, max_depth=depth))
                for depth in depths
            }
        return [
            _Trial(depth, fold, train_count, *accuracy(forest.score(test_df)))
            for depth, forest in forests.items()
        ]

    trials = sorted(
        chain.from_iterable(
            map_concurrently(df.sparkSession, evaluate_fold, range(num_folds))
        )
    )
    best_depth = max(
        sorted(depths),
        key=lambda depth: fmean(
            t.accuracy or 0 for t in trials if t.max_depth == depth
        ),
    )
    trials_df = create_local_dataframe(
        df.sparkSession,
        ((*trial, trial.max_depth == best_depth) for trial in trials),
        "max_depth int, fold int, train_rows bigint, test_rows bigint, accuracy double, chosen boolean",
    )
    return fit_forest(df, replace(settings, max_depth=best_depth)), trials_df


def eliminate_features(
    train_df: DataFrame,
    test_df: DataFrame,
    step: int = 5,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Run recursive feature elimination until at most ``step`` features remain.

    Each round fits and evaluates a forest, then drops the ``step`` least important features. On ties, the feature
    with the higher index is dropped first.
    """
    features, results = list(FEATURES), []
    for round_no in range(1, math.ceil(len(features) / step) + 1):
        forest = fit_forest(train_df, settings, features)
        _, test_accuracy = accuracy(forest.score(test_df))
        importances = forest.importances
        dropped = (
            sorted(reversed(features), key=importances.get)[:step]
            if len(features) > step
            else []
        )
        results += [
            (round_no, name, importances[name], name in dropped, test_accuracy)
            for name in features
        ]
        features = [name for name in features if name not in dropped]
    schema = "round_no int, column_name string, importance double, dropped boolean, accuracy double"
    return create_local_dataframe(train_df.sparkSession, results, schema)


def balanced_class_weight(train_df: DataFrame) -> Column:
    """Return sample weights giving each known class a third of the total; null for classes not in ``train_df``."""
    class_counts = dict(
        train_df.where(F.col(LABEL).isin(*KNOWN_CLASSES))
        .groupBy(LABEL)
        .count()
        .collect()
    )
    weights = {
        label: sum(class_counts.values()) / (len(KNOWN_CLASSES) * count)
        for label, count in class_counts.items()
    }
    return lookup(F.col(LABEL), weights).cast("double")


def fit_and_score_logistic(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit a multinomial logistic regression over the known classes, and add its scores to the test rows."""
    vector = array_to_vector(feature_vector())
    # Reindex classes from 0 so that the model assigns no probability to the unknown class. Light regularisation
    # keeps the coefficients finite on separable data.
    classifier = LogisticRegression(family="multinomial", regParam=1e-3, tol=1e-4)
    model = classifier.fit(
        train_df.select(vector.alias("features"), (F.col(LABEL) - GOOD).alias("label"))
    )
    probabilities = vector_to_array(F.col("probability"))
    return model.transform(test_df.withColumn("features", vector)).select(
        *test_df.columns,
        *(
            F.zeroifnull(F.get(probabilities, code - GOOD)).alias(f"probability_{code}")
            for code in KNOWN_CLASSES
        ),
        (F.col("prediction").cast("int") + GOOD).alias("prediction"),
    )


def score_unseen_records(
    train_df: DataFrame,
    test_df: DataFrame,
    codebook: CodeBook,
    options: CleaningOptions = DEFAULT_OPTIONS,
) -> tuple[int, DataFrame]:
    """Clean and fit on raw training records, then score the labelled test records without cleaning, as in serving.

    Returns the training row count and the scored test records.
    """
    cleaned_df, _ = clean_records(train_df, options, codebook)
    with cached(filter_usable_rows(cleaned_df).select(*FEATURES, LABEL)) as usable_df:
        train_count = usable_df.count()
        forest = fit_forest(usable_df)
    labelled_df = test_df.where(codebook.is_listed("credit_score"))
    serving_df = encode_serving_features(
        labelled_df,
        codebook,
        ["record_id", "report_month"],
        not options.full_history_months,
    )
    return train_count, forest.score(serving_df)


def compare_cleaning(
    raw_df: DataFrame, codebook: CodeBook, variants: Mapping[str, CleaningOptions]
) -> DataFrame:
    """Train a forest per cleaning variant and report its accuracy on the same held-out raw records."""
    train_df, test_df = split_train_test(raw_df, "record_id")

    def evaluate_variant(variant: str) -> tuple:
        train_count, scored_df = score_unseen_records(
            train_df, test_df, codebook, variants[variant]
        )
        return variant, train_count, *accuracy(scored_df)

    schema = "variant string, train_rows bigint, test_rows bigint, accuracy double"
    return create_local_dataframe(
        raw_df.sparkSession,
        map_concurrently(raw_df.sparkSession, evaluate_variant, variants),
        schema,
    )
