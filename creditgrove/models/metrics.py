"""Model evaluation metrics for scored, labelled rows, computed per ``model_name``."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditgrove.execution import create_local_dataframe
from creditgrove.functions.categories import lookup
from creditgrove.functions.numbers import safe_divide
from creditgrove.models.base import SCORE_COLUMNS, Forest
from creditgrove.operators.ordering import with_preceding_sums
from creditgrove.schema import CLASSES, KNOWN_CLASSES, LABEL, POOR
from creditgrove.sources.scratch import materialize

PROBABILITY_SCALE = 10**9
LEVELS_PER_BAND = 10**6
CALIBRATION_BINS = 10
DECILES = 10


def score_with_forests(df: DataFrame, forests: Iterable[Forest]) -> DataFrame:
    """Return one row per input row and forest, with ``model_name`` and scores, in a single scan of the input."""
    scored_df = df
    for index, forest in enumerate(forests):
        scores = F.struct("model_name", *SCORE_COLUMNS).alias(f"_scores{index}")
        scored_df = forest.score(scored_df).select(*scored_df.columns, scores)
    return scored_df.select(
        *df.columns, F.inline(F.array(*scored_df.columns[len(df.columns) :]))
    )


def quantize_probability(probability: Column) -> Column:
    """Quantize a probability to an integer so that floating-point summation order cannot affect ties."""
    return F.floor(probability * PROBABILITY_SCALE + 0.5)


def is_correct() -> Column:
    """Return whether the prediction equals the label, or null if the label is missing."""
    return F.col("prediction") == F.col(LABEL)


def accuracy_by(scored_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute the total, labelled and correctly predicted row counts and the ``accuracy`` per group."""
    counts_df = scored_df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"),
        F.count(LABEL).alias("labelled_count"),
        F.count_if(is_correct()).alias("correct_count"),
    )
    return counts_df.withColumn(
        "accuracy", safe_divide("correct_count", "labelled_count")
    )


def accuracy(scored_df: DataFrame) -> tuple[int, float | None]:
    """Return the labelled row count and the accuracy, which is None if no rows are labelled."""
    result = accuracy_by(scored_df).first()
    return result.labelled_count, result.accuracy


def confusion_counts(scored_df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Compute each model's confusion matrix, including empty cells, as counts and as fractions of each label."""
    keys = ["model_name", "label", "prediction"]
    grid = product(model_names, CLASSES, CLASSES)
    grid_df = create_local_dataframe(
        scored_df.sparkSession, grid, "model_name string, label int, prediction int"
    )
    counts_df = (
        scored_df.withColumn("label", F.col(LABEL))
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
    )
    label_total = F.sum("row_count").over(Window.partitionBy("model_name", "label"))
    return (
        grid_df.join(counts_df, keys, "left")
        .na.fill(0)
        .withColumn("label_share", safe_divide("row_count", label_total))
    )


def per_class_metrics(scored_df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Compute one-vs-rest precision, recall, F1 and exact ROC AUC for each class.

    Rows are counted per quantized probability level, and a cumulative sum gives the number of negatives ranked below
    each positive, avoiding pairwise comparisons. The sum runs first within bands of at most a million levels and then
    across the thousand bands, so window partitions stay bounded as the data grows.
    """
    curve_keys = ["model_name", "class_code"]
    count_conditions = {
        "positives": F.col("positive"),
        "negatives": ~F.col("positive"),
        "predicted": F.col("predicted"),
        "hits": F.col("positive") & F.col("predicted"),
    }

    def aggregate_counts(
        counts_df: DataFrame, keys: list[str], order_col: str
    ) -> DataFrame:
        preceding_window = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        negatives_below = F.zeroifnull(F.sum("negatives").over(preceding_window))
        ranked_df = counts_df.withColumn(
            "wins", F.col("wins") + F.col("positives").cast("double") * negatives_below
        )
        return ranked_df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in (*count_conditions, "wins"))
        )

    levels_df = (
        _expand_one_vs_rest(scored_df)
        .groupBy(*curve_keys, quantize_probability(F.col("probability")).alias("level"))
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .selectExpr(
            "*",
            f"level DIV {LEVELS_PER_BAND} AS band",
            "positives * (negatives / 2) AS wins",
        )
    )
    # Add an empty band per model and class so that each has an output row even if nothing was scored.
    curves_df = create_local_dataframe(
        scored_df.sparkSession,
        product(model_names, KNOWN_CLASSES),
        "model_name string, class_code int",
    )
    bands_df = aggregate_counts(levels_df, [*curve_keys, "band"], "level").unionByName(
        curves_df.coalesce(1), allowMissingColumns=True
    )
    return aggregate_counts(bands_df, curve_keys, "band").select(
        *curve_keys,
        F.zeroifnull("positives").alias("labelled_rows"),
        F.zeroifnull("predicted").alias("predicted_rows"),
        safe_divide("hits", "predicted").alias("precision_score"),
        safe_divide("hits", "positives").alias("recall_score"),
        safe_divide(2 * F.col("hits"), F.col("predicted") + F.col("positives")).alias(
            "f1_score"
        ),
        safe_divide(
            "wins", F.col("positives").cast("double") * F.col("negatives")
        ).alias("auc"),
    )


def calibration(scored_df: DataFrame) -> DataFrame:
    """Compute the mean predicted probability and observed frequency per class in ten equal-width probability bins."""
    raw_bin = F.floor(
        quantize_probability(F.col("probability"))
        * CALIBRATION_BINS
        / PROBABILITY_SCALE
    )
    bin_no = F.least(raw_bin, F.lit(CALIBRATION_BINS - 1)).cast("int").alias("bin_no")
    return (
        _expand_one_vs_rest(scored_df)
        .groupBy("model_name", "class_code", bin_no)
        .agg(
            F.count("*").alias("row_count"),
            F.avg("probability").alias("mean_probability"),
            F.avg(F.col("positive").cast("double")).alias("observed_share"),
        )
    )


def decile_gains(scored_df: DataFrame, tie_breaker: str = "row_id") -> DataFrame:
    """Compute cumulative gains over exact deciles, ranked by descending probability of the Poor class."""
    risks_df = scored_df.select(
        "model_name",
        tie_breaker,
        "probability_3",
        (-quantize_probability(F.col("probability_3"))).alias("safety"),
        (F.col(LABEL) == POOR).alias("poor"),
    )
    risks_df = materialize(risks_df, "risks")
    rows_per_model = dict(risks_df.groupBy("model_name").count().collect())
    ranked_df = with_preceding_sums(
        risks_df, "model_name", ["safety", tie_breaker], {"riskier": F.lit(1)}
    )
    deciles_df = (
        ranked_df.withColumn("total", lookup(F.col("model_name"), rows_per_model))
        .groupBy(
            "model_name", F.expr(f"int({DECILES} * riskier DIV total + 1) AS decile")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("poor").alias("poor_rows"),
            F.min("probability_3").alias("min_probability"),
        )
    )

    def capture_rate(count: Column) -> Column:
        model_window = Window.partitionBy("model_name")
        return safe_divide(
            F.sum(count).over(model_window.orderBy("decile")),
            F.sum(count).over(model_window),
        )

    poor_count = F.col("poor_rows")
    return deciles_df.withColumns(
        {
            "poor_captured": capture_rate(poor_count),
            "others_captured": capture_rate(F.col("row_count") - poor_count),
        }
    )


def group_fairness(
    scored_df: DataFrame, group_codes: Mapping[str, Column]
) -> DataFrame:
    """Compute per-group fairness metrics for the Poor class. ``group_codes`` maps attributes to integer group codes.

    ``pass_rate`` is the fraction not predicted Poor, and ``impact_ratio`` divides it by that of all other rows.
    """
    code_map = F.create_map(
        *(
            expr
            for name, code in group_codes.items()
            for expr in (F.lit(name), code.cast("int"))
        )
    )
    passed = F.col("prediction") != POOR
    is_poor = F.col(LABEL) == POOR
    counts_df = (
        scored_df.select(
            "model_name",
            "prediction",
            LABEL,
            F.explode(code_map).alias("attribute", "group_code"),
        )
        .groupBy("model_name", "attribute", "group_code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(passed).alias("passed"),
            F.count_if(is_poor).alias("poor"),
            F.count_if(~passed & ~is_poor).alias("false_poor"),
            F.count_if(passed & is_poor).alias("missed_poor"),
        )
    )

    def sum_other_groups(name: str) -> Column:
        return F.sum(name).over(Window.partitionBy("model_name", "attribute")) - F.col(
            name
        )

    pass_rate = safe_divide("passed", "row_count")
    return counts_df.select(
        "model_name",
        "attribute",
        "group_code",
        "row_count",
        pass_rate.alias("pass_rate"),
        safe_divide(
            pass_rate,
            safe_divide(sum_other_groups("passed"), sum_other_groups("row_count")),
        ).alias("impact_ratio"),
        safe_divide("false_poor", F.col("row_count") - F.col("poor")).alias(
            "false_poor_rate"
        ),
        safe_divide("missed_poor", "poor").alias("missed_poor_rate"),
    )


def prediction_shifts(
    df: DataFrame, live_model: Forest, candidate_model: Forest
) -> DataFrame:
    """Count rows per (live, candidate) prediction pair, with mean and max absolute differences in Poor probability."""
    live_df = live_model.score(df).withColumnsRenamed(
        {"prediction": "live_prediction", "probability_3": "live_risk"}
    )
    abs_diff = F.abs(F.col("probability_3") - F.col("live_risk"))
    pairs_df = (
        candidate_model.score(live_df)
        .groupBy("live_prediction", F.col("prediction").alias("candidate_prediction"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(abs_diff).alias("mean_gap"),
            F.max(abs_diff).alias("max_gap"),
        )
    )
    row_share = safe_divide("row_count", F.lit(df.count())).alias("row_share")
    return pairs_df.select(
        "live_prediction",
        "candidate_prediction",
        "row_count",
        row_share,
        "mean_gap",
        "max_gap",
    )


def _expand_one_vs_rest(scored_df: DataFrame) -> DataFrame:
    """Expand each row into one row per known class, with the class probability and label and prediction flags."""
    stack_args = ", ".join(f"{code}, probability_{code}" for code in KNOWN_CLASSES)
    stacked_df = scored_df.selectExpr(
        "*", f"stack({len(KNOWN_CLASSES)}, {stack_args}) AS (class_code, probability)"
    )
    code = F.col("class_code")
    return stacked_df.withColumns(
        {"positive": F.col(LABEL) == code, "predicted": F.col("prediction") == code}
    )
