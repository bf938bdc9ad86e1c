"""Monitoring for feature drift and training-serving skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditgrove.functions.numbers import (
    double_array,
    double_array_sql,
    missing_count,
    present_value,
    sum_sql,
)
from creditgrove.models.base import Forest
from creditgrove.operators.columns import block_filter_pushdown, column_name_at
from creditgrove.operators.modes import fill_missing
from creditgrove.operators.quantiles import quantiles
from creditgrove.operators.requests import zero_fill
from creditgrove.schema import FEATURES

DRIFT_BINS = 10

# Lower bound on bin fractions, since an empty bin would make the population stability index infinite.
MIN_BIN_FRACTION = 0.0001


def population_stability_index(
    train_df: DataFrame,
    serving_df: DataFrame,
    by: Sequence[str] = (),
    names: Sequence[str] = FEATURES,
) -> DataFrame:
    """Compute the population stability index ``psi`` of serving data against training data, per group and column.

    Bin edges are the exact training deciles. The index is null if there are no training rows. Missing values are
    excluded from both the index and ``message_count``, and a column with only missing values produces no row.
    """
    deciles = quantiles(train_df, names, [i / DRIFT_BINS for i in range(1, DRIFT_BINS)])
    # Duplicate edges need no special handling: the bins between them are empty in both datasets and contribute zero.
    bin_edges = zip(
        *(
            column_deciles or [0.0] * (DRIFT_BINS - 1)
            for column_deciles in deciles.values()
        )
    )
    bin_no = F.expr(
        sum_sql(
            [
                f"int(value > get({double_array_sql(edges)}, slot))"
                for edges in bin_edges
            ]
        )
    ).alias("bin_no")

    def build_histograms(df: DataFrame, name: str, *group_cols: str) -> DataFrame:
        values_df = df.select(
            *group_cols,
            F.posexplode(F.array(*map(present_value, names))).alias("slot", "value"),
        )
        counts_df = (
            values_df.where("value IS NOT NULL")
            .groupBy(*group_cols, "slot", bin_no)
            .count()
        )
        bin_counts = (
            F.expr(f"sum(IF(bin_no = {bin_index}, count, 0))")
            for bin_index in range(DRIFT_BINS)
        )
        return counts_df.groupBy(*group_cols, "slot").agg(
            F.sum("count").alias(f"{name}_rows"), F.array(*bin_counts).alias(name)
        )

    def compute_psi_term(serving_count: Column, train_count: Column) -> Column:
        actual = F.greatest(
            serving_count / F.col("served_rows"), F.lit(MIN_BIN_FRACTION)
        )
        expected = F.greatest(
            train_count / F.col("trained_rows"), F.lit(MIN_BIN_FRACTION)
        )
        return (actual - expected) * F.ln(actual / expected)

    # The training histograms have one row per column, so they are safe to broadcast.
    joined_df = build_histograms(serving_df, "served", *by).join(
        F.broadcast(build_histograms(train_df, "trained")), "slot", "left"
    )
    psi = F.aggregate(
        F.zip_with("served", "trained", compute_psi_term),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return joined_df.select(
        *by,
        column_name_at(names),
        F.col("served_rows").alias("message_count"),
        psi.alias("psi"),
    )


def find_out_of_range_features(
    train_df: DataFrame, requests_df: DataFrame
) -> DataFrame:
    """Return one row per request and feature whose value is outside the training range. Missing values are skipped."""
    values = [present_value(name) for name in FEATURES]
    min_values, max_values = train_df.select(
        F.array(*map(F.min, values)), F.array(*map(F.max, values))
    ).first()

    def lookup_bound(bounds: Sequence[float | None]) -> Column:
        return (
            F.lit(None).cast("double")
            if None in bounds
            else F.get(double_array(bounds), "slot")
        )

    exploded_features = F.posexplode(F.array(*values)).alias("slot", "feature_value")
    return (
        requests_df.select("request_id", exploded_features)
        .withColumns(
            {
                "train_min": lookup_bound(min_values),
                "train_max": lookup_bound(max_values),
            }
        )
        .where("feature_value < train_min OR feature_value > train_max")
        .select(
            "request_id",
            column_name_at(FEATURES),
            "feature_value",
            "train_min",
            "train_max",
        )
    )


def compare_zero_and_median_imputation(
    train_df: DataFrame, requests_df: DataFrame, forest: Forest
) -> DataFrame:
    """Score each request with missing features twice: imputed with zeros and with the exact training medians."""
    medians = {
        name: values[0] if values else 0.0
        for name, values in quantiles(train_df, FEATURES, [0.5]).items()
    }
    missing_counts_df = requests_df.select(
        "request_id",
        missing_count(FEATURES).alias("missing_count"),
        F.struct(*(present_value(name).alias(name) for name in FEATURES)).alias(
            "as_read"
        ),
    )
    incomplete_df = block_filter_pushdown(missing_counts_df, ["missing_count"]).where(
        "missing_count > 0"
    )

    def score_with_prefix(imputed_df: DataFrame, prefix: str) -> DataFrame:
        renames = {name: f"{prefix}_{name}" for name in ("prediction", "probability_3")}
        passthrough_cols = [name for name in imputed_df.columns if name not in FEATURES]
        return (
            forest.score(imputed_df)
            .select(*passthrough_cols, *renames)
            .withColumnsRenamed(renames)
        )

    zero_scores_df = score_with_prefix(
        zero_fill(incomplete_df.select("*", "as_read.*")), "zero"
    )
    return score_with_prefix(
        fill_missing(zero_scores_df.select("*", "as_read.*"), medians), "median"
    ).drop("as_read")
