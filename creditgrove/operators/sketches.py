"""Approximate statistics from mergeable sketches whose size does not grow with the data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditgrove.functions.numbers import present_value
from creditgrove.operators.columns import unpivot_structs
from creditgrove.operators.outliers import FENCE_FACTOR

QUARTILE_COLUMNS = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# A KLL sketch of this size estimates ranks with a standard error of about 0.1%, and is exact for up to 1,000 values.
KLL_SIZE = 1000

# 2**14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# This many counters per candidate keep a frequent-item sketch's error below a fifth of the frequency threshold.
TRACKED_PER_CANDIDATE = 10

# Merge sketches in two stages, so that no single task has to merge the output of a million scan tasks.
TASKS_PER_MERGE = 1000


def sketch_quantiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``value_count`` and a KLL ``sketch`` per group and column. Supports streaming input.

    Columns are aggregated in wide format, because Spark falls back to sort-based aggregation at 128 groups per task.
    """
    values_df = df.select(*by, *(present_value(name).alias(name) for name in columns))
    sketch_exprs = (
        f"struct(count(`{name}`) AS value_count, kll_sketch_agg_double(`{name}`, {KLL_SIZE}) AS sketch) AS `{name}`"
        for name in columns
    )
    return unpivot_structs(values_df.groupBy(*by).agg(*map(F.expr, sketch_exprs)), by)


def extract_quartiles(sketches_df: DataFrame) -> DataFrame:
    """Replace each ``sketch`` with the estimates ``q1`` to ``q3``, which are always observed values."""
    quartiles = {
        name: F.when(
            F.col("value_count") > 0,
            F.kll_sketch_get_quantile_double("sketch", F.lit(probability)),
        )
        for name, probability in QUARTILE_COLUMNS.items()
    }
    return sketches_df.withColumns(quartiles).drop("sketch")


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact value count and approximate quartiles per group and column in one scan."""
    return extract_quartiles(_build_merged_sketches(df, columns, by))


def cumulative_quartiles(
    df: DataFrame, columns: Sequence[str], period: str
) -> DataFrame:
    """Compute ``approx_quartiles`` cumulatively, so that each period includes all earlier periods.

    Each row is added to only one sketch; the running window merges the sketches, one per period and column.
    """
    running_window = Window.partitionBy("column_name").orderBy(period)
    per_period_df = _build_merged_sketches(
        df.where(F.col(period).isNotNull()), columns, [period]
    )
    return extract_quartiles(
        per_period_df.withColumns(
            {
                name: agg.over(running_window)
                for name, agg in _merge_aggregations().items()
            }
        )
    )


def quartiles_to_fences(
    quartiles_df: DataFrame, factor: float = FENCE_FACTOR
) -> DataFrame:
    """Add IQR outlier fences to a table of quartiles and drop the median."""
    margin = (F.col("q3") - F.col("q1")) * factor
    return quartiles_df.drop("q2").withColumns(
        {"lower_fence": F.col("q1") - margin, "upper_fence": F.col("q3") + margin}
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact count and approximate distinct count, excluding null and NaN."""

    def hash_column(name: str, dtype: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0. Hashing supports any type, and empty strings, which the sketch would skip.
        value = present_value(name) + 0 if dtype in ("float", "double") else F.col(name)
        return F.when(value.isNotNull(), F.xxhash64(value)).alias(name)

    hashed_df = _with_merge_group(
        _append_null_row(
            df.select(*(hash_column(name, dtype) for name, dtype in df.dtypes))
        )
    )
    sketch_exprs = (
        f"struct(count(`{name}`) AS filled_rows, hll_sketch_agg(`{name}`, {HLL_REGISTER_BITS}) AS sketch) AS `{name}`"
        for name in df.columns
    )
    return (
        unpivot_structs(
            hashed_df.groupBy("_lane").agg(*map(F.expr, sketch_exprs)), ["_lane"]
        )
        .groupBy("column_name")
        .agg(
            F.sum("filled_rows").alias("filled_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return each column's values with a relative frequency of at least ``share``, as strings, with their row counts.

    The first scan builds frequent-item sketches with an error well below that threshold. They yield 2 / share
    candidates per column, guaranteed to include every frequent value. Only the candidates are broadcast and counted in
    the second scan, which avoids a large shuffle on high-cardinality columns.
    """
    strings_df = df.selectExpr(*(f"string(`{name}`) AS `{name}`" for name in columns))
    num_candidates = math.ceil(2 / share)
    max_tracked = TRACKED_PER_CANDIDATE * num_candidates
    sketch_exprs = (
        F.expr(f"approx_top_k_accumulate(`{name}`, {max_tracked}) AS `{name}`")
        for name in columns
    )
    candidates_df = (
        _with_merge_group(strings_df)
        .groupBy("_lane")
        .agg(*sketch_exprs)
        .unpivot("_lane", None, "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {num_candidates}) AS top"
            )
        )
        .select("column_name", F.explode("top.item").alias("value"))
    )
    return (
        strings_df.unpivot([], None, "column_name", "value")
        .join(F.broadcast(candidates_df), ["column_name", "value"], "left_semi")
        .groupBy("column_name", F.col("value").alias("frequent_value"))
        .agg(F.count("*").alias("count_estimate"))
        .where(F.col("count_estimate") / max(df.count(), 1) >= share)
    )


def _build_merged_sketches(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    values_df = df.select(*by, *columns)
    partial_df = sketch_quantiles(
        _with_merge_group(values_df if by else _append_null_row(values_df)),
        columns,
        [*by, "_lane"],
    )
    return partial_df.groupBy(*by, "column_name").agg(
        *(agg.alias(name) for name, agg in _merge_aggregations().items())
    )


def _merge_aggregations() -> dict[str, Column]:
    return {
        "value_count": F.sum("value_count"),
        "sketch": F.kll_merge_agg_double("sketch", KLL_SIZE),
    }


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_lane", F.floor(F.spark_partition_id() / TASKS_PER_MERGE))


def _append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, which sketches ignore, so that empty input still produces a result for each column."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).drop("id"), allowMissingColumns=True
    )
