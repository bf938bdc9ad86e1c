"""Skew-aware aggregations and joins that use broadcasts to avoid shuffling all rows of a skewed key to one task.

Skewed keys are detected by sampling and affect only the execution plan, never the results. Their number is capped at
``MAX_HEAVY_KEYS``, which bounds the broadcast size. The input is scanned several times, so materialize it first.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditgrove.operators.groups import find_skewed_keys


def with_group_aggregates(
    df: DataFrame, key: str, skew_threshold: float = 0.5, /, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates to every row. The key must not be null.

    A key is skewed if its rows would fill the fraction ``skew_threshold`` of a shuffle partition.
    """
    is_skewed = F.col(key).isin(find_skewed_keys(df, key, skew_threshold))
    window = Window.partitionBy(key)
    non_skewed_df = df.where(~is_skewed).withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )
    skewed_df = df.where(is_skewed)
    skewed_aggregates = skewed_df.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return non_skewed_df.unionByName(
        skewed_df.join(F.broadcast(skewed_aggregates), key)
    )


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join with a lookup table that has at most one row per key. The join key must not be null."""
    is_skewed = F.col(key).isin(find_skewed_keys(df, key))
    non_skewed_df = df.where(~is_skewed).join(lookup_df, key, how)
    return non_skewed_df.unionByName(
        df.where(is_skewed).join(F.broadcast(lookup_df.where(is_skewed)), key, how)
    )
