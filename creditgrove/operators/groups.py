"""Skew-tolerant deduplication and joins, and detection of skewed keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditgrove.session import get_shuffle_partitions

MAX_HEAVY_KEYS = 10_000
SALT_BUCKETS_PER_TASK = 4

# A key is considered skewed if it occurs at least this often in the sample. The sample size scales with this threshold.
HEAVY_KEY_SAMPLE_HITS = 50


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key in ascending order (nulls first), with any additional per-key aggregates.

    Uses an aggregation instead of a window, so each task reduces a key to one row before the shuffle.
    """
    return _deduplicate_by_key(df, keys, order, F.max_by, aggregates)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key. See ``latest_per_key`` for ordering and aggregates."""
    return _deduplicate_by_key(df, keys, order, F.min_by, aggregates)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable,
    aggregates: Sequence[Column],
) -> DataFrame:
    row_struct = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(row_struct, F.struct(*order)).alias("_row"), *aggregates
    )
    return deduplicated.select(*keys, "_row.*", *deduplicated.columns[len(keys) + 1 :])


def find_skewed_keys(df: DataFrame, key: str, partition_fraction: float = 0.5) -> list:
    """Return the non-null keys that would occupy roughly ``partition_fraction`` of a shuffle partition or more.

    The keys are estimated from a bounded sample. Use them to choose how rows are processed, never which rows.
    """
    sample_size = HEAVY_KEY_SAMPLE_HITS * min(
        get_shuffle_partitions(df.sparkSession) / partition_fraction, MAX_HEAVY_KEYS
    )
    sample = (
        df.select(key)
        .sample(min(sample_size / max(df.count(), 1), 1.0), seed=0)
        .dropna()
    )
    counts = sample.groupBy(key).count().where(F.col("count") >= HEAVY_KEY_SAMPLE_HITS)
    return [row[key] for row in counts.orderBy(F.desc("count")).take(MAX_HEAVY_KEYS)]


def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames, salting keys that are skewed on either side to spread them across tasks.

    The salt buckets form a grid. Each left record is hashed to a grid row and replicated across it, and each right
    record to a grid column, so every pair matches exactly once. If a key is skewed on only one side, that side is
    never replicated.
    """
    num_buckets = SALT_BUCKETS_PER_TASK * get_shuffle_partitions(left.sparkSession)
    left_skewed, right_skewed = (
        F.col(key).isin(find_skewed_keys(side, key)) for side in (left, right)
    )
    when_both_skewed = F.when(left_skewed & right_skewed, math.isqrt(num_buckets))
    grid_rows, grid_cols = (
        when_both_skewed.when(is_skewed, num_buckets).otherwise(1)
        for is_skewed in (left_skewed, right_skewed)
    )

    def add_salt(
        df: DataFrame,
        salt_column: str,
        num_salts: Column,
        replica_column: str,
        num_replicas: Column,
    ) -> DataFrame:
        salted = df.withColumn(
            salt_column, F.pmod(F.xxhash64(*df.columns), num_salts).cast("int")
        )
        return salted.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), num_replicas - 1))
        )

    sides = add_salt(left, "_line", grid_rows, "_column", grid_cols), add_salt(
        right, "_column", grid_cols, "_line", grid_rows
    )
    return sides[0].join(sides[1], [key, "_line", "_column"]).drop("_line", "_column")
