"""Exact or approximate quantiles for multiple columns, without sorting or collecting their values.

Each pass builds a histogram whose buckets get geometrically narrower around the current estimates. The counts show
which bucket contains a target rank, and the next estimate is interpolated within it, until a bucket's minimum or
maximum has that rank. This usually converges in two to four passes, regardless of row count.

Each pass is one hash aggregation with map-side combining. Its size is bounded by the range of a double, not by the
row count, and its result does not depend on partitioning, so reruns return the same values.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditgrove.functions.numbers import double_array, present_value

# Buckets per factor of e in the distance from an estimate. Each pass reduces the error by roughly this factor.
BUCKETS_PER_FOLD = 32

# Far more than any search needs, unless its input changes between passes.
MAX_PASSES = 500


class QuantileSearch:
    """State of the iterative quantile search for one column.

    The quantile of probability p is the value at ascending rank ceil(p * n) of the n values that are neither null
    nor NaN. Any value whose rank is within ``relative_error * n`` of the target rank is accepted.

    Attributes:
        values: The current estimates, or None if the column has no values.
        count: The number of values in the last pass.
        found: Whether the search converged on the last pass.
    """

    def __init__(
        self, probabilities: Sequence[float], relative_error: float = 0.0
    ) -> None:
        self.probabilities = [
            Fraction(p).limit_denominator(10**9) for p in probabilities
        ]
        self.relative_error = relative_error
        self.values: list[float] | None = None
        self.count = 0
        self.found = False
        self._passes = 0

    def pivots(self) -> list[float]:
        """Return the points around which the next pass uses its narrowest buckets, one per probability."""
        estimates = self.values or [0.0] * len(self.probabilities)
        return sorted(
            estimate if math.isfinite(estimate) else 0.0 for estimate in estimates
        )

    def update(
        self, bucket_mins: np.ndarray, bucket_maxes: np.ndarray, counts: np.ndarray
    ) -> None:
        """Refine the estimates from one pass's buckets, sorted ascending. Estimates within tolerance are unchanged."""
        self._passes += 1
        if self._passes > MAX_PASSES:
            raise RuntimeError(
                "the quantiles do not settle; store the rows first if they are not deterministic"
            )
        total = self.count = int(counts.sum())
        if total == 0:
            self.values, self.found = None, True
            return
        # Only bucket endpoints have known ranks. If min equals max, that value spans all of the bucket's ranks.
        last_ranks = counts.cumsum()
        first_ranks = last_ranks - counts + 1
        is_constant = bucket_mins == bucket_maxes
        endpoints = np.concatenate([bucket_mins, bucket_maxes])
        endpoint_min_ranks = np.concatenate(
            [first_ranks, np.where(is_constant, first_ranks, last_ranks)]
        )
        endpoint_max_ranks = np.concatenate(
            [np.where(is_constant, last_ranks, first_ranks), last_ranks]
        )

        values, self.found = [], True
        for probability, estimate in zip(
            self.probabilities, self.values or [math.nan] * len(self.probabilities)
        ):
            target_rank = max(math.ceil(probability * total), 1)
            rank_errors = np.maximum(
                endpoint_min_ranks - target_rank, target_rank - endpoint_max_ranks
            )
            within_tolerance = endpoints[rank_errors <= self.relative_error * total]
            if estimate in within_tolerance:
                values.append(estimate)
            elif within_tolerance.size:
                values.append(float(endpoints[rank_errors.argmin()]))
            else:
                bucket = last_ranks.searchsorted(target_rank)
                fraction = (target_rank - first_ranks[bucket]) / (counts[bucket] - 1)
                values.append(
                    float(
                        bucket_mins[bucket] * (1 - fraction)
                        + bucket_maxes[bucket] * fraction
                    )
                )
                self.found = False
        self.values = values


def refine(
    df: DataFrame,
    searches: Mapping[str, QuantileSearch],
    slot_range: tuple[str, str] | None = None,
) -> None:
    """Run one pass for all searches, which are keyed by column name and must use the same probabilities.

    ``slot_range`` holds SQL expressions for the zero-based indexes of the first and last search a row contributes to.
    """
    values = F.array(*map(present_value, searches))
    first_slot = F.lit(0)
    if slot_range:
        first_slot, last_slot = map(F.expr, slot_range)
        values = F.slice(
            values, first_slot + 1, F.greatest(last_slot - first_slot + 1, F.lit(0))
        )
    exploded_df = df.select("*", F.posexplode(values).alias("_place", "_value"))
    values_df = exploded_df.withColumn("_slot", first_slot + F.col("_place"))
    distance = F.col("_value") - F.col("_pivot")
    buckets = (
        values_df.where("_value IS NOT NULL")
        .withColumn(
            "_pivot", _nearest_pivot([search.pivots() for search in searches.values()])
        )
        .groupBy(
            "_slot",
            "_pivot",
            F.signum(distance),
            F.floor(F.ln(F.abs(distance)) * BUCKETS_PER_FOLD),
        )
        .agg(
            F.min("_value").alias("low"),
            F.max("_value").alias("high"),
            F.count("*").alias("count"),
        )
        .select("_slot", "low", "high", "count")
        .toArrow()
        .sort_by("low")
    )
    bucket_slots, bucket_mins, bucket_maxes, counts = (
        column.to_numpy() for column in buckets.columns
    )
    for slot, search in enumerate(searches.values()):
        mask = bucket_slots == slot
        search.update(bucket_mins[mask], bucket_maxes[mask], counts[mask])


def complete(df: DataFrame, searches: Mapping[str, QuantileSearch]) -> None:
    """Run passes over ``df`` for the pending searches until all have converged."""
    while pending := {
        name: search for name, search in searches.items() if not search.found
    }:
        refine(df, pending)


def quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    relative_error: float = 0.0,
) -> dict[str, list[float] | None]:
    """Return each column's quantiles as observed values, or None for a column with no values."""
    searches = {name: QuantileSearch(probabilities, relative_error) for name in columns}
    complete(df, searches)
    return {name: search.values for name, search in searches.items()}


def _nearest_pivot(pivots_by_slot: Sequence[Sequence[float]]) -> Column:
    pivots = np.array(pivots_by_slot).T

    def lookup_by_slot(values: np.ndarray) -> Column:
        return F.get(double_array(values), "_slot")

    nearest = lookup_by_slot(pivots[0])
    for lower, upper in pairwise(pivots):
        nearest = F.when(
            F.col("_value") > lookup_by_slot(lower / 2 + upper / 2),
            lookup_by_slot(upper),
        ).otherwise(nearest)
    return nearest
