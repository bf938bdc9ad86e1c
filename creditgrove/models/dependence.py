"""Partial dependence: a forest's mean predicted probabilities with one feature fixed to the same value in all rows.

Scoring every row at every grid point would take 180 passes. However, regardless of the fixed value, a row can only
reach a leaf if it satisfies that leaf's bounds on all other features. A single pass therefore counts, per leaf, the
rows that satisfy all bounds and those that violate exactly one feature's. These counts give exact means at any point.
"""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditgrove.execution import create_local_dataframe
from creditgrove.functions.evaluation import large_array
from creditgrove.functions.numbers import double_sql, sum_sql
from creditgrove.models.features import required_value
from creditgrove.models.node_forest import NodeForest, Path
from creditgrove.operators.quantiles import quantiles
from creditgrove.schema import PROBABILITY_COLUMNS

GRID_STEPS = 10

# Maps each feature slot tested on a decision path to its (exclusive lower, inclusive upper) bounds.
Box = dict[int, tuple[float, float]]
_UNBOUNDED_INTERVAL = (-math.inf, math.inf)


def partial_dependence(df: DataFrame, forest: NodeForest) -> DataFrame:
    """Compute mean class probabilities at each feature's distinct exact deciles. Feature values must be finite."""
    leaves = [
        (_path_to_box(path), np.array(path[-1].shares))
        for paths in forest.paths
        for path in paths
    ]
    violation_counts = _count_bound_violations(df, forest, [box for box, _ in leaves])
    total_votes = sum(violation_counts[leaf, 0] for leaf in range(len(leaves)))

    def compute_mean_probabilities(slot: int, value: float) -> list[float]:
        votes = np.zeros(len(PROBABILITY_COLUMNS))
        for leaf, (box, probabilities) in enumerate(leaves):
            lower, upper = box.get(slot, _UNBOUNDED_INTERVAL)
            if lower < value <= upper:
                votes += probabilities * (
                    violation_counts[leaf, 0] + violation_counts[leaf, 1 << slot]
                )
        return (votes / total_votes).tolist()

    grids = quantiles(
        df, forest.features, [step / GRID_STEPS for step in range(1, GRID_STEPS)]
    )
    points = (
        (name, point_no, value, *compute_mean_probabilities(slot, value))
        for slot, (name, grid) in enumerate(grids.items())
        for point_no, value in enumerate(sorted(set(grid or ())), start=1)
    )
    mean_fields = ", ".join(f"mean_{name} double" for name in PROBABILITY_COLUMNS)
    return create_local_dataframe(
        df.sparkSession,
        points,
        f"column_name string, point_no int, grid_value double, {mean_fields}",
    )


def _path_to_box(path: Path) -> Box:
    box: Box = {}
    for node, child in pairwise(path):
        lower, upper = box.get(node.feature_slot, _UNBOUNDED_INTERVAL)
        if child.node_id == node.left_id:
            box[node.feature_slot] = lower, min(upper, node.threshold)
        else:
            box[node.feature_slot] = max(lower, node.threshold), upper
    return box


def _count_bound_violations(
    df: DataFrame, forest: NodeForest, boxes: list[Box]
) -> Counter[tuple[int, int]]:
    """Count rows by leaf and bitmask of out-of-bounds features, keeping only masks with at most one bit set."""

    def build_violation_sql(slot: int, lower: float, upper: float) -> str:
        bounds = zip(("<=", ">"), (lower, upper), _UNBOUNDED_INTERVAL)
        predicates = [
            f"_{slot} {op} {double_sql(bound)}"
            for op, bound, unbounded in bounds
            if bound != unbounded
        ]
        return f"IF({' OR '.join(predicates) or 'false'}, {1 << slot}, 0)"

    masks = large_array(
        sum_sql([build_violation_sql(slot, *bounds) for slot, bounds in box.items()])
        for box in boxes
    )
    features_df = df.select(
        *(
            required_value(name).alias(f"_{slot}")
            for slot, name in enumerate(forest.features)
        )
    )
    leaf_masks_df = features_df.select(masks.alias("masks")).select(
        F.posexplode_outer("masks").alias("leaf", "mask")
    )
    counts = (
        leaf_masks_df.where(F.bit_count("mask") <= 1)
        .groupBy("leaf", "mask")
        .count()
        .collect()
    )
    return Counter({(leaf, mask): count for leaf, mask, count in counts})
