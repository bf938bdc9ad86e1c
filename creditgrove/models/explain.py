"""Forest explainability: per-row feature contributions, permutation importance and per-node class counts."""

from collections import defaultdict
from dataclasses import replace
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditgrove.execution import create_local_dataframe
from creditgrove.models.base import Forest
from creditgrove.models.features import feature_vector
from creditgrove.models.metrics import accuracy_by, quantize_probability
from creditgrove.models.node_forest import NodeForest, Path
from creditgrove.operators.columns import column_name_at
from creditgrove.schema import CLASSES, FEATURES, LABEL, POOR
from creditgrove.session import get_shuffle_partitions

# Approximate size of the hash buckets within which feature values are permuted.
CIRCLE_SIZE = 1000


def top_reasons(
    requests_df: DataFrame, forest: NodeForest, target_class: int = POOR, count: int = 3
) -> DataFrame:
    """Return the top contributing features for each row predicted as the target class, one row per feature.

    Each split on a decision path attributes its change in class probability to the split feature. A path's
    contributions depend only on its leaf, so they are computed once per leaf rather than once per row.
    """
    reasons = F.transform(
        "credits",
        lambda contribution, slot: F.struct(
            (-quantize_probability(contribution / forest.num_trees)).alias("weakness"),
            slot.alias("slot"),
            (contribution / forest.num_trees).alias("contribution"),
        ),
    )
    flagged_df = forest.score(requests_df).where(F.col("prediction") == target_class)
    return (
        forest.with_leaves(flagged_df)
        .withColumn(
            "credits",
            forest.sum_over_trees(lambda path: _path_contributions(path, target_class)),
        )
        .select(
            "*",
            F.posexplode(F.slice(F.sort_array(reasons), 1, count)).alias(
                "place", "reason"
            ),
        )
        .select(
            *flagged_df.columns,
            (F.col("place") + 1).alias("reason_rank"),
            column_name_at(forest.features, "reason.slot"),
            "reason.contribution",
        )
    )


def _path_contributions(path: Path, target_class: int) -> list[float]:
    contributions = [0.0] * len(FEATURES)
    for parent, child in pairwise(path):
        contributions[parent.feature_slot] += (
            child.shares[target_class] - parent.shares[target_class]
        )
    return contributions


def shuffled_accuracy(
    df: DataFrame, forest: Forest, key: str = "row_id", seed: int = 42
) -> DataFrame:
    """Compute permutation importance: the forest's accuracy before and after permuting each feature.

    Rows are hashed by their unique key into small buckets, where each row takes the next row's value, wrapping around.
    This random permutation needs no global sort and is deterministic across task retries. The same permutation is
    reused for every feature, so the rows are shuffled only once.
    """
    names = forest.features
    num_buckets = max(df.count() // CIRCLE_SIZE, 1)
    hashed_df = df.select(
        LABEL,
        F.xxhash64(key, F.lit(seed)).alias("lot"),
        feature_vector(names).alias("own"),
    )
    hashed_df = hashed_df.withColumn("circle", F.pmod("lot", F.lit(num_buckets)))
    bucket_window = Window.partitionBy("circle").orderBy("lot")
    # Pin the partition count: each row is scored many times, so its size in bytes understates the work.
    paired_df = hashed_df.repartition(
        get_shuffle_partitions(df.sparkSession), "circle"
    ).withColumn(
        "borrowed",
        F.coalesce(
            F.lead("own").over(bucket_window), F.first("own").over(bucket_window)
        ),
    )
    baseline_slot = -1
    permuted_df = paired_df.withColumn(
        "slot", F.explode(F.sequence(F.lit(baseline_slot), F.lit(len(names) - 1)))
    ).selectExpr(
        LABEL,
        "slot",
        *(
            f"IF(slot = {slot}, borrowed, own)[{slot}] AS `{name}`"
            for slot, name in enumerate(names)
        ),
    )
    accuracies = dict(
        accuracy_by(forest.score(permuted_df), "slot")
        .select("slot", "accuracy")
        .collect()
    )
    accuracy_df = create_local_dataframe(
        df.sparkSession,
        (
            (name, accuracies.get(baseline_slot), accuracies.get(slot))
            for slot, name in enumerate(names)
        ),
        "column_name string, base_accuracy double, shuffled_accuracy double",
    )
    return accuracy_df.withColumn(
        "importance", F.col("base_accuracy") - F.col("shuffled_accuracy")
    )


def recompute_node_counts(
    df: DataFrame, forest: NodeForest, name: str
) -> tuple[NodeForest, DataFrame]:
    """Recompute each node's class counts from labelled rows. Returns the updated forest and a per-node report.

    Splits are unchanged, and nodes that no row reaches keep their existing counts. Spark aggregates by leaf and class,
    so the collected result is bounded by the forest size. Internal node counts are summed from their leaves.
    """
    leaf_assignments_df = forest.with_leaves(df).select(
        F.posexplode_outer("leaves").alias("tree", "leaf"), LABEL
    )
    counts_by_node = defaultdict(lambda: np.zeros(len(CLASSES), dtype=np.int64))
    for tree, leaf, label, count in (
        leaf_assignments_df.groupBy("tree", "leaf", LABEL).count().collect()
    ):
        for node in forest.paths[tree][leaf]:
            counts_by_node[node.node_id][label] += count

    nodes, report_rows = [], []
    for node in forest.nodes.values():
        counts = counts_by_node[node.node_id]
        max_shift = (
            float(np.abs(counts / counts.sum() - node.shares).max())
            if counts.any()
            else None
        )
        nodes.append(
            replace(node, class_counts=counts.astype(float).tolist())
            if counts.any()
            else node
        )
        report_rows.append((node.node_id, node.tree_id, *counts.tolist(), max_shift))
    class_columns = ", ".join(f"rows_{class_id} bigint" for class_id in CLASSES)
    schema = f"node_id bigint, tree_id bigint, {class_columns}, share_shift double"
    return NodeForest(name, nodes), create_local_dataframe(
        df.sparkSession, report_rows, schema
    )
