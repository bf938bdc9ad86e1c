"""Loaders for saved forests that detect the storage format automatically."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from creditgrove.execution import collect_at_most
from creditgrove.models.base import Forest
from creditgrove.models.fitted_forest import FittedForest
from creditgrove.models.node_forest import LEAF, MAX_NODES, Node, NodeForest
from creditgrove.schema import CLASSES, FEATURES
from creditgrove.sources import files


def load_forest(spark: SparkSession, path: str, name: str | None = None) -> Forest:
    """Load a saved Spark ML model or a node table. ``name`` selects a forest within a node table."""
    if files.exists(spark, f"{path}/stages"):
        return FittedForest(PipelineModel.read().session(spark).load(path))
    return NodeForest.from_table(spark.read.parquet(path), name)


def load_nodes(spark: SparkSession, path: str, name: str | None = None) -> NodeForest:
    """Load either format as a ``NodeForest`` to explain predictions or recompute class counts. Scores are unchanged."""
    forest = load_forest(spark, path, name)
    if isinstance(forest, NodeForest):
        return forest

    def make_node_id(tree_id: int, local_id: int) -> int:
        return tree_id * MAX_NODES + local_id

    nodes = []
    for tree_id, node_data in collect_at_most(
        spark.read.parquet(f"{path}/stages/1_*/data"), MAX_NODES, "the forest"
    ):
        class_counts = node_data.impurityStats + [0.0] * (
            len(CLASSES) - len(node_data.impurityStats)
        )
        if node_data.leftChild < 0:
            split = (LEAF, LEAF, LEAF, 0.0)
        else:
            feature_index = FEATURES.index(
                forest.features[node_data.split.featureIndex]
            )
            threshold = node_data.split.leftCategoriesOrThreshold[0]
            split = (
                make_node_id(tree_id, node_data.leftChild),
                make_node_id(tree_id, node_data.rightChild),
                feature_index,
                threshold,
            )
        nodes.append(
            Node(make_node_id(tree_id, node_data.id), tree_id, *split, class_counts)
        )
    return NodeForest(forest.name, nodes)
